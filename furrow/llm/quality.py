"""Scores document quality by labelling every line good or bad with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds of bytes: 0 other signs, 1 lower case (and all of UTF-8's long characters), 2 upper case, 3 digit, 4 white space, 5 sentence signs.
KIND = np.zeros(256, np.uint8)
KIND[[*range(97, 123), *range(128, 256)]] = 1
KIND[65:91] = 2
KIND[48:58] = 3
KIND[[32, *range(9, 14)]] = 4
KIND[[ord(c) for c in ".,;:?'\"()-"]] = 5
OWN = 10  # features of a line itself; those of its neighbours follow


def line_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line of the texts, the lengths of the lines, and the number of lines of each text.

    A text has one line more than it has line feeds; null counts as empty. Features: constant, length, shares of
    upper case, digits, sentence signs and other signs, words by length, words that repeat the word before,
    a sentence sign at the end, empty; then the same for the line before and the line after.
    """
    raw = [(text or "").encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts
    kind = KIND[data]
    size = np.maximum(lengths, 1)

    def per_line(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(marks, dtype=np.int64)))
        return total[ends] - total[starts]

    inside = kind != 4
    word_starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    repeats = np.zeros(len(data), bool)
    if len(word_starts):
        # A word's mark sums its bytes, each weighted by its place, so that equal words have equal marks.
        place = np.arange(len(data)) - np.repeat(word_starts, np.diff(np.append(word_starts, len(data)))) if word_starts[0] == 0 else \
            np.arange(len(data)) - np.concatenate((np.zeros(word_starts[0], np.int64), np.repeat(word_starts, np.diff(np.append(word_starts, len(data))))))
        marks = np.add.reduceat(np.where(inside, (data.astype(np.int64) + 7) * (place * place + 31 * place + 1), 0), word_starts)
        repeats[word_starts[1:][marks[1:] == marks[:-1]]] = True
    words = np.zeros(len(data), bool)
    words[word_starts] = True
    n_words = per_line(words)
    last = kind[np.maximum(ends - 1, 0)]
    own = np.stack([
        np.ones(len(ends)), np.log1p(lengths) / 5, per_line(kind == 2) / size, per_line(kind == 3) / size, per_line(kind == 5) / size,
        per_line(kind == 0) / size, n_words / size, per_line(repeats) / np.maximum(n_words, 1),
        (last == 5) & (lengths > 0), lengths == 0], axis=1).astype(np.float32)
    counts = np.array([x.count(b"\n") + 1 for x in raw], np.int64)
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = 0
    after[first + counts - 1] = 0
    return np.concatenate((own, before, after), axis=1), lengths, counts


def portions(texts: Iterable[str | None], size: int = 2_000_000) -> Iterator[list[str | None]]:
    """The texts in lists of about ``size`` characters."""
    held, total = [], 0
    for text in texts:
        held.append(text)
        total += len(text or "")
        if total > size:
            yield held
            held, total = [], 0
    if held:
        yield held


def _steps(counts: np.ndarray) -> Iterator[np.ndarray]:
    """For each place in a text, the texts that have a line there."""
    order = np.argsort(-counts, kind="stable")
    for place, n in enumerate(np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")):
        yield order[:n]


def forward_backward(odds: np.ndarray, counts: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a good line given the whole text, and how likely each line has the label of the line before.

    ``odds`` has each line's own log odds, for the texts one after another; equal neighbours score ``tie``.
    All texts advance together, one line at a time. The second array is 0 for first lines.
    """
    first = np.cumsum(counts) - counts
    into, back = np.zeros(len(odds)), np.zeros(len(odds))
    steps = list(_steps(counts))
    pass_on = lambda x: np.logaddexp(x + tie, 0) - np.logaddexp(x, tie)
    for place, texts in enumerate(steps[1:], 1):
        at = first[texts] + place
        into[at] = pass_on(into[at - 1] + odds[at - 1])
    for place in range(len(steps) - 1, 0, -1):
        at = first[steps[place]] + place
        back[at - 1] = pass_on(back[at] + odds[at])
    left = np.roll(into + odds, 1)
    right = odds + back
    same = np.logaddexp(left + right, 0) + tie
    agree = np.exp(same - np.logaddexp(same, np.logaddexp(left, right)))
    agree[first] = 0
    return into + odds + back, agree


@dataclass
class QualityModel:
    """Weights of the line features, the tie between neighbouring lines, and a scale for whole documents."""

    weights: np.ndarray
    tie: float
    scale: tuple[float, float] = (0.0, 1.0)

    def raw(self, features: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Mean probability of good lines of each text, weighted by length (in bytes, plus one)."""
        good = 1 / (1 + np.exp(-np.clip(forward_backward(features @ self.weights, counts, self.tie)[0], -30, 30)))
        first = np.cumsum(counts) - counts
        return np.add.reduceat(good * (lengths + 1), first) / np.add.reduceat(lengths + 1, first)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Quality from 0 to 1."""
        mean = np.clip(self.raw(*line_features(texts)), 1e-6, 1 - 1e-6)
        return 1 / (1 + np.exp(-(self.scale[0] + self.scale[1] * np.log(mean / (1 - mean)))))


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, rounds: int = 300) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Lines take their document's label. At most about ``max_labelled`` labelled documents, drawn by a hash of doc_id, are used. Their
    line features are made in the tasks and fitted on the driver, by gradient ascent on the likelihood of the labels. Without labels every document scores 0.5.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, max_labelled / max(1, labels.count()))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in portions(x.as_py() for x in batch.column(0)):
                target = batch.column(1).to_numpy()[at:at + len(texts)].astype(np.int64)
                at += len(texts)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in (*line_features(texts), target)], names)

    names = ["features", "lengths", "counts", "target"]
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality").mapInArrow(
        measured, ", ".join(f"{name} binary" for name in names)).collect()
    if not rows:
        return QualityModel(np.zeros(3 * OWN), 0.0)
    features, lengths, counts, target = (np.concatenate([np.frombuffer(r[i], kind) for r in rows])
                                         for i, kind in enumerate((np.float32, np.int64, np.int64, np.int64)))
    features = features.reshape(-1, 3 * OWN).astype(float)
    first = np.cumsum(counts) - counts
    line_target = np.repeat(target, counts)
    weight = np.repeat(1 / counts, counts)  # long documents count as much as short ones
    follows = np.ones(len(features))
    follows[first] = 0
    theta, m, v = np.zeros(3 * OWN + 1), 0.0, 0.0
    for i in range(1, rounds + 1):
        odds, same = forward_backward(features @ theta[:-1], counts, theta[-1])
        miss = (line_target - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))) * weight
        slope = np.append(miss @ features, np.sum((follows - same) * weight)) / len(target) - 1e-4 * theta
        slope[-1] -= 0.02 * theta[-1]  # labels of whole documents would tie their lines without limit
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        theta += 0.1 * (m / (1 - 0.9**i)) / (np.sqrt(v / (1 - 0.99**i)) + 1e-8)
    model = QualityModel(theta[:-1], float(theta[-1]))
    mean = np.clip(model.raw(features, lengths, counts), 1e-6, 1 - 1e-6)
    x = np.stack((np.ones(len(mean)), np.log(mean / (1 - mean))), axis=1)
    scale = np.array([0.0, 1.0])
    for _ in range(25):  # Newton's method, with a little ridge
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        scale += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (target - p) - (scale - [0, 1]))
    model.scale = (float(scale[0]), float(scale[1]))
    return model


def scores(texts: Iterable[str | None], model: QualityModel) -> np.ndarray:
    """Scores of texts, a few megabytes at a time."""
    return np.concatenate([np.zeros(0), *map(model.score, portions(texts))])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``docs`` (doc_id, text), from whole texts; null counts as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores((x.as_py() for x in batch.column(1)), model)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scored, "doc_id long, score double")


def keep_quality(docs: DataFrame, model: QualityModel, bar: float) -> DataFrame:
    """The rows of ``docs`` whose text scores ``bar`` or more, with all their columns."""
    place = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores((x.as_py() for x in batch.column(place)), model) >= bar))

    return docs.mapInArrow(kept, docs.schema)

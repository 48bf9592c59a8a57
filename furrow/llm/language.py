"""Predicts the language of texts from the nearest of several learned centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def letter_marks(codes: np.ndarray) -> np.ndarray:
    """For each code point, whether it is a letter."""
    used = np.bincount(codes) > 0
    used[used] = [chr(c).isalpha() for c in np.flatnonzero(used)]
    return used[codes]


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed run of two or three characters occurs in the text, in lower case.

    Whatever stands between letters counts as one space.
    """
    codes = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = letter_marks(codes)
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[:1] = True
    codes = np.where(letter, codes, np.uint32(32))[kept]
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.float32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = pairs[:-1] * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    return (np.bincount(pairs >> 20, minlength=BUCKETS) + np.bincount(triples >> 20, minlength=BUCKETS)).astype(np.float32)


def has_letter(text: str | None) -> bool:
    return bool(text) and LETTER.search(text) is not None


def cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means: unit centroids of unit vectors, started from points far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack((centres, vectors[np.argmin((vectors @ centres.T).max(1))]))
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.stack([vectors[nearest == i].sum(0) for i in range(len(centres))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


@dataclass
class LanguageModel:
    """Centroids with their languages, the weights of the n-grams, and how near a text must come."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    floors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine similarity from 0 to 1, whether the text lies within the centroid's reach)."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, False
        near = self.centroids @ tf_idf(gram_counts(text), self.weights)
        best = int(np.argmax(near))
        return self.languages[best], float(min(1.0, max(0.0, near[best]))), bool(near[best] >= self.floors[best])


def tf_idf(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The unit vector of damped counts times weights."""
    vector = np.log1p(counts) * weights
    return vector / max(float(np.linalg.norm(vector)), 1e-12)


def fit_languages(labelled: DataFrame, per_language: int = 400, centroids: int = 4, reach: float = 0.01) -> LanguageModel:
    """Learn centroids from ``labelled`` (doc_id, text, lang); rows without a language or a letter are left out.

    The n-gram weights come from the document frequencies over all rows. The centroids come from a sample of
    about ``per_language`` texts for each language, drawn by a hash of doc_id. A text is out of reach if
    it is less similar to its centroid than all but the share ``reach`` of the centroid's own sample.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                if has_letter(text := text.as_py()):
                    seen += gram_counts(text) > 0
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, BUCKETS), pa.int32()), pa.array([n, *seen.tolist()], pa.int64())], ["bucket", "n"])

    found = dict(rows.select("text").mapInArrow(frequencies, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect())
    seen = np.array([found.get(b, 0) for b in range(BUCKETS)])
    weights = (np.log((1 + found.get(-1, 0)) / (1 + seen)) + 0.1).astype(np.float32)

    sizes = dict(rows.groupBy("lang").count().collect())  # one row per language
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), weights, np.zeros(0))
    share = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(x) for x in batch["text"]]]
            yield pd.DataFrame({"lang": batch["lang"], "vector": [tf_idf(gram_counts(x), weights) for x in batch["text"]]})

    def centres(sample: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(sample["vector"].to_numpy())
        found = cluster(points, centroids)
        near = points @ found.T
        nearest = near.argmax(1)
        used = [i for i in range(len(found)) if (nearest == i).any()]
        return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": [found[i] for i in used],
                             "floor": [float(np.quantile(near[nearest == i, i], reach)) for i in used]})

    learned = sorted(rows.where(draw < share[F.col("lang")]).select("lang", "text").mapInPandas(vectors, "lang string, vector array<float>")
                     .groupBy("lang").applyInPandas(centres, "lang string, centroid array<float>, floor double").collect())
    return LanguageModel([r.lang for r in learned], np.array([r.centroid for r in learned], np.float32).reshape(-1, BUCKETS),
                         weights, np.array([r.floor for r in learned]))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, in_reach) for each row of ``docs`` (doc_id, text), read whole.

    ``lang_pred`` is ``und`` and the score 0 for texts that are null or have no letter. A text out of reach keeps its nearest language, with
    ``in_reach`` false, so that the caller decides whether to reject it.
    """
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch.column(1)]
            lang, score, near = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(near, pa.bool_())],
                                             ["doc_id", "lang_pred", "score", "in_reach"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, in_reach boolean")

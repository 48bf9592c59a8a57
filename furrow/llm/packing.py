"""Packs tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import number_rows, staged
from furrow.llm.tokens import encoder


def token_pieces(docs: DataFrame, tokenizer: dict, size: int, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents, end each with ``end_id`` and cut those longer than ``size`` into pieces.

    All pieces but the first have ``size`` tokens. Returns doc_id, piece, start, length and ids_crc32, the CRC-32 of the
    ids as little-endian unsigned 32-bit numbers. A null text counts as empty: one piece with the end token.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode_to_numpy
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                short = (len(ids) - 1) % size + 1
                starts = [0, *range(short, len(ids), size)]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "doc_id long, piece long, start long, length long, ids_crc32 long"))


def fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """Indexes of ``sizes`` (repeats allowed up to ``counts``) whose sum comes closest to ``room`` from below."""
    reach: list[tuple[int, int] | None] = [None] * (room + 1)  # for each sum: the last size added, and how many of it
    reach[0] = (-1, 0)
    for i, (size, count) in enumerate(zip(sizes, counts)):
        if count and size <= room:
            for total in range(size, room + 1):
                before = reach[total - size]
                if reach[total] is None and before is not None:
                    used = before[1] + 1 if before[0] == i else 1
                    if used <= count:
                        reach[total] = (i, used)
    total = max(t for t in range(room + 1) if reach[t] is not None)
    chosen = []
    while total:
        chosen.append(reach[total][0])
        total -= sizes[chosen[-1]]
    return chosen


def plan_large(histogram: dict[int, int], size: int, groups: int) -> tuple[list[tuple[int, int, int]], int]:
    """Place the large pieces by linear grouping.

    Sorted by length, they fall into ``groups`` groups of equal cardinality, and each counts as long as the
    longest of its group. That leaves few sizes. While any are left, the largest size and the companions that fill a
    sequence best make a configuration, which is used as often as the groups allow.

    Returns runs (first rank, count, first sequence) in the order of the ranks by length, and the
    number of sequences. The work depends on ``size`` and ``groups``, not on the number of pieces.
    """
    lengths = sorted(histogram)
    ends = np.cumsum([histogram[x] for x in lengths]).tolist() if lengths else []
    n = ends[-1] if ends else 0
    cuts = sorted({n * g // groups for g in range(groups + 1)})
    start, left = cuts[:-1], [b - a for a, b in zip(cuts, cuts[1:])]
    rounded = [lengths[bisect.bisect_left(ends, b)] for b in cuts[1:]]
    runs, sequences = [], 0
    for largest in range(len(left) - 1, -1, -1):
        while left[largest]:
            free = [c - (i == largest) for i, c in enumerate(left)]
            # From large to small, as small sizes are easier to place later.
            order = [i for i in range(largest, -1, -1) if free[i]]
            chosen = [largest, *(order[i] for i in fullest([rounded[i] for i in order], [free[i] for i in order], size - rounded[largest]))]
            times = min(left[i] // chosen.count(i) for i in set(chosen))
            for i in chosen:
                runs.append((start[i], times, sequences))
                start[i] += times
                left[i] -= times
            sequences += times
    return sorted(runs), sequences


def plan_small(histogram: dict[int, int], gaps: dict[int, int], size: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Place small pieces by best fit, the longest first, many alike at a time.

    ``gaps`` counts the sequences by free room. Returns runs (length, first number, count, room, first sequence number
    among those with that room) and the number of new sequences, which have room ``size + 1`` to tell them apart.
    """
    spans: dict[int, list[tuple[int, int, int]]] = {room: [(room, 0, n)] for room, n in gaps.items() if room}
    rooms, runs, new = sorted(spans), [], 0
    for length in sorted(histogram, reverse=True):
        done, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                fresh = -(-left // (size // length))
                spans[size], new = [(size + 1, new, fresh)], new + fresh
                rooms.append(size)
            room = rooms[at]
            kind, first, n = spans[room].pop()
            taken = min(n, left)
            if n > taken:
                spans[room].append((kind, first + taken, n - taken))
            if not spans[room]:
                del spans[room], rooms[at]
            runs.append((length, done, taken, kind, first))
            done, left = done + taken, left - taken
            if rest := room - length:
                if rest not in spans:
                    spans[rest] = []
                    bisect.insort(rooms, rest)
                spans[rest].append((kind, first, taken))
    return sorted(runs), new


def pack(pieces: DataFrame, size: int, small: int = 160, groups: int = 320) -> DataFrame:
    """Give every piece a sequence of at most ``size`` tokens and an offset in it, using few sequences.

    Pieces longer than ``small`` are placed by linear grouping (``plan_large``). The actual
    pieces then take the places of their group; the room they leave, and the room that rounding up had set aside, goes to the small
    ones by best fit (``plan_small``). Both plans are made from counts by length, at most ``size`` rows, and
    apply to runs of numbered pieces, so that no task or plan grows with the corpus.

    ``pieces`` has doc_id, piece and length (1 to ``size``); the result adds sequence_id and offset (gapless from 0).
    An empty table gives an empty table.
    """
    n = pieces.count()
    numbered = staged(number_rows(pieces.withColumn("__order", F.xxhash64("doc_id", "piece")), ["length"], "__order", "piece", "number", n)
                      .drop("__order"))
    histogram = dict(numbered.groupBy("length").count().collect())
    large = {k: v for k, v in histogram.items() if k > small}
    runs, sequences = plan_large(large, size, groups)
    base, total = {}, 0
    for length in sorted(large):
        base[length], total = total, total + large[length]

    def settle(columns: list[str], schema: str, keys: np.ndarray, values: dict[str, np.ndarray], key):
        """A map over batches: find each row's run, and its place there."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
                place = key(length, number)
                at = np.searchsorted(keys, place, "right") - 1
                added = {c: pa.array(v[at] + (place - keys[at] if c == "sequence" else 0)) for c, v in values.items()}
                yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*columns, *added])
        return lambda df: df.select(*columns).mapInArrow(run, schema)

    columns = numbered.columns
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in numbered.dtypes)
    offsets = np.zeros(size + 1, np.int64)
    for length, first in base.items():
        offsets[length] = first
    starts, _, targets = np.array(runs, np.int64).reshape(-1, 3).T
    placed = staged(settle(columns, f"{kinds}, sequence long", starts, {"sequence": targets}, lambda length, number: offsets[length] + number)(
        numbered.where(F.col("length") > small)))

    used = placed.groupBy("sequence").agg((F.lit(size) - F.sum("length")).alias("room")).where("room > 0")
    used = staged(number_rows(used.withColumn("__order", F.xxhash64("sequence")), ["room"], "__order", "sequence", "of_room", n).drop("__order"))
    gaps = dict(used.groupBy("room").count().collect())
    fits, _ = plan_small({k: v for k, v in histogram.items() if k <= small}, gaps, size)
    lengths, first, _, room, target = np.array(fits, np.int64).reshape(-1, 5).T
    fitted = settle(columns, f"{kinds}, room long, sequence long", lengths << 48 | first, {"room": room, "sequence": target},
                    lambda length, number: length << 48 | number)(numbered.where(F.col("length") <= small))
    fitted = (fitted.withColumnRenamed("sequence", "of_room").join(used, ["room", "of_room"], "left")
              .withColumn("sequence", F.coalesce("sequence", F.col("of_room") + sequences)))
    before = Window.partitionBy("sequence").orderBy(F.desc("length"), "doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.unionByName(fitted.select(placed.columns))
            .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .withColumnRenamed("sequence", "sequence_id").drop("number"))

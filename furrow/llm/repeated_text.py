"""Removes every passage that occurs twice in a corpus, byte by byte.

Works by sampled fingerprints. Two equal passages hold the same short q-gram at the same place, so neighbouring
passages are kept together as one run, in the bucket of the q-gram with the smallest identifier. Identifiers are 64-bit
hashes of the content, built recursively: that of 2n bytes from those of n bytes at offsets 0 and n. Runs alone in their
bucket drop out, and only buckets that hold different runs are compared passage by passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from furrow.llm.common import staged, with_row_id

GRAM = 40  # bytes in the q-gram of a first bucket
SLICE = 1 << 20  # bytes of a long text looked at together
BUCKET = 3000  # larger buckets are compared by identifiers alone, spread over all tasks
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def join_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Identifiers of joined strings from those of their parts."""
    mixed = left * MIX[0]
    mixed += right
    mixed ^= mixed >> np.uint64(29)
    mixed *= MIX[1]
    return mixed


class Identifiers:
    """64-bit identifiers of the byte strings of a few fixed lengths that start at each place."""

    def __init__(self, data: np.ndarray, lengths: list[int]):
        self.powers = {}
        bits = {b for n in lengths for b in range(n.bit_length()) if n >> b & 1}
        ids = join_ids(data.astype(np.uint64) + np.uint64(1), np.full(len(data), MIX[1]))
        for b in range(max(bits) + 1):
            if b in bits:
                self.powers[b] = ids
            ids = join_ids(ids[:-(1 << b)], ids[1 << b:]) if len(ids) > 1 << b else ids[:0]

    def at(self, places: np.ndarray | slice, length: int) -> np.ndarray:
        """Identifiers of the strings of ``length`` bytes at ``places`` (all that fit, for a slice)."""
        found, offset = None, 0
        for b in range(length.bit_length() - 1, -1, -1):
            if length >> b & 1:
                ids = self.powers[b]
                part = ids[offset:] if isinstance(places, slice) else ids[places + offset]
                found = part if found is None else join_ids(found[:len(part)], part)
                offset += 1 << b
        return found


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        keys = np.minimum(keys[:-step], keys[step:])
        step *= 2
    return np.minimum(keys[:len(keys) - (width - step)], keys[width - step:]) if width > step else keys


def windows(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Group the strings of ``length`` bytes of a text by the place of their smallest q-gram.

    Yields arrays (first start, further starts, identifier of the q-gram, identifier of all bytes covered). Which q-gram
    is taken depends on the string alone, so equal strings have equal q-grams.
    """
    for cut in range(0, max(0, len(data) - length + 1), SLICE):
        part = data[cut:cut + SLICE + length - 1]
        ids = Identifiers(part, [GRAM, length])
        grams = ids.at(slice(None), GRAM)
        # The upper half of the identifier decides, then the place.
        keys = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
        place = smallest(keys, length - GRAM + 1) & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        last = np.append(first[1:], len(place)) - 1
        covered = join_ids(ids.at(first, length), ids.at(last, length)) + (last - first).astype(np.uint64)
        yield first + cut, last - first, grams[place[first].astype(np.int64)], covered


def _packed(docs: DataFrame) -> DataFrame:
    """(doc, packed) and what columns follow the text: texts take a third of their size in shuffles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squeeze = zstandard.ZstdCompressor(level=1).compress
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([squeeze((x.as_py() or "").encode()) for x in batch.column(1)], pa.binary()),
                                              *batch.columns[2:]], ["doc", "packed", *others])
    others = docs.columns[2:]
    return docs.mapInArrow(pack, ", ".join(["doc long, packed binary", *(f"{c} long" for c in others)]))


def _unpack(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(value.as_py()), np.uint8)


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc, start, end): bytes covered by strings of ``length`` bytes that start at more than one place.

    ``docs`` has doc (long) and text. Spans may overlap. Every step is linear in the text, whatever the number of copies.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in windows(np.frombuffer((text.as_py() or "").encode(), np.uint8), length):
                    docs.append(np.full(len(part[0]), doc))
                    found.append(part)
            if not found:
                continue
            doc, (start, more, gram, covered) = np.concatenate(docs), (np.concatenate(x) for x in zip(*found))
            # Twins within the batch are settled here, and one of each kind goes on: long repetitions and
            # hot texts would fill a bucket with equal rows.
            _, one, kind, n = np.unique(join_ids(gram, covered), return_index=True, return_inverse=True, return_counts=True)
            twin = n[kind] > 1
            at, start_, end_ = doc[twin], start[twin], start[twin] + more[twin] + length
            # Rows follow each other by document and start, so neighbours that touch merge.
            fresh = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (start_[1:] > end_[:-1])))) if len(at) else np.zeros(0, np.int64)
            last = np.append(fresh, len(at))[1:] - 1
            own = join_ids(at[fresh].astype(np.uint64), start_[fresh].astype(np.uint64))  # spreads them over the buckets
            columns = [np.concatenate(x) for x in (
                (doc[one], at[fresh]), (start[one], start_[fresh]), (more[one], end_[last] - start_[fresh] - length),
                (gram[one], own), (covered[one], own), (np.zeros(len(one), bool), np.ones(len(fresh), bool)))]
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64) if x.dtype == np.uint64 else x) for x in columns],
                                             ["doc", "start", "more", "gram", "covered", "settled"])

    runs = docs.mapInArrow(listed, "doc long, start long, more long, gram long, covered long, settled boolean")
    bucket = Window.partitionBy("gram")
    order = bucket.orderBy("covered")
    before, after = F.lag("covered").over(order), F.lead("covered").over(order)
    mixed = F.min("covered").over(bucket) != F.max("covered").over(bucket)
    # Runs with a twin are repeated as a whole. Of each kind of run in a mixed bucket, one goes on to be compared.
    sorted_runs = staged(
        runs.withColumns({"before": before, "after": after, "mixed": mixed})
        .select("doc", "start", "more", "gram",
                (F.col("settled") | F.coalesce(F.col("covered") == F.col("before"), F.lit(False))
                 | F.coalesce(F.col("covered") == F.col("after"), F.lit(False))).alias("twin"),
                (F.col("mixed") & ~F.col("settled") & (F.col("before").isNull() | (F.col("before") != F.col("covered")))).alias("compare"))
        .where("twin or compare"))
    whole = sorted_runs.where("twin").select("doc", "start", (F.col("start") + F.col("more") + length).alias("end"))

    compare = sorted_runs.where("compare")
    large = compare.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET).select("gram", F.lit(True).alias("large"))
    wanted = (compare.join(large, "gram", "left").groupBy("doc")
              .agg(F.collect_list(F.struct("start", "more", "gram", F.coalesce("large", F.lit(False)).alias("large"))).alias("runs")))

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of each run; for large buckets instead the identifier of each of its strings."""
        for batch in batches:
            for doc, packed, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = _unpack(packed)
                start, more, gram, large = (runs.values.field(c).to_numpy(zero_copy_only=False) for c in ("start", "more", "gram", "large"))
                raw = data.tobytes()
                small = ~large
                if small.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram[small]), pa.nulls(int(small.sum()), pa.int64()), pa.array(np.full(small.sum(), doc)), pa.array(start[small]),
                         pa.array([raw[a:a + m + length] for a, m in zip(start[small].tolist(), more[small].tolist())], pa.binary())], names)
                for a, m, g in zip(start[large].tolist(), more[large].tolist(), gram[large].tolist()):
                    ids = Identifiers(data[a:a + m + length], [length]).at(slice(None), length)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(m + 1, g)), pa.array(ids.view(np.int64)), pa.array(np.full(m + 1, doc)),
                                                      pa.array(np.arange(a, a + m + 1)), pa.nulls(m + 1, pa.binary())], names)

    names = ["gram", "id", "doc", "start", "bytes"]
    pieces = staged(_packed(docs).join(wanted, "doc").mapInArrow(cut_out, "gram long, id long, doc long, start long, bytes binary"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each run, from the first to the last string that stands elsewhere in the bucket."""
        def search(table: pa.Table) -> pa.RecordBatch:
            texts = table.column("bytes").to_pylist()
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            ids = Identifiers(np.frombuffer(b"".join(texts), np.uint8), [length]).at(slice(None), length)
            counts = sizes - length + 1
            owner = np.repeat(np.arange(len(texts)), counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            ids = ids[np.repeat(np.cumsum(sizes) - sizes, counts) + inside]
            order = np.argsort(ids, kind="stable")
            same = ids[order[1:]] == ids[order[:-1]]
            twice = np.zeros(len(ids), bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            owner, inside = owner[twice], inside[twice]
            runs, first = np.unique(owner, return_index=True)
            last = np.append(first, len(owner))[1:] - 1
            doc, start = (table.column(c).to_numpy()[runs] for c in ("doc", "start"))
            return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start + inside[first]), pa.array(start + inside[last] + length)], ["doc", "start", "end"])

        held: list[pa.RecordBatch] = []  # the last bucket, at most BUCKET runs, may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                gram = batch.column(0).to_numpy()
                cut = int(np.flatnonzero(gram == gram[-1])[0])
                if cut or (held and held[0].column(0)[0].as_py() != gram[0]):
                    yield search(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held = []
                held.append(batch.slice(cut))
        if held:
            yield search(pa.Table.from_batches(held))

    parts = (pieces.where("bytes is not null").select("gram", "doc", "start", "bytes").repartition("gram").sortWithinPartitions("gram")
             .mapInArrow(compared, "doc long, start long, end long"))
    same = Window.partitionBy("gram", "id").orderBy("doc", "start")
    common = (pieces.where("id is not null")
              .withColumn("twice", F.lag("doc").over(same).isNotNull() | F.lead("doc").over(same).isNotNull())
              .where("twice").select("doc", "start", (F.col("start") + length).alias("end")))
    return whole.unionByName(parts).unionByName(common)


def merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs of the bytes that the spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > reach[:-1])))
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()))


def remove_repeated(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else in the corpus.

    Matches are judged on the input, may overlap and may lie in one document, but never cross documents. Returns doc_id,
    spans (the removed runs as start and end bytes), n_bytes, kept (the remaining bytes, which can start or end
    inside a character) and kept_sha256. Texts that are null or shorter than ``length`` stay whole. A row that
    repeats another counts as one more document; rows may share an id or have none.
    """
    texts = with_row_id(docs, id_col, text_col).select(F.col("__row").alias("doc"), F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))
    spans = staged(repeated_spans(texts.drop("doc_id"), length))
    by_doc = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, packed, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = _unpack(packed).tobytes()
                runs = merged(spans.values.field("start").to_numpy(), spans.values.field("end").to_numpy()) if spans.is_valid else []
                edges = [0, *(x for run in runs for x in run), len(data)]
                rest = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, [{"start": a, "end": b} for a, b in runs], len(data), rest, hashlib.sha256(rest).hexdigest()))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("n_bytes", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())])
    return _packed(texts).join(by_doc, "doc", "left").select("doc_id", "packed", "spans").mapInArrow(
        kept, "doc_id long, spans array<struct<start: long, end: long>>, n_bytes long, kept binary, kept_sha256 string")

"""Byte-level BPE tokenizers read from a ``tokenizer.json`` file, and token counts of documents."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

# How byte-level BPE cuts a text into pre-tokens: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, mapped back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_tokenizer(path: str) -> dict:
    """Ranks and special tokens of a byte-level BPE ``tokenizer.json``, ready to be sent to the tasks.

    The file is read here, on the driver. Raises ValueError for tokenizers of another kind, whose ids this
    module would get wrong.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    added = spec["added_tokens"]
    if (model["type"], before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True), spec["normalizer"]) != (
            "BPE", "ByteLevel", False, True, None) or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in added}
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    pairs = ("".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"])
    merged = [model["vocab"][pair] for pair in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids don't follow the order of the merges")
    return {"ranks": ranks, "special": special}


def encoder(tokenizer: dict) -> tiktoken.Encoding:
    """An encoder whose ``encode(text, allowed_special="all")`` gives the ids of the file's own library."""
    return tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=tokenizer["ranks"], special_tokens=tokenizer["special"])


# Classes of later characters depend on the Unicode version, so the tokenizer's own library cuts texts that have any.
LATE = regex.compile(r"[^\u0000-\u052f]")
LIBRARY = ByteLevel(add_prefix_space=False)


def pre_tokens(text: str, special: list[str], pattern: regex.Pattern = regex.compile(PATTERN)) -> list[str]:
    """The pre-tokens of a text in order; special tokens stand by themselves."""
    if any(mark in text for mark in special):
        marks = "|".join(regex.escape(mark) for mark in sorted(special, key=len, reverse=True))
        return [w for i, part in enumerate(regex.split(f"({marks})", text))
                for w in ([part] if i % 2 else pre_tokens(part, [], pattern))]
    if LATE.search(text):
        return [text[a:b] for _, (a, b) in LIBRARY.pre_tokenize_str(text)]
    return pattern.findall(text)


# An entry of a pre-token's list: the low 32 bits of a document id and how often it occurs there.
ENTRY = np.dtype([("low", "<u4"), ("times", "u1")])
SUM = np.dtype([("doc", "<i8"), ("tokens", "<i8")])
BLOCK = 12  # sums of documents whose ids agree but for the last 12 bits travel together


def packed_rows(records: np.ndarray, first: np.ndarray) -> pa.Array:
    """The records as binary values, a new one beginning at each of the places ``first``."""
    ends = np.append(first, len(records)).astype(np.int32) * records.itemsize
    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(records)])


def add_up(docs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One record per document, sorted by id."""
    doc, place = np.unique(docs, return_inverse=True)
    sums = np.empty(len(doc), SUM)
    sums["doc"], sums["tokens"] = doc, np.bincount(place, tokens)
    return sums


def count_tokens(docs: DataFrame, tokenizer: dict, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens) of every document that has a token, without making token ids of whole texts.

    Documents are cut into pre-tokens, and each pre-token travels once per batch of documents, with the
    list of documents that hold it and how often. Where all lists of a pre-token meet, its pieces are
    counted once and joined to the lists; the products are then summed by document. Ids must be
    longs. Null and empty texts and rows without an id have no row; rows that repeat a document id add up.
    """
    special = list(tokenizer["special"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary: defaultdict[str, int] = defaultdict()
            vocabulary.default_factory = vocabulary.__len__
            ids = batch.column(0).to_numpy()
            counts = np.zeros(len(ids), np.int64)
            found = []
            for i, text in enumerate(batch.column(1)):
                words = pre_tokens(text.as_py(), special)
                found.append(np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words)))
                counts[i] = len(words)
            names = np.array(list(vocabulary), dtype=object)
            word, doc = np.concatenate(found), np.repeat(ids, counts)
            for high in np.unique(ids >> 32):
                here = doc >> 32 == high
                pair, times = np.unique(word[here] << 32 | doc[here] & 0xFFFFFFFF, return_counts=True)
                # A byte holds up to 255 occurrences; more take several entries.
                copies = (times + 254) // 255
                entries = np.empty(copies.sum(), ENTRY)
                entries["low"] = np.repeat(pair & 0xFFFFFFFF, copies)
                entries["times"] = 255
                entries["times"][np.cumsum(copies) - 1] = times - 255 * (copies - 1)
                owner = np.repeat(pair >> 32, copies)
                first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
                lists = packed_rows(entries, first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[owner[first]], pa.string()), pa.array(np.full(len(first), high)), lists], ["word", "high", "docs"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        docs, pieces, held = [], [], 0
        last, last_size = None, 0

        def total() -> pa.RecordBatch:
            sums = add_up(np.concatenate(docs), np.concatenate(pieces))
            block = sums["doc"] >> BLOCK
            first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            return pa.RecordBatch.from_arrays([pa.array(block[first]), packed_rows(sums, first)], ["block", "sums"])

        for batch in batches:
            sizes = np.empty(batch.num_rows, np.int64)
            for i, word in enumerate(batch.column(0).to_pylist()):
                if word != last:  # rows come sorted by pre-token
                    last, last_size = word, len(encode(word, allowed_special="all"))
                sizes[i] = last_size
            lists = batch.column(2)
            width = np.diff(np.frombuffer(lists.buffers()[1], np.int32)[lists.offset:lists.offset + len(lists) + 1]) // ENTRY.itemsize
            entries = np.frombuffer(b"".join(lists.to_pylist()), ENTRY)
            docs.append(np.repeat(batch.column(1).to_numpy() << 32, width) | entries["low"].astype(np.int64))
            pieces.append(np.repeat(sizes, width) * entries["times"])
            held += len(entries)
            if held > 4_000_000:
                yield total()
                docs, pieces, held = [], [], 0
        if docs:
            yield total()

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the sums of each block; rows come sorted by block."""
        held = np.empty(0, SUM)
        for batch in batches:
            for block, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums = np.frombuffer(sums.as_py(), SUM)
                if len(held) and held["doc"][0] >> BLOCK != block:
                    yield pa.RecordBatch.from_arrays([pa.array(held["doc"]), pa.array(held["tokens"])], ["doc_id", "n_tokens"])
                    held = held[:0]
                held = add_up(np.concatenate((held["doc"], sums["doc"])), np.concatenate((held["tokens"], sums["tokens"])))
        yield pa.RecordBatch.from_arrays([pa.array(held["doc"]), pa.array(held["tokens"])], ["doc_id", "n_tokens"])

    texts = docs.where((F.length(text_col) > 0) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    lists = texts.mapInArrow(listed, "word string, high long, docs binary")
    return (lists.repartition("word").sortWithinPartitions("word").mapInArrow(summed, "block long, sums binary")
            .repartition("block").sortWithinPartitions("block").mapInArrow(finished, "doc_id long, n_tokens long"))

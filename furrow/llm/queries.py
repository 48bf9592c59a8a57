"""Corpus jobs with production settings: each takes (spark, root) and reads the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.llm import cover_tree, decontamination, language, line_dedup, packing, quality, repeated_text, sharding, simhash, warc, whitening
from furrow.llm.common import read_table, staged, utf8_size, with_row_id
from furrow.llm.tokens import count_tokens, read_tokenizer


# Documents that score lower are rejected.
QUALITY_BAR = 0.3


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """40 shards whose document counts differ by one at most; documents with equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (utf8_size(F.col("text")) + 16).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"))
    return sharding.balanced_shards(staged(docs), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when lines found in five or more documents are dropped."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies of each document, by fingerprints at most 4 bits apart."""
    found = simhash.near_copy_groups(read_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each document ended by token 2."""
    pieces = staged(packing.token_pieces(read_table(spark, root, "documents"), read_tokenizer(tokenizer or default_tokenizer()), 1024, 2))
    return packing.pack(pieces, 1024).select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                                             "sequence_id", "offset")


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = with_row_id(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = count_tokens(docs, read_tokenizer(tokenizer or default_tokenizer()), id_col="__row").withColumnRenamed("doc_id", "__row")
    # Rows that repeat one another are counted together, so each has its share.
    copies = F.count(F.lit(1)).over(Window.partitionBy("__row"))
    n = F.coalesce(F.col("n_tokens") / F.col("copies"), F.lit(0)).cast("long")
    return (docs.select("doc_id", "__row", utf8_size(F.col("text")).alias("n_bytes")).withColumn("copies", copies).join(counts, "__row", "left")
            .select("doc_id", "n_bytes", n.alias("n_tokens"), (n > 1024).alias("over_limit")))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "in_reach")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels; the others are held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, read_table(spark, root, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                                     (F.col("score") >= QUALITY_BAR).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = staged(read_table(spark, root, "embeddings").where(usable).select("vec_id", whole.alias("vector")))
    return cover_tree.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when all passages of 200 bytes that occur twice are removed."""
    left = repeated_text.remove_repeated(read_table(spark, root, "documents"), 200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names or units."""
    return decontamination.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC archives and read back: the digest and size of each payload, and which page holds it."""
    index = warc.write_archives(read_table(spark, root, "pages"))
    return warc.read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all of them, each scaled to variance 1.

    Entries are whole steps of 1/64 from an origin far below any of them, so sums over any number of rows are exact.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_table(spark, root, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return whitening.whiten(vectors, 32)

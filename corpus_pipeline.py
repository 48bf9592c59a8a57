"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root): the documents that the stage before kept, and the folder with the other tables.
All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.common import read_table, staged, with_row_id
from furrow.llm.decontamination import contaminated
from furrow.llm.line_dedup import drop_repeated_lines
from furrow.llm.packing import pack, token_pieces
from furrow.llm.quality import fit_quality, keep_quality
from furrow.llm.queries import QUALITY_BAR, default_tokenizer
from furrow.llm.simhash import near_copy_groups
from furrow.llm.tokens import read_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents of low quality, by a model learned from the labelled ones."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return keep_quality(docs, model, QUALITY_BAR)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that five or more documents share; a document left without text goes too."""
    kept = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.length(F.trim("text")) > 0))
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    rows = with_row_id(docs)
    first = near_copy_groups(rows, shingle=4, max_bits=4, id_col="__row").where("doc_id = component_id").select(F.col("doc_id").alias("__row"))
    return rows.join(first, "__row", "left_semi").dropDuplicates(["__row"]).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = with_row_id(docs)
    found = contaminated(rows, read_table(spark, root, "benchmark"), id_col="__row")
    return rows.join(found.select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 1024."""
    return pack(staged(token_pieces(docs, read_tokenizer(default_tokenizer()), 1024, 2)), 1024)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, root))
    return docs

"""Drops lines that repeat across documents: license lines, menus, disclaimers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import staged, with_row_id

# The ASCII white space stripped from both ends of a line before lines are compared.
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line as it is compared: ASCII white space stripped, A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is much faster than translate() and the same on pure ASCII.
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_repeated_lines(docs: DataFrame, min_documents: int = 5, min_chars: int = 40,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in ``min_documents`` or more documents, except in the last such document.

    Lines are exploded with their position, normalised and hashed; distinct documents are
    counted per hash, and the lines over the threshold lose all their copies except those in the
    largest ``id_col`` holding them. What is left is joined in the old order. Lines whose
    normalised form has fewer than ``min_chars`` characters always stay.

    Returns the columns of ``docs`` with the shortened text, plus ``n_lines`` (before dropping) and
    ``n_dropped``; input columns of these two names are replaced. A null text counts as one
    empty line and stays null; an empty table gives an empty table. Rows that share a document id count
    as one document. Rows without an id count as none, but lose the same lines.
    """
    lines = F.split(F.coalesce(F.col(text_col), F.lit("")), "\n", -1)
    key = line_key(F.col("line"))
    rows = with_row_id(docs, id_col, text_col)
    found = staged(
        rows.select(F.col(id_col).alias("__doc"), "__row", F.posexplode(lines).alias("place", "line"))
        .where(F.length("line") >= min_chars)
        .select("__doc", "__row", "place", key.alias("key")).where(F.length("key") >= min_chars)
        # Two 64-bit hashes: with one, chance collisions would drop lines of a large corpus.
        .select("__doc", "__row", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    common = (found.groupBy("h1", "h2")
              .agg(F.count_distinct("__doc").alias("documents"), F.max("__doc").alias("keeper"))
              .where(F.col("documents") >= min_documents).drop("documents"))
    gone = (found.join(common, ["h1", "h2"]).where(~F.col("__doc").eqNullSafe(F.col("keeper")))
            .groupBy("__row").agg(F.array_sort(F.collect_set("place")).alias("__gone")))

    # The stretches between dropped lines, so that the work stays linear in the number of lines.
    kept = F.expr("""flatten(transform(sequence(0, array_size(__gone)), i -> slice(__lines,
        if(i = 0, 0, get(__gone, i - 1) + 1) + 1,
        coalesce(get(__gone, i), array_size(__lines)) - if(i = 0, 0, get(__gone, i - 1) + 1))))""")
    joined = rows.join(gone, "__row", "left").withColumn("__lines", lines)
    text = F.when(F.col("__gone").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")).alias(text_col)
    counts = {"n_lines": F.array_size("__lines").cast("long"),
              "n_dropped": F.coalesce(F.array_size("__gone"), F.lit(0)).cast("long")}
    return joined.select([text if c == text_col else F.col(c) for c in docs.columns if c not in counts]
                         + [v.alias(k) for k, v in counts.items()])

"""Finds documents that hold benchmark items, even with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import staged, with_row_id

# Units of measure and money that count as one when they follow a number.
UNITS = ("mm|cm|dm|m|km|in|inch|inches|ft|feet|yd|yards|mile|miles|metre|metres|meter|meters|mg|g|kg|t|oz|lb|lbs|pound|pounds|gram|grams|ton|tons|"
         "ml|cl|l|litre|litres|liter|liters|gallon|gallons|s|sec|second|seconds|min|minute|minutes|h|hour|hours|day|days|week|weeks|month|months|"
         "year|years|mph|kmh|percent|usd|eur|gbp|dollar|dollars|euro|euros|cent|cents")
BROADCAST_WINDOWS = 1_000_000  # 24 bytes each; more are joined by a shuffle
# Letters of scripts that put no spaces between words; each counts as a word of its own: Thai and Lao, Burmese, Khmer,
# Japanese syllables, and Chinese characters. Ranges are much faster than the names of the scripts.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF]"
SHORTEST = 4  # fewer words than these occur in any text


def plain_numbers(text: Column) -> Column:
    """The text ready to be split into words: signs inside numbers are taken out, and letters of unspaced scripts set apart."""
    text = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return F.regexp_replace(text, r"(?<=\d)[.,:/](?=\d)", "")


def split_words(text: Column) -> Column:
    """Runs of letters, digits and underscores, in lower case; leading separators don't count."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}_]+"), lambda word: word != "")


def template_words(numbers: Column, names: bool = True) -> Column:
    """The words of a text with placeholders: 0 for digits, _n for names, _u for units after a number.

    A name is a capitalised word after another word, not at the start of a sentence; without ``names`` these
    stay plain words. Each word keeps its place, so the result lines up with ``split_words(numbers)``.
    """
    words = F.regexp_replace(numbers, r"\d+", "0")
    if names:
        words = F.regexp_replace(words, r"\p{Lu}(?<=[\p{L}\p{N},;] \p{Lu})\p{L}+", "_n")
    return split_words(F.regexp_replace(words, rf"0( ?)(?i:{UNITS})(?![\p{{L}}\p{{N}}_])", "0$1_u"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def template_forms(numbers: Column) -> Column:
    """The template words with names as placeholders and, if they differ, with names as plain words.

    Capitals say nothing about names in headings and texts all in capitals; there the second form matches.
    """
    return F.array_distinct(F.array(template_words(numbers), template_words(numbers, names=False)))


def template_windows(words: Column, size: int) -> Column:
    """(place, hash) of every run of ``size`` words; none for shorter texts."""
    def windows(hashes: Column) -> Column:
        return F.when(F.size(hashes) >= size, F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size), lambda i: F.xxhash64(F.slice(hashes, i + 1, size))))

    return once(F.transform(words, lambda word: F.xxhash64(word)), windows)


def copied_short_items(texts: DataFrame, items: DataFrame, size: int, share: float) -> DataFrame:
    """Pairs for items (item_id, item_values) without a usable template: their words, unchanged and in a row.

    Items of up to ``size`` words must be there whole, longer ones in part (``share`` of their runs of ``size`` words).
    """
    width = F.least(F.size("item_values"), F.lit(size))
    # At most ``size`` different widths.
    widths = [r[0] for r in items.select(width).distinct().collect()]
    runs = lambda words, n: F.transform(template_windows(words, n), lambda x: F.struct(F.lit(n).alias("width"), x.alias("run")))
    pick = F.coalesce(*(F.when(width == n, runs(F.col("item_values"), n)) for n in widths))
    windows = staged(items.select("item_id", F.posexplode(pick).alias("item_place", "at")).select("item_id", "item_place", "at.*"))
    totals = windows.groupBy("item_id").agg(F.count(F.lit(1)).alias("all"))
    all_runs = once(split_words(plain_numbers(F.col("text"))), lambda x: F.flatten(F.array(*(F.coalesce(runs(x, n), F.array()) for n in widths))))
    found = texts.select("doc", "doc_id", F.explode(all_runs).alias("at")).select("doc", "doc_id", "at.*")
    known = windows if windows.count() > BROADCAST_WINDOWS else F.broadcast(windows)
    return (found.join(known, ["width", "run"]).groupBy("doc", "doc_id", "item_id").agg(F.count_distinct("item_place").alias("held"))
            .join(totals, "item_id").withColumn("share", F.col("held") / F.col("all")).where(F.col("share") >= share)
            .select("doc_id", "item_id", "share", F.lit(0).alias("changed_values")))


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, share: float = 0.4, quote: int = 20,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of documents and benchmark items (item_id, text) where the document holds the item's wording.

    Numbers, names and units become typed placeholders in both; windows of ``size`` template words are
    hashed and joined, once with names as placeholders and once as plain words, so that capitals don't matter; a window is
    found if either form is. Windows with fewer than half plain words say too little and don't count. For the documents found this way the
    values behind the placeholders are compared: within one alignment, an item's value must
    always stand for the same value of the document, and the other way round; windows of other alignments are
    left out. A pair counts if at least ``share`` of the item's windows remain, of all or of those that count with names as placeholders.
    It also counts if half of the item's words stand unchanged in these alignments, as in a short item with a few edits, or if
    the document quotes ``quote`` words of the item in a row, whatever share of it that is and whatever the values around them.

    Items too short for a window, or made mostly of numbers and names, are looked for by their words as they stand (``copied_short_items``).

    Returns doc_id, item_id, share and changed_values (values of the item that differ in the document). Null texts match
    nothing, nor do items of fewer than SHORTEST words. Without documents or items there are no rows. Documents that share an id are judged one by one
    and give one pair with the best share; those without an id have a null doc_id. Items without an id are left out.
    """
    plain = F.col("numbers")
    items = staged(benchmark.where("item_id is not null").select("item_id", plain_numbers(F.col("text")).alias("numbers"))
                   .select("item_id", template_forms(plain).alias("item_forms"), split_words(plain).alias("item_values"))
                   .withColumn("item_words", F.get("item_forms", F.lit(0)))
                   .dropDuplicates(["item_id"]))
    slots = F.size(F.filter(F.slice("words", F.col("item_place") + 1, size), lambda w: w.isin("0", "_n", "_u")))
    windows = staged(items.select("item_id", F.posexplode("item_forms").alias("form", "words"))
                     .select("item_id", "form", "words", F.posexplode(template_windows(F.col("words"), size)).alias("item_place", "window"))
                     .where(slots * 2 <= size).select("item_id", "form", "item_place", "window"))
    hashes = windows.select("window").distinct()
    if windows.count() <= BROADCAST_WINDOWS:
        hashes = F.broadcast(hashes)

    texts = with_row_id(docs, id_col, text_col).select(F.col("__row").alias("doc"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = staged(texts.select("doc", F.explode(once(plain_numbers(F.col("text")), template_forms)).alias("words"))
                   .select("doc", F.posexplode(template_windows(F.col("words"), size)).alias("doc_place", "window"))
                   .join(hashes, "window"))
    hits = found.join(windows, "window").select("doc", "item_id", "item_place", (F.col("doc_place") - F.col("item_place")).alias("shift"))
    totals = windows.groupBy("item_id").agg(F.collect_set("item_place").alias("all"), F.collect_set(F.when(F.col("form") == 0, F.col("item_place"))).alias("typed"))
    part = lambda side: F.try_divide(F.size(F.array_intersect("held", side)), F.size(side))
    likely = staged(hits.groupBy("doc", "item_id", "shift").agg(F.collect_set("item_place").alias("places")))

    # Only the documents found are read again, for the values behind their placeholders.
    values = (texts.join(likely.select("doc").distinct(), "doc", "left_semi")
              .select("doc", "doc_id", split_words(plain_numbers(F.col("text"))).alias("doc_values")).dropDuplicates(["doc"]))
    spots = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + size - 1))))
    slot = F.filter(spots, lambda p: F.get("item_words", p).isin("0", "_n", "_u"))
    pairs = F.array_distinct(F.transform(slot, lambda p: F.struct(
        F.get("item_values", p).alias("item"), F.get("doc_values", p + F.col("shift")).alias("doc"))))
    distinct = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda x: x[side])))
    same = lambda p: F.get("item_values", p) == F.get("doc_values", p + F.col("shift"))
    # The words in a row up to each place, and the most so far.
    run = F.aggregate(F.sequence(F.lit(0), F.size("item_values") - 1), F.array(F.lit(0), F.lit(0)), lambda x, p: F.when(
        same(p), F.array(F.get(x, F.lit(0)) + 1, F.greatest(F.get(x, F.lit(0)) + 1, F.get(x, F.lit(1))))).otherwise(F.array(F.lit(0), F.get(x, F.lit(1)))),
        lambda x: F.get(x, F.lit(1)))
    whole = (distinct("item") == F.size("pairs")) & (distinct("doc") == F.size("pairs"))
    # Of an alignment with mixed-up values only the windows without any change are left.
    exact = F.filter("places", lambda p: F.forall(F.sequence(p, p + size - 1), same))
    pairs_found = (likely.join(items, "item_id").join(values, "doc").withColumn("pairs", pairs).withColumns({"run": run, "whole": whole})
            .where(F.col("whole") | (F.col("run") >= quote))
            .withColumn("places", F.when(F.col("whole"), F.col("places")).otherwise(exact))
            .withColumn("copied", F.filter(F.sequence(F.lit(0), F.size("item_values") - 1), same))
            .select("doc", "doc_id", "item_id", "places", "copied", "run", F.size("item_values").alias("words"), F.size(F.filter("pairs", lambda x: x["item"] != x["doc"])).alias("changed"))
            .groupBy("doc", "doc_id", "item_id").agg(F.array_distinct(F.flatten(F.collect_set("places"))).alias("held"), F.max("changed").alias("changed_values"),
                 F.size(F.array_distinct(F.flatten(F.collect_set("copied")))).alias("copied"), F.max("run").alias("run"), F.max("words").alias("words"))
            .join(totals, "item_id").withColumn("share", F.greatest(part("all"), part("typed")))
            .where((F.col("share") >= share) | (F.col("copied") * 2 >= F.col("words")) | (F.col("run") >= quote))
            .select("doc_id", "item_id", "share", "changed_values"))
    bare = staged(items.join(windows, "item_id", "left_anti").where(F.size("item_values") >= SHORTEST).select("item_id", "item_values"))
    if not bare.isEmpty():
        pairs_found = pairs_found.unionByName(copied_short_items(texts, bare, size, share))
    return pairs_found.groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "changed_values")).alias("best")).select("doc_id", "item_id", "best.*")

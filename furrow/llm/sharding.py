"""Splits a corpus into shards of equal size that keep linked documents together."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import number_rows, staged


def place_large(sizes: dict[int, int], quota: list[int]) -> dict[int, list[tuple[int, int]]]:
    """Shards for links of the given sizes, the largest first: (shard, documents) for each part of a link.

    A link goes whole to the shard that it fills best. One that fits nowhere fills the emptiest shard, and what is left
    of it is placed like any other.
    """
    room, parts, least = list(quota), {link: [] for link in sizes}, max(1, min(quota))
    heapify(todo := [(-n, link) for link, n in sizes.items()])
    while todo:
        n, link = heappop(todo)
        fits = [s for s, free in enumerate(room) if free >= -n]
        # Among empty shards the smaller ones are filled, as a link may need the larger.
        shard = min(fits, key=room.__getitem__) if fits else max(range(len(room)), key=lambda s: (min(room[s], least), -room[s]))
        taken = min(-n, room[shard])
        room[shard] -= taken
        parts[link].append((shard, taken))
        if taken < -n:
            heappush(todo, (n + taken, link))
    return parts


def balanced_shards(links: DataFrame, shards: int, rounds: int = 6) -> DataFrame:
    """Balanced label propagation: put every document into one of ``shards`` shards.

    ``links`` has one row per document: ``doc_id`` and ``link`` (a long; documents that share a value are
    linked; null: no links). Links with more documents than a quarter of a shard are placed first, the largest before
    the others; only those that no shard has room for are cut, into parts that fill shards (``place_large``).
    The other documents start scattered. In each round every link finds the
    shard that holds most of its documents, and its other documents move there as far as the
    shard's quota allows; links turned away try the next best shard with room in the next round.
    Links that are still apart after the last round go together into the room that is left, and are cut only if no shard has
    enough of it. Unlinked documents then fill the gaps, so shard sizes differ by one document at most.

    Returns the columns of ``links`` but for ``link``, and shard (from 0) and slot (0, 1, 2, ... within the shard);
    input columns of these two names are replaced. Rows that repeat a doc_id or have none are
    placed as separate documents. An empty table gives an empty table.
    """
    others = [c for c in links.columns if c not in ("doc_id", "link", "shard", "slot")]
    row = F.struct("doc_id", *others).alias("row")
    spread = F.xxhash64("doc_id")
    links = links.select("doc_id", row, F.coalesce("link", F.xxhash64(F.lit("unlinked"), "doc_id")).alias("link"))
    n = links.count()
    quota = [n // shards + (s < n % shards) for s in range(shards)]
    part = max(1, n // shards // 4)

    # A few links for each shard can be this large, whatever the size of the corpus.
    sizes = links.groupBy("link").agg(F.count(F.lit(1)).alias("members"))
    placed = place_large(dict(sizes.where(F.col("members") > part).collect()), quota)
    room = list(quota)
    for parts in placed.values():
        for shard, taken in parts:
            room[shard] -= taken
    ends = [(link, list(accumulate(taken for _, taken in parts)), [shard for shard, _ in parts]) for link, parts in placed.items()]
    large = F.broadcast(links.sparkSession.createDataFrame(ends, "link long, ends array<long>, shards array<int>"))
    own = links.join(large, "link").withColumn("spread", F.xxhash64("row"))
    # Only links in several parts need their documents numbered.
    cut = number_rows(staged(own.where(F.size("ends") > 1)), ["link"], "spread", "doc_id", "number", n)
    parts = own.where(F.size("ends") == 1).withColumn("number", F.lit(0).cast("long")).unionByName(cut)
    home = F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("number"))))
    # Large links have negative numbers and others positive ones, so they come first in their shard.
    first, later = F.lit(-2**63), F.lit(2**63 - 1)
    parts = (parts.withColumn("shard", home).select(
        "doc_id", "row", F.when(F.size("ends") == 1, F.col("link")).otherwise(F.xxhash64("link", "shard")).bitwiseOR(first).alias("link"),
        F.lit(True).alias("linked"), "shard"))
    free = [s for s in range(shards) if room[s] > part] or list(range(shards))
    small = links.join(sizes.where(F.col("members") <= part), "link").select(
        "doc_id", "row", F.col("link").bitwiseAND(later).alias("link"), (F.col("members") > 1).alias("linked"),
        F.get(F.array(*map(F.lit, free)), F.pmod(spread, F.lit(len(free))).cast("int")).alias("shard"))
    state = staged(parts.unionByName(small))

    for turn in range(rounds):
        cells = state.where("linked").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        # One row per shard: documents of links that are whole there already.
        settled = (cells.groupBy("link").agg(F.count(F.lit(1)).alias("k"), F.max("shard").alias("shard"), F.sum("n").alias("n"))
                   .where("k = 1").groupBy("shard").agg(F.sum("n")).collect())
        room = list(quota)
        for shard, used in settled:
            room[shard] -= used
        space = F.get(F.array(*[F.lit(int(r)) for r in room]), F.col("shard"))
        # Only links still spread over several shards look for a home, among the shards that could take them whole.
        wish = (cells.groupBy("link").agg(
            F.count(F.lit(1)).alias("k"), F.sum("n").alias("members"),
            F.collect_list(F.struct("n", F.xxhash64("link", "shard", F.lit(turn)).alias("tie"), "shard", space.alias("space"))).alias("at"))
            .where("k > 1")
            .select("link", "members", F.expr("array_max(filter(at, x -> x.space >= members))").alias("best"))
            .where("best is not null").select("link", "members", F.col("best.shard").alias("target")))
        wish = staged(wish)
        asked = dict(wish.groupBy("target").agg(F.sum("members")).collect())
        if not asked:
            break
        # A shard asked for more than it can take accepts an evenly drawn share of the links.
        share = [min(1.0, max(0.0, room[s] / asked[s])) if s in asked else 0.0 for s in range(shards)]
        draw = F.pmod(F.xxhash64("link", F.lit(-1 - turn)), F.lit(1 << 20)) / float(1 << 20)
        moves = wish.where(draw < F.get(F.array(*map(F.lit, share)), F.col("target"))).select("link", "target")
        state = staged(state.join(moves, "link", "left")
                       .select("doc_id", "row", "link", "linked", F.coalesce("target", "shard").alias("shard")))

    # Links that are whole and fit take the first slots of their shard.
    linked = state.where("linked").select("doc_id", "row", "link", "shard")
    spread_out = linked.groupBy("link").agg(F.min("shard").alias("a"), F.max("shard").alias("b")).where("a < b").select("link")
    placed = staged(number_rows(staged(linked.join(spread_out, "link", "left_anti")), ["shard"], "link", "doc_id", "slot", n))
    pick = lambda values, at: F.get(F.array(*(F.lit(int(v)) for v in values)), at)
    late = staged(placed.groupBy("link", "shard").agg(F.max("slot").alias("last")).where(F.col("last") >= pick(quota, F.col("shard"))).select("link"))
    stay = placed.join(late, "link", "left_anti").select("row", "shard", "slot")
    taken = dict(stay.groupBy("shard").count().collect())

    # All others go side by side into the room that is left. Those that would lie across the end of a shard, fewer than there
    # are shards, are placed one by one where they fit.
    rest = staged(linked.join(spread_out, "link", "left_semi").unionByName(linked.join(late, "link", "left_semi"))
                  .select("doc_id", "row", "link").withColumn("all", F.lit(0)))
    ends = list(accumulate(quota[s] - taken.get(s, 0) for s in range(shards)))
    rest = staged(number_rows(rest, ["all"], "link", "doc_id", "turn", n))
    at = lambda turn, ends: F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= turn))
    spans = rest.groupBy("link").agg(F.min("turn").alias("start"), F.count(F.lit(1)).alias("members"))
    spans = staged(spans.withColumns({"home": at(F.col("start"), ends), "end": at(F.col("start") + F.col("members") - 1, ends)}))
    room = [quota[s] - taken.get(s, 0) for s in range(shards)]
    for shard, used in spans.where("home = end").groupBy("home").agg(F.sum("members")).collect():
        room[shard] -= used
    across = place_large(dict(spans.where("home < end").select("link", "members").collect()), room)
    homes = links.sparkSession.createDataFrame(
        [(link, list(accumulate(k for _, k in parts)), [s for s, _ in parts]) for link, parts in across.items()], "link long, ends array<long>, shards array<int>")
    own = F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("turn") - F.col("start"))))
    moved = staged(rest.join(spans, "link").join(F.broadcast(homes), "link", "left")
                   .select("doc_id", "row", "link", F.coalesce(own, "home").alias("shard")))
    moved = number_rows(moved, ["shard"], "link", "doc_id", "slot", n).withColumn(
        "slot", F.col("slot") + pick([taken.get(s, 0) for s in range(shards)], F.col("shard"))).select("row", "shard", "slot")
    stay = staged(stay.unionByName(moved))

    # Unlinked documents fill up every shard.
    taken = dict(stay.groupBy("shard").count().collect())
    ends = list(accumulate(quota[s] - taken.get(s, 0) for s in range(shards)))
    single = staged(state.where("not linked").select("doc_id", "row", "link").withColumn("all", F.lit(0)))
    fill = number_rows(single, ["all"], "link", "doc_id", "turn", n).withColumn("shard", at(F.col("turn"), ends))
    fill = fill.withColumn("slot", F.col("turn") - pick([0, *ends[:-1]], F.col("shard")) + pick([taken.get(s, 0) for s in range(shards)], F.col("shard")))
    return stay.unionByName(fill.select("row", "shard", "slot")).select(
        "row.*", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))

"""Repair of the order of turns in conversations, at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user's and an assistant's turn. Each turn
becomes a symbol for its role and fault, and the cheapest edits are found block by block (the method of the Four
Russians): what any block of BLOCK symbols does to the costs of all states is looked up in a table built beforehand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.common import staged

SPACE = " \t\n\x0b\x0c\r"
BLOCK = 3
# Costs of the edits; an unfinished turn that stays costs one more.
DELETE, INSERT, REROLE = 3, 2, 2
# States: nothing yet, after the system's, after a user's, after an assistant's turn. The turn to insert comes from the state.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
# The state after keeping a turn of the system, a user, an assistant or another role (rows) in each state (columns).
KEPT = ((1, None, None, None), (2, 2, None, 2), (None, None, 3, None), (None,) * 4)
END = (0, 2 * INSERT, INSERT, 0)
# A turn's mark is 3 * role + WHOLE, CUT or GONE; a turn that has to go has the same symbol whatever its role.
WHOLE, CUT, GONE = range(3)
SYMBOLS = [*(3 * role + fault for role in range(4) for fault in (WHOLE, CUT)), GONE]
LEGAL = {(0, 1), (1, 2), (2, 1)}
# Conversations of more rows or bytes are spread over several tasks, PART rows to a part.
LONG_ROWS, LONG_BYTES, PART = 20_000, 32 << 20, 4096

REPAIRED = "part int, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<role string, text string>>"


def costs_before(after: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """The least cost from each state on, ahead of a turn, given the costs behind it."""
    role, fault = divmod(symbol, 3)
    costs = [DELETE + after[q] for q in range(4)]
    if fault != GONE:
        for q in range(4):
            if KEPT[role][q] is not None:
                costs[q] = min(costs[q], fault + after[KEPT[role][q]])
            costs[q] = min(costs[q], REROLE + fault + after[NEXT[q]])
    for _ in range(3):
        costs = [min(costs[q], INSERT + costs[NEXT[q]]) for q in range(4)]
    return tuple(costs)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], dict[tuple[int, bytes], tuple[int, int]]]:
    """All cost vectors that occur, less their minimum, and for each of them and each block of up to BLOCK symbols
    the vector ahead of the block and what the minimum grows by."""
    vectors, places, moves = [END], {END: 0}, {}
    for at, vector in enumerate(vectors):
        for symbol in SYMBOLS:
            costs = costs_before(vector, symbol)
            low = min(costs)
            costs = tuple(c - low for c in costs)
            if costs not in places:
                places[costs] = len(vectors)
                vectors.append(costs)
            moves[at, bytes([symbol])] = places[costs], low
    for size in range(2, BLOCK + 1):
        for at, block in product(range(len(vectors)), map(bytes, product(SYMBOLS, repeat=size))):
            middle, last = moves[at, block[1:]]
            first, rest = moves[middle, block[:1]]
            moves[at, block] = first, last + rest
    return vectors, moves


@cache
def block_edits(after: int, block: bytes, state: int) -> tuple[str, int]:
    """The edits of a block from ``state`` on and the state they lead to; of equally cheap ones the first in the alphabet.

    The vector behind the block is expanded backwards to one vector behind each of its turns.
    """
    vectors, moves = block_tables()
    behind = [after]
    for at in range(len(block) - 1, 0, -1):
        behind.insert(0, moves[behind[0], block[at:at + 1]][0])
    edits = ""
    for symbol, vector in zip(block, behind):
        costs, ahead = vectors[vector], costs_before(vectors[vector], symbol)
        role, fault = divmod(symbol, 3)
        while ahead[state] != DELETE + costs[state] and ahead[state] == INSERT + ahead[NEXT[state]]:
            edits, state = edits + "I", NEXT[state]
        kept = None if fault == GONE else KEPT[role][state]
        if ahead[state] == DELETE + costs[state]:
            edits += "D"
        elif kept is not None and ahead[state] == fault + costs[kept]:
            edits, state = edits + "K", kept
        else:
            edits, state = edits + "R", NEXT[state]
    return edits, state


def blocks_of(symbols: bytes) -> list[bytes]:
    return [symbols[i:i + BLOCK] for i in range(0, len(symbols), BLOCK)]


def vectors_behind(blocks: list[bytes], after: int) -> tuple[list[int], int, int]:
    """The vector behind each block, the one ahead of them all, and how much the minimum grows."""
    moves, behind, cost = block_tables()[1], [], 0
    for block in reversed(blocks):
        behind.append(after)
        after, more = moves[after, block]
        cost += more
    return behind[::-1], after, cost


def edit(symbols: bytes, after: int = 0, state: int = 0, last: bool = True) -> str:
    """The cheapest edits of a run of turns that starts in ``state``, given the vector behind it."""
    blocks, edits = blocks_of(symbols), []
    for block, behind in zip(blocks, vectors_behind(blocks, after)[0]):
        letters, state = block_edits(behind, block, state)
        edits.append(letters)
    return "".join(edits) + ("I" * (END[state] // INSERT) if last else "")


def apply_edits(edits: str, turns: list[tuple[str, str]], marks: bytes, state: int = 0) -> tuple[list[dict[str, str]], int]:
    """The repaired turns, and what the edits cost."""
    left, rows, cost = [], iter(zip(turns, marks)), 0
    for letter in edits:
        if letter == "I":
            state, cost = NEXT[state], cost + INSERT
            left.append({"role": ROLES[state], "text": ""})
            continue
        (role, text), mark = next(rows)
        if letter == "D":
            cost += DELETE
        else:
            state = KEPT[mark // 3][state] if letter == "K" else NEXT[state]
            cost += mark % 3 + (REROLE if letter == "R" else 0)
            left.append({"role": role if letter == "K" else ROLES[state], "text": text})
    return left, cost


def report(part: int, gaps: int, turns: list[tuple[str, str]], marks: bytes, again: list[bool], before: int | None = None,
           after: int = 0, state: int = 0, last: bool = True) -> tuple:
    """The fields of REPAIRED for a run of turns; ``before`` is the mark of the turn ahead of it."""
    symbols = bytes(GONE if copy or mark % 3 == GONE else mark for mark, copy in zip(marks, again))
    edits = edit(symbols, after, state, last)
    left, cost = apply_edits(edits, turns, marks, state)
    blank = sum(mark % 3 == GONE for mark in marks)
    roles = [mark // 3 for mark in (marks if before is None else bytes([before]) + marks)]
    return (part, gaps, blank, symbols.count(GONE) - blank, sum(symbol % 3 == CUT for symbol in symbols),
            sum(pair not in LEGAL for pair in zip(roles, roles[1:])), cost, edits, left)


def mark_of(role: Column, text: Column) -> Column:
    """The mark of a turn: its role by the initial, and whether it is whole, unfinished or blank."""
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (3 * kind + F.when(end == "", GONE).when(end.isin(".", "!", "?"), WHOLE).otherwise(CUT)).cast("int")


def to_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most ``size``."""
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*block), schema.types)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*block), schema.types)], schema=schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repaired_type() -> pa.Schema:
    turns = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    numbers = [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), *numbers, ("audit", pa.string()), ("turns", turns)])


def split_long(turns: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The marked turns of conversations that fit into memory, and those of long ones, if there are any."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), mark_of(role, text).alias("mark"))
    sizes = rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes"))
    long = staged(sizes.where((F.col("rows") > LONG_ROWS) | (F.col("bytes") > LONG_BYTES)).select(F.col("conv_id").alias("long_id")))
    if long.isEmpty():
        return rows, None
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    return rows.join(long, is_long, "left_anti"), rows.join(long, is_long, "left_semi")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (conv_id long, turn long, role string, text string).

    Returns conv_id and the columns of REPAIRED, one row for each conversation. Only those of more than LONG_ROWS rows or
    LONG_BYTES bytes have several, numbered by ``part`` from 0, whose numbers add up and whose edits and turns follow
    one another. ``gaps`` counts missing turn numbers. A turn's first fault counts: ``blank``, ``duplicate`` (role and
    text occurred before) or ``truncated`` (no ``.``, ``!`` or ``?`` at the end). ``illegal`` counts neighbours whose roles
    can't follow each other. ``audit`` has the initials of the edits (keep, rerole, delete, insert), ``turns`` what they leave.

    Turns are taken by number, those without one first, and equal numbers by role and text. A missing role or text counts as
    one space. Rows without a conv_id form one conversation. An empty table gives no rows.
    """
    short, long = split_long(turns)
    return repair_whole(short) if long is None else repair_whole(short).unionByName(repair_in_parts(long))


def repair_whole(rows: DataFrame) -> DataFrame:
    """Repair conversations that each fit into memory."""
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=itemgetter(0)):
                _, numbers, roles, texts, marks = zip(*group)
                pairs, seen, again = list(zip(roles, texts)), set(), []
                for pair in pairs:
                    again.append(pair in seen)
                    seen.add(pair)
                known = {x for x in numbers if x is not None}
                gaps = max(known) - min(known) + 1 - len(known) if known else 0
                yield conv_id, *report(0, gaps, pairs, bytes(marks), again)
        yield from to_batches(reports(), repaired_type())

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(repair, f"conv_id long, {REPAIRED}"))


def repair_in_parts(rows: DataFrame) -> DataFrame:
    """Repair conversations of any length, each by many tasks.

    What a part does to every cost vector and state is worked out on its own. Chaining these maps gives each part the vector
    behind it and the state it starts in, and then all parts are traced at the same time.
    """
    # The start of a text keeps the order of whole texts, and the sampled bounds of the ranges small.
    ordered = staged(rows.withColumn("start", F.left("text", F.lit(64))).repartitionByRange("conv_id", "turn", "role", "start")
                     .sortWithinPartitions("conv_id", "turn", "role", "text").drop("start").withColumn("at", F.monotonically_increasing_id()))
    same = F.md5(F.concat_ws(" ", F.coalesce(F.col("conv_id").cast("string"), F.lit("-")), F.length("role"), "role", "text"))
    first = ordered.groupBy(same.alias("same")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    parts = staged(ordered.withColumn("same", same).join(first, "same", "left")
                   .withColumn("again", F.coalesce(F.col("at") > F.col("first"), F.lit(False)))
                   .groupBy("conv_id", F.floor(F.col("at") / PART).alias("place"))
                   .agg(F.sort_array(F.collect_list(F.struct("at", "role", "text", "mark", "again"))).alias("rows"))
                   .select("conv_id", "place", "rows", F.transform("rows", lambda x: x["mark"]).alias("marks"),
                           F.transform("rows", lambda x: x["again"]).alias("again")))
    pieces = "vectors array<int>, states array<array<int>>, last_mark int"

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for conv_id, place, marks, again in zip(*(column.to_pylist() for column in batch.columns)):
                blocks = blocks_of(bytes(GONE if copy or mark % 3 == GONE else mark for mark, copy in zip(marks, again)))
                ahead, ends = [], []
                for after in range(len(block_tables()[0])):
                    behind, vector, _ = vectors_behind(blocks, after)
                    ahead.append(vector)
                    states = [0, 1, 2, 3]
                    for block, vector in zip(blocks, behind):
                        states = [block_edits(vector, block, state)[1] for state in states]
                    ends.append(states)
                found.append({"conv_id": conv_id, "place": place, "vectors": ahead, "states": ends, "last_mark": marks[-1]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("vectors", pa.list_(pa.int32())),
                                                               ("states", pa.list_(pa.list_(pa.int32()))), ("last_mark", pa.int32())]))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, pa.int64()) for name in ("key_id", "key_place")] + [(name, pa.int32()) for name in ("part", "after", "state", "before")]
                           + [("last", pa.bool_())])

        def links() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=itemgetter(0)):
                group = list(group)
                after = [0]
                for _, _, vectors, _, _ in reversed(group[1:]):
                    after.append(vectors[after[-1]])
                state, before = 0, None
                for part, ((_, place, _, states, last_mark), vector) in enumerate(zip(group, reversed(after))):
                    yield conv_id, place, part, vector, state, before, part == len(group) - 1
                    state, before = states[vector][state], last_mark
        yield from to_batches(links(), schema)

    # A few numbers for each PART rows, so that even a very long conversation fits into one task here.
    links = (parts.select("conv_id", "place", "marks", "again").mapInArrow(outline, f"conv_id long, place long, {pieces}")
             .repartition("conv_id").sortWithinPartitions("conv_id", "place")
             .mapInArrow(chain, "key_id long, key_place long, part int, after int, state int, before int, last boolean"))
    gaps = ordered.groupBy(F.col("conv_id").alias("gap_id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    linked = (parts.join(links, F.col("conv_id").eqNullSafe(F.col("key_id")) & (F.col("place") == F.col("key_place")))
              .join(gaps, F.col("conv_id").eqNullSafe(F.col("gap_id"))))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, turns, part, gaps, before, after, state, last in rows_of(batches):
                yield conv_id, *report(part, 0 if part else gaps, [(x["role"], x["text"]) for x in turns], bytes(x["mark"] for x in turns),
                                       [x["again"] for x in turns], before, after, state, last)
        yield from to_batches(reports(), repaired_type(), 1)

    return (linked.select("conv_id", "rows", "part", "gaps", "before", "after", "state", "last")
            .mapInArrow(repair, f"conv_id long, {REPAIRED}"))


def repair_digests(turns: DataFrame) -> DataFrame:
    """As ``repair_turns``, but with one row for every conversation and, in place of its turns, ``repaired_sha256``.

    The digest is taken over ``role:text`` of all turns, joined by line breaks. The parts of a long conversation pass through
    one task for it, one after the other, as a digest depends on all that comes before.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    short, long = split_long(turns)
    whole = repair_whole(short).select("conv_id", *counts, "audit", F.sha2(lines.cast("binary"), 256).alias("repaired_sha256"))
    if long is None:
        return whole

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def digests() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), key=itemgetter(0)):
                total, audit, found, started = [0] * len(counts), [], hashlib.sha256(), False
                for _, _, *numbers, edits, text, some in group:
                    total = [a + b for a, b in zip(total, numbers)]
                    audit.append(edits)
                    if some:
                        found.update((("\n" if started else "") + text).encode())
                        started = True
                yield conv_id, *total, "".join(audit), found.hexdigest()
        yield from to_batches(digests(), schema)

    parts = (repair_in_parts(long).select("conv_id", "part", *counts, "audit", lines.alias("lines"), (F.size("turns") > 0).alias("some"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "part"))
    return whole.unionByName(parts.mapInArrow(digest, whole.schema))

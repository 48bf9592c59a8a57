"""The corpus operators against plain Python over small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from furrow.llm import cover_tree, decontamination, language, line_dedup, packing, quality, repeated_text, sharding, simhash, tokens
from furrow.llm.queries import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, n_lines string, word string"


def made_up_texts() -> list[str | None]:
    """Invented words in lines, with copies, near copies, shared passages, and null, empty and odd texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioumnrst") for _ in range(rng.randint(2, 7)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, common = line(60), line(12)
    texts = ["\n".join(line(rng.randint(3, 30)) for _ in range(rng.randint(1, 6))) for _ in range(40)]
    texts += [texts[0]] * 9 + [texts[1] + " more", texts[1].upper()]
    texts += [f"{line(20)} {shared} {line(20)}" for _ in range(4)]
    texts += [f"{line(5)}\n \t{common.upper()} \n{line(4)}" for _ in range(6)]
    return texts + [None, "", "", "\n\n", "   ", "é" * 400, "<|endoftext|> a  b", "ab " * 500, "\x0b" + common]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "old", "old") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.read_tokenizer(default_tokenizer())


def test_line_dedup(docs, empty, texts):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(lower)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept))
    got = line_dedup.drop_repeated_lines(docs)
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want
    assert sum(x[2] for x in want.values()) > 10
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_simhash_groups(docs, empty, texts):
    def mark(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    marks, group = {i: mark(t) for i, t in texts.items()}, {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (marks[i] ^ marks[j]).bit_count() <= 4) for i in texts}
    got = simhash.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (marks[i], group[i]) for i in texts}
    assert simhash.near_copy_groups(empty).count() == 0


def test_gray_index_finds_every_near_pair():
    rng = np.random.default_rng(3)
    marks = np.unique(rng.integers(0, 2**63, 30, dtype=np.uint64)[rng.integers(0, 30, 600)] ^ (np.uint64(1) << rng.integers(0, 6, 600, dtype=np.uint64)))
    marks = marks[np.argsort(simhash.gray_rank(marks))]
    a, b = simhash.GrayIndex(np.zeros(len(marks), np.int64), marks).near(np.arange(len(marks)), 4)
    apart = np.bitwise_count(marks[:, None] ^ marks)
    assert set(zip(a, b)) == set(zip(*np.nonzero(np.triu(apart <= 4, 1))))


@pytest.mark.parametrize("bucket", [3000, 2])
def test_repeated_passages(docs, empty, texts, bucket, monkeypatch):
    monkeypatch.setattr(repeated_text, "BUCKET", bucket)
    raw = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(x[i:i + 200] for x in raw.values() for i in range(len(x) - 199))
    want = {}
    for doc, x in raw.items():
        gone = np.zeros(len(x), bool)
        for i in range(len(x) - 199):
            gone[i:i + 200] |= seen[x[i:i + 200]] > 1
        want[doc] = (int(gone.sum()), hashlib.sha256(np.frombuffer(x, np.uint8)[~gone].tobytes()).hexdigest())
    got = {r.doc_id: (sum(s.end - s.start for s in r.spans), r.kept_sha256) for r in repeated_text.remove_repeated(docs).collect()}
    assert got == want
    assert repeated_text.remove_repeated(empty).count() == 0


def test_token_counts_and_packing(docs, empty, texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    counts = {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, tokenizer).collect()}
    assert counts == {i: len(x) for i, x in want.items() if x}
    pieces = packing.token_pieces(docs, tokenizer, 64, 2)
    packed = packing.pack(pieces, 64, small=16, groups=20).toPandas()
    assert packed.groupby("doc_id").length.sum().to_dict() == {i: len(x) + 1 for i, x in want.items()}
    bound = -(-packed.length.sum() // 64)
    assert bound <= packed.sequence_id.nunique() <= 1.1 * bound
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 64
    assert packing.pack(packing.token_pieces(empty, tokenizer, 64, 2), 64).count() == 0
    assert tokens.count_tokens(empty, tokenizer).count() == 0


def test_shards_are_even_and_keep_links(spark):
    # A third of all documents share one link, which no shard can hold.
    rows = [(i, 7 if i % 3 == 0 else 100 + i // 4 if i % 3 == 1 else None) for i in range(1003)]
    placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link long"), 10).toPandas()
    sizes = placed.groupby("shard").slot.apply(sorted)
    assert sorted(map(len, sizes)) == [100] * 7 + [101] * 3 and all(x == list(range(len(x))) for x in sizes)
    shard, links = dict(zip(placed.doc_id, placed.shard)), defaultdict(set)
    for doc, link in rows:
        if link and link != 7:
            links[link].add(shard[doc])
    assert sum(len(x) > 1 for x in links.values()) <= 10
    assert sharding.balanced_shards(spark.createDataFrame([], "doc_id long, link long"), 10).count() == 0


def test_links_that_fit_into_a_shard_stay_whole(spark):
    # Shards of 100: one link of 250, six of 60 to 100, and pairs; in the second case shards of 5 and pairs.
    large = [250, 100, 90, 80, 70, 60, 60]
    for sizes, n, shards in ((large + [2] * 40, 1000, 10), ([2] * 10 + [5], 200, 40)):
        links = [i for i, size in enumerate(sizes) for _ in range(size)]
        rows = list(enumerate(links + [None] * (n - len(links))))
        placed = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, link long"), shards).toPandas()
        assert placed.doc_id.is_unique and placed.groupby("shard").size().tolist() == [n // shards] * shards
        shard, homes = dict(zip(placed.doc_id, placed.shard)), defaultdict(set)
        for doc, link in rows[:len(links)]:
            homes[link].add(shard[doc])
        assert [len(homes[i]) for i, size in enumerate(sizes) if size > n // shards // 4] == [-(-size * shards // n) for size in sizes if size > n // shards // 4]


def test_no_link_is_cut_that_fits(spark):
    # Links of 2 to 60 and some larger ones, beside unlinked documents; then nothing but pairs and triples.
    rng = random.Random(9)
    for sizes, n, most in (([rng.randint(2, 60) for _ in range(225)] + [100, 150, 200, 240, 250, 250], 10_000, 0), ([2 + i % 2 for i in range(3989)], None, 20)):
        links = [i for i, size in enumerate(sizes) for _ in range(size)]
        links += [None] * ((n or len(links)) - len(links))
        placed = sharding.balanced_shards(spark.createDataFrame(list(enumerate(links)), "doc_id long, link long"), 40).toPandas()
        slots = placed.groupby("shard").slot.apply(sorted)
        assert placed.doc_id.is_unique and len(placed) == len(links) and {len(x) for x in slots} <= {len(links) // 40, -(-len(links) // 40)}
        assert all(x == list(range(len(x))) for x in slots)
        homes = placed.assign(link=placed.doc_id.map(dict(enumerate(links)))).dropna().groupby("link").shard.nunique()
        assert (homes > 1).sum() <= most


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate((rng.integers(-90, 90, (300, 8)), np.full((80, 8), 50)))
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(points)], "vec_id long, vector array<long>")
    got = cover_tree.top_products(vectors, vectors.where("vec_id % 20 = 0"), 5, block=64, pivots=8).toPandas()
    for i in range(0, 380, 20):
        scores = points @ points[i]
        best = [j for j in np.lexsort((np.arange(380), -scores)) if j != i][:5]
        rows = got[got.query_id == i].sort_values("rank")
        assert (rows.vec_id.tolist(), rows.score.tolist()) == (best, scores[best].tolist())


def test_decontamination_checks_slots(spark):
    # Made-up benchmark item and documents: a copy, new values, mixed-up values, and a clean text.
    item = "Yesterday the farmer Anna sold 12 apples for 5 dollars, then the farmer Anna gave 12 apples away to a hungry child"
    rows = [(1, f"Intro words. {item} and so on."), (2, item.replace("12", "40").replace("Anna", "Boris")),
            (3, item.replace("12", "40", 1).replace("Anna", "Boris", 1)), (4, "the farmer sold apples then gave a hungry child some"), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.changed_values) for r in decontamination.contaminated(docs, bench).collect()}
    assert got == {1: (9, 0), 2: (9, 2)}
    assert decontamination.contaminated(docs.where("false"), bench).count() == 0


def test_leaks_are_found_whatever_the_capitals(spark):
    # Made-up benchmark items and copies of them in other letters; the second item is in capitals itself.
    item = "Yesterday the farmer Anna sold 12 apples for 5 dollars, then the farmer Anna gave 12 apples away to a hungry child"
    loud = "WHICH RIVER FLOWS THROUGH THE OLD TOWN AND PAST THE MILL BEFORE IT REACHES THE SEA"
    rows = [(1, item.upper()), (2, item.upper().replace("12", "40")), (3, item.title()), (4, item.lower()), (5, loud.lower()), (6, loud),
            (7, "A TEXT IN CAPITALS ABOUT SOMETHING ELSE THAT NOBODY EVER ASKED FOR OR WILL")]
    bench = spark.createDataFrame([(8, item), (9, loud)], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: (r.item_id, r.share, r.changed_values) for r in found} == {
        1: (8, 1.0, 0), 2: (8, 1.0, 1), 3: (8, 1.0, 0), 4: (8, 1.0, 0), 5: (9, 1.0, 0), 6: (9, 1.0, 0)}


def test_leaks_of_parts_of_an_item(spark):
    # Made-up items: a long one that is quoted in part, and a short one with scattered edits.
    words = lambda seed, n: ["".join(random.Random(f"{seed} {i}").choices("aeioumnrst", k=6)) for i in range(n)]
    long, short, other = words("long", 59), words("short", 24), words("other", 60)
    edited = [other[i] if i in (8, 16) else word for i, word in enumerate(short)]
    rows = [(1, other[:9] + long[30:50] + other[9:]), (2, edited), (3, other[:9] + long[30:40] + other[9:]), (4, other)]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")
    bench = spark.createDataFrame([(8, " ".join(long)), (9, " ".join(short))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()} == {(1, 8), (2, 9)}


def test_short_items_are_found_when_copied_whole(spark):
    # Made-up items without a usable template: short, mostly numbers, and in scripts without spaces.
    items = ["What is the capital of France?", "12 7 19 44 3.5 81 60 22 9 15 sum", "昨天农夫安娜在市场上卖了十二个苹果", "今日は猫", "Yes, certainly"]
    rows = [(i, f"Some words before, {item} and others behind it, which nobody asked for.") for i, item in enumerate(items)]
    rows += [(10, "What is the capital of Spain?"), (11, "12 7 19 and 44 3.5 or 81 60"), (12, "昨天的天气很好我们去了公园"), (13, items[0].upper()), (14, None)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (3, 3), (13, 0)}
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_languages_and_quality(spark):
    rng = random.Random(2)
    parts = {"aa": ["the", "ing", "er", "and"], "bb": ["que", "ción", "los", "ar"]}
    good = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30)) + "."
    junk = lambda lang: " ".join(rng.choice(parts[lang]).upper() + "!!%%" for _ in range(30))
    rows = [(i, (good if i % 4 else junk)("ab"[i % 2] * 2), "ab"[i % 2] * 2, int(i % 4 > 0)) for i in range(400)]
    odd = [(900, None, None, None), (901, "", "aa", 1), (902, "12 34", None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, quality int")
    model = language.fit_languages(docs.where("doc_id % 5 > 0"), per_language=50)
    found = {r.doc_id: r for r in language.predict_languages(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows if i % 5 == 0]) > 0.95
    assert {found[i].lang_pred for i, *_ in odd} == {"und"}
    judge = quality.fit_quality(docs, docs.where("doc_id % 5 > 0").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, judge).collect()}
    assert np.mean([(scores[i] >= 0.5) == label for i, _, _, label in rows if i % 5 == 0]) > 0.95
    assert all(0 <= scores[i] <= 1 for i, *_ in odd)
    assert language.fit_languages(docs.where("false")).predict("abc")[0] == "und"


@pytest.fixture(scope="module")
def shared_ids(spark):
    """Made-up documents whose ids are missing, repeated with the same text, or shared by other texts; extra columns have names used inside."""
    line = "a line long enough to count as one that many documents hold"
    texts = [(i, f"{line}\nown {i}") for i in range(5)]
    texts += [texts[4], (4, f"first\nsecond\n{line}"), (4, "short"), (None, f"third\n{line}"), (None, None), (None, "word " * 90), (42, "own 42")]
    return spark.createDataFrame([(i, t, "x", "x", 1) for i, t in texts], "doc_id long, text string, line string, place string, __row long")


def test_documents_with_shared_or_missing_ids_are_told_apart(spark, shared_ids, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    from furrow.llm.queries import corpus_shards, token_counts

    by_row = lambda rows: sorted(rows, key=repr)
    given = [(r.doc_id, r.text) for r in shared_ids.collect()]
    # The line stays in all rows of document 4, the last that holds it, and goes from the row without an id.
    kept = [(i, t if i in (4, None) and t != given[8][1] else "third" if i is None else f"own {i}") for i, t in given]
    assert by_row((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(shared_ids).collect()) == by_row(kept)

    passages = repeated_text.remove_repeated(shared_ids).collect()
    repeated = {(r.doc_id, r.n_bytes) for r in passages if r.spans}
    assert len(passages) == len(given) and repeated == {(None, 450)}

    shared_ids.write.parquet(f"{tmp_path}/documents.parquet")
    library = Tokenizer.from_file(default_tokenizer())
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    assert by_row((r.doc_id, r.n_tokens) for r in token_counts(spark, str(tmp_path)).collect()) == by_row((i, count(t)) for i, t in given)
    assert by_row((r.doc_id, r.size) for r in corpus_shards(spark, str(tmp_path)).collect()) == by_row((i, len(t or "") + 16) for i, t in given)

    groups = simhash.near_copy_groups(shared_ids).collect()
    assert len(groups) == len(given) and all(r.component_id is not None for r in groups if r.doc_id is not None)


def test_leaks_are_judged_by_row(spark):
    # Made-up benchmark item; two texts share an id and one has none.
    item = "Yesterday the farmer sold some apples at the market and gave the rest of them away to a hungry child"
    docs = spark.createDataFrame([(1, item), (1, "a clean text about something else that nobody ever asked for"), (None, item)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (None, item)], "item_id long, text string")
    found = decontamination.contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(1, 9, 1.0), (None, 9, 1.0)} and len(found) == 2


def test_vector_search_with_repeated_and_missing_ids(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (0, [3, 1]), (1, [5, 5]), (1, [5, 5]), (2, []), (None, [9, 9]), (3, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = cover_tree.top_products(vectors, vectors.where("vec_id = 0"), 5).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [(1, 1, 20), (2, 2, 0)]


def test_rows_that_cannot_be_found_do_not_raise_the_floor(spark):
    points = np.random.default_rng(4).integers(0, 90, (300, 4)).tolist()
    rows = [*enumerate(points), *((None, [900 + i] * 4) for i in range(100))]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    search = lambda df: sorted(map(tuple, cover_tree.top_products(df, df.where("vec_id % 20 = 0"), 5).collect()))
    found = search(vectors)
    assert len(found) == 75 and found == search(vectors.where("vec_id is not null"))

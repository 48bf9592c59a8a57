"""The corpus pipeline stage by stage over a small made-up corpus, with missing and shared ids, null texts and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, __row string"
ITEM = "Yesterday the farmer sold some apples at the market and gave the rest of them away to a hungry child"
LICENCE = "This line is long enough and stands in so many documents that it tells nothing"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(words).capitalize() + "."


def row(doc_id, text):
    return doc_id, text, "en", "web", len(text or ""), "x", "y"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    junk = lambda i: " ".join(random.Random(i).choices(["BUY!!", "$$$", "click", "%%", "WIN"], k=50))
    docs = [row(i, prose(i)) for i in range(60)] + [row(100 + i, junk(i)) for i in range(60)]
    docs += [row(200 + i, f"{prose(200 + i)}\n{LICENCE}") for i in range(6)] + [row(210, LICENCE)]
    docs += [row(300, prose(300, 300)), row(301, prose(300, 300) + " more"), row(None, prose(300, 300)), row(302, prose(302)), row(302, prose(303))]
    docs += [row(400, f"{prose(400)} {ITEM} {prose(401)}"), row(401, None), row(402, ""), row(403, prose(403, 3000))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in [*range(60), *range(100, 160)]], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=str)


def test_each_stage_does_its_work(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    good = pipeline.keep_good(spark, docs, root)
    assert good.columns == docs.columns
    kept = ids(good)
    assert sum(i in kept for i in range(60)) >= 57 and sum(i in kept for i in range(100, 160)) <= 3

    cut = pipeline.drop_common_lines(spark, docs, root)
    assert cut.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in cut.where("doc_id >= 200 and doc_id < 300").collect()}
    # The line stays in document 210, the last that holds it.
    assert texts == {**{200 + i: (prose(200 + i), len(prose(200 + i))) for i in range(6)}, 210: (LICENCE, len(LICENCE))}

    single = pipeline.keep_one_copy(spark, docs, root)
    kept = ids(single)
    assert single.columns == docs.columns and kept.count(302) == 2
    assert sum(r.text.startswith(prose(300, 300)) for r in single.where("length(text) > 1000").collect()) == 1
    assert [i in kept for i in (401, 402)].count(True) == 1

    clean = pipeline.drop_leaks(spark, docs, root)
    assert clean.columns == docs.columns and sorted(ids(docs), key=str) == sorted([*ids(clean), 400], key=str)

    packed = pipeline.pack_sequences(spark, docs, root).toPandas()
    assert packed.groupby("sequence_id").length.sum().max() <= 1024 and len(packed) >= docs.count()


def test_whole_run_and_empty_tables(spark, root, tmp_path):
    packed = pipeline.run(spark, root).toPandas()
    assert {400, 301} & set(packed.doc_id.dropna()) == set() and 403 in set(packed.doc_id)
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0

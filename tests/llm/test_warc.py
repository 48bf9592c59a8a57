"""Archives of web pages: records come back as written, copies refer to one holder, reads are few."""

from __future__ import annotations

import hashlib
import random

from furrow.llm import warc


def made_up_pages() -> list[tuple[int | None, str | None, str | None]]:
    """Invented pages with copies large and small, missing parts, repeated rows and text that looks like headers."""
    rng = random.Random(4)
    body = lambda n: "".join(rng.choices("abc é\r\n", k=n))
    pages = [(i, f"http://a.example/{i}", body(rng.randint(0, 3000))) for i in range(60)]
    large, small = "x\r\n\r\nWARC/1.1" * 100, "y" * 999
    pages += [(i, f"http://b.example/{i}", text) for i, text in ((70, large), (75, large), (73, large), (80, small), (81, small))]
    return pages + [(90, None, None), (91, "http://c.example/ü \r\nx: y", ""), (75, "http://again.example", large), (None, "http://d.example", large),
                    (None, "u", "z" * 2000), (None, "u", "z" * 2000)]


def test_records_come_back(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame([(*x, "x", 1) for x in rows], "page_id long, url string, html string, digest string, payload int").repartition(3)
    index = warc.write_archives(pages, str(tmp_path / "archives"))
    assert index.count() == len(rows)
    got = warc.read_records(index).collect()
    texts = [(i, (t or "").encode()) for i, _, t in rows]
    want = []
    for i, text in texts:
        ids = [j for j, other in texts if other == text and j is not None]
        holder = max(ids) if len(text) >= 1000 and ids and i != max(ids) else None
        want.append((i, hashlib.sha1(text).hexdigest(), len(text), "response" if holder is None else "revisit", holder, text if holder is None else None))
    found = [(r.page_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None)
             for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {r.url for r in got if r.page_id in (90, 91)} == {None, "http://c.example/%C3%BC%20%0D%0Ax:%20y"}

    chosen = warc.read_records(index.where("page_id in (3, 70)"), payloads=False).collect()
    assert {(r.page_id, r.payload, r.payload_digest) for r in chosen} == {(i, None, hashlib.sha1(t).hexdigest()) for i, t in texts if i in (3, 70)}


def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert index.count() == 0 and warc.read_records(index).count() == 0


def test_close_records_share_a_read():
    near, far, other = ("a", 10, 5), ("a", 15 + warc.GAP, 7), ("a", 40 + 2 * warc.GAP, 1)
    big = ("b", 0, 2 * warc.READ)
    assert list(warc.byte_ranges(iter([near, far, other, big, ("b", 2 * warc.READ, 3)]))) == [
        ("a", 10, 22 + warc.GAP, [near[1:], far[1:]]), ("a", 40 + 2 * warc.GAP, 41 + 2 * warc.GAP, [other[1:]]),
        ("b", 0, 2 * warc.READ, [big[1:]]), ("b", 2 * warc.READ, 2 * warc.READ + 3, [(2 * warc.READ, 3)])]

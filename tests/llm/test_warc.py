"""Archive round trip, revisits and the merged index."""

import hashlib
import heapq
import random

from tidemark.llm import warc
from tidemark.llm.warc import LoserTree, archive_captures, order


def test_loser_tree_merges_runs():
    rng = random.Random(3)
    for count in range(9):
        runs = [sorted(((f"k{rng.randrange(50)}", "t", rng.randrange(9), *[None] * 5, f"a{i}", n) for n in range(rng.randrange(30))), key=order) for i in range(count)]
        assert list(LoserTree(runs)) == list(heapq.merge(*runs, key=order))


def test_every_page_comes_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_ARCHIVE", 7)
    rng = random.Random(4)
    big, tricky = "é" * 600, "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 40
    htmls = [None, "", "small", "small", big, big, big, tricky, "y" * 300_000] + ["".join(rng.choices("ab\r\n", k=rng.randrange(2000))) for _ in range(80)]
    urls = [None, "http://[bad", "a\nb"] + [f"https://www.site{rng.randrange(5)}.example/{i}" for i in range(len(htmls))]
    pages = spark.createDataFrame([(i, u, h, "d") for i, (u, h) in enumerate(zip(urls, htmls))], "page_id long, url string, html string, digest string")
    rows = archive_captures(pages).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(htmls) == len(got)
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        latest = max(j for j, h in enumerate(htmls) if h == html)
        revisit = len(payload) >= 1000 and latest != i
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", latest) if revisit else ("response", None))
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)


def test_missing_ids_and_no_pages(spark):
    pages = spark.createDataFrame([(None, "u", "z" * 2000), (None, "u", "z" * 2000), (5, "u", "q" * 2000), (5, "u", "q" * 2000), (None, "u", "q" * 2000)],
                                  "page_id long, url string, html string")
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in archive_captures(pages).collect()) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 5), (5, "response", 0), (5, "response", 0)]
    assert archive_captures(pages.limit(0)).collect() == []

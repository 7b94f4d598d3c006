"""Archives that are written and read back give the same payloads, in chunks of bounded size."""

import base64
import hashlib

from fleetlens.llm.warc import archived_pages, read_archives, write_archives

PAGES = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/x y\r\nz", "\r\n\r\nWARC/1.1\r\n" * 9), (4, "u", None), (5, "u", ""),
         (6, "u", "long " * 5000), (6, "u", "long " * 5000), (2, "u", "other"), (None, "u", "only here"), (None, "u", "other")]


def sha1(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, payload string")
    chunks = read_archives(write_archives(spark, pages, str(tmp_path / "warc"), chunk_bytes=100), 1000).cache()
    texts = {}
    for r in chunks.orderBy("record_id", "chunk_no").collect():
        assert len(r.chunk) <= 1000
        if r.record_type == "response":
            texts.setdefault((r.page_id, r.declared), {})[r.chunk_no] = bytes(r.chunk)
    got = sorted(tuple(r) for r in archived_pages(chunks).na.fill(-1).collect())
    want = []
    for page, _, html in PAGES:
        holder = max((p for p, _, h in PAGES if (h or "") == (html or "") and p), default=None)
        own = page == holder
        want.append((page or -1, len((html or "").encode()), sha1(html), "response" if own else "revisit", -1 if own else holder))
        if own:
            assert b"".join(texts[page, sha1(html)].values()) == (html or "").encode()
    assert got == sorted(want)


def test_small_payloads_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    rows = archived_pages(read_archives(write_archives(spark, pages, str(tmp_path / "a"), smallest_revisit=3))).collect()
    assert sorted((r.page_id, r.record_type) for r in rows) == [(1, "response"), (2, "response"), (3, "revisit"), (4, "response")]
    assert archived_pages(read_archives(write_archives(spark, pages.limit(0), str(tmp_path / "b")))).collect() == []

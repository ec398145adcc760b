"""WARC archives: every record comes back, and equal payloads are stored once."""

from __future__ import annotations

import base64
import hashlib

import pytest

from touchline.llm import warc
from touchline.sources.tables import read_table


def check(spark, pages, out, least=0):
    warc.write_archives(pages, out, "2026-01-01T00:00:00Z", least, archive_bytes=100_000)
    rows = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    last = {}
    for page, html in rows.items():
        last[html] = max(page, last.get(html, page))
    found = {r.page_id: r for r in warc.read_archives(spark, out).collect()}
    assert found.keys() == rows.keys()
    for page, html in rows.items():
        r, original = found[page], last[html]
        repeat = original != page and len(html) >= least
        assert r.payload_bytes == len(html)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (r.record_type, r.refers_to) == (("revisit", original) if repeat else ("response", None))
        assert (r.payload is None) if repeat else (bytes(r.payload) == html)


@pytest.mark.parametrize("least", [0, 5])
def test_made_up_pages(spark, tmp_path, least):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://a b\r\nX: y", "same page"), (9, "u", "same page"), (4, "u", None), (5, "u", "")]
    pages += [(6, "é", "\r\n\r\nWARC/1.1\r\n\r\n\r\n\r\n"), (7, "u", "é\x00" * 300_000), (8, "u", "\r\n\r\n")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, record string")
    check(spark, frame, str(tmp_path / "w"), least)


def test_empty_table(spark, tmp_path):
    check(spark, spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "w"))


def test_whole_table(spark, odd_root, tmp_path):
    check(spark, read_table(spark, odd_root, "pages"), str(tmp_path / "w"))

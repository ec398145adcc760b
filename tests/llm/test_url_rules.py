"""URL rules against a plain comparison of every URL with every rule."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq

from touchline.llm.jobs import URL_RULES, run_url_rules
from touchline.llm.url_rules import judge


def plain(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = match.groups() if match else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h) + len(p), len(h), v == "block", h + p, v)
        for h, p, v in rules
        if match and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=(0, 0, 0, None, "allow"))
    return host, path, best[3], best[4]


def test_made_up_urls(spark):
    rules = [*URL_RULES, ("a.b", "/x", "block"), ("a.b", "/x/y", "allow"), ("b", "", "block"), ("example.net", "/en/", "block")]
    urls = [
        None, "", "no scheme", "http://", "http://NET/", "http://net", "https://Shop.Example.NET/en/1?q#f", "http://example.net/EN/",
        "http://notexample.com/de/", "http://example.com/de", "http://a.example.com/de/x/y/z", "x://a.b/xyz", "x://c.a.b/x/yz#", "x://b?://net/",
        "http://..b//", "http://é.org/fr/é", "http://a.org/fr/\nnext", "http://" + "a." * 200 + "net/" + "b/" * 50, "http://net/", "http://net/",
    ]
    pages = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, n int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert found == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a/b")], "page_id long, url string")
    assert [tuple(r) for r in judge(pages, rules).collect()] == [(1, "http://a/b", "a", "/b", None, "allow")]
    assert judge(pages.limit(0), rules).count() == 0


def test_whole_table(spark, odd_root):
    pages = pq.read_table(os.path.join(odd_root, "pages.parquet"), columns=["page_id", "url"]).to_pydict()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in run_url_rules(spark, odd_root).collect()}
    assert found == {i: plain(u, URL_RULES) for i, u in zip(pages["page_id"], pages["url"])}


def test_very_long_urls(spark):
    urls = [(1, "http://a.example.net/en" + "/" * 100_000), (2, "http://" + "x." * 50_000 + "example.com/de/")]
    rows = judge(spark.createDataFrame(urls, "page_id long, url string"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string")).collect()
    assert {r.page_id: r.rule for r in rows} == {1: "example.net/en/", 2: "example.com/de/"}

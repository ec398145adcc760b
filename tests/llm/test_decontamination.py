"""Contamination against a plain search for every window in every text."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from touchline.llm.decontamination import contamination

WORDS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        if w and item is not None:
            n = min(13, len(w))
            for i in range(len(w) - n + 1):
                windows.setdefault(tuple(w[i : i + n]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        w = words(text)
        hit, found = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        out[doc] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    return out


def result(spark, docs, items):
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    return {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in contamination(d, b).collect()}


def test_made_up_cases(spark):
    long = " ".join(f"w{i}" for i in range(40))
    items = [(1, long), (2, "Short one"), (3, None), (4, "!!"), (5, "short ONE"), (None, "lost item"), (10, "again again again again"), (1, long)]
    docs = [
        (1, "x " + " ".join(f"W{i}," for i in range(5, 19)) + " y"),
        (2, " ".join(f"w{i}" for i in range(5, 17))),
        (3, "a short, one is a short one"),
        (4, None),
        (5, ""),
        (6, "again " * 500),
        (7, "lost item"),
        (8, "É" * 10 + " " + long + " " + "z " * 2000),
    ]
    assert result(spark, docs, items) == plain(docs, items)


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a")]) == {}
    assert result(spark, [(1, "a b")], []) == {1: (2, 0, [], False)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = list(zip(*pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"]).to_pydict().values()))
    items = list(zip(*pq.read_table(f"{root}/benchmark.parquet", columns=["item_id", "text"]).to_pydict().values()))
    expected = plain(docs, items)
    assert result(spark, docs, items) == expected
    assert any(v[3] for v in expected.values())

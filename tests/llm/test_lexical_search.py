"""Ranked search against plain sums over every item and document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from touchline.llm import lexical_search
from touchline.llm.lexical_search import search
from touchline.sources.tables import read_table

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return [t.translate(LOWER) for t in TERMS.findall(text or "")]


def plain(docs, items, k):
    counted = [(d, Counter(split(t))) for d, t in docs if d is not None]
    counted = [(d, c, c.total()) for d, c in counted if c]
    total, words = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c, n in counted:
            m = 100 - 25 + 25 * n * total // words
            score = 0
            for t in split(text):
                if t in c:
                    score += math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def check(spark, docs, items, k=20, **options):
    documents = spark.createDataFrame([(*d, 1, 1) for d in docs], "doc_id long, text string, n int, item int")
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, row int")
    assert sorted(map(tuple, search(documents.repartition(3), queries, k, **options).collect()), key=repr) == plain(docs, items, k)


def made_up(rng, n):
    return " ".join(rng.choice(["a", "B", "é", "É", "x1", "the", "The", "of", "zz-top", "¿q"]) * rng.randint(1, 2) for _ in range(n))


def test_made_up_texts(spark):
    rng = random.Random(12)
    docs = [(i, made_up(rng, rng.randint(0, 30))) for i in range(-50, 150)]
    docs += [(200 + i, "same text for many") for i in range(40)] + [(300, None), (301, ""), (302, "-- !"), (None, "a b"), (303, "a " * 5000), (3, docs[0][1]), (3, docs[0][1])]
    rng.shuffle(docs)
    items = [(i, made_up(rng, 8)) for i in range(20)] + [(21, "same many many"), (22, None), (23, ""), (24, "unheard"), (None, "the of"), (1, "the"), (1, "the")]
    check(spark, docs, items)
    check(spark, docs, items, k=3, block_terms=20)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([], []), ([(1, "a b"), (2, "b")], [(1, "a")])])
def test_small_tables(spark, docs, items):
    check(spark, docs, items)


def test_whole_tables(spark, odd_root):
    docs, items = (read_table(spark, odd_root, t) for t in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()], 20)
    assert sorted(map(tuple, search(docs, items).collect()), key=repr) == expected


def test_sums_above_doubles_are_exact(monkeypatch):
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 7)
    rng = np.random.default_rng(5)
    term, item = np.divmod(np.arange(200), 4)
    weight = rng.integers(1, 2**34, 200)
    tile = lexical_search.ItemTile(np.arange(4), term, item, weight)
    impacts = rng.integers(900_000, 1_000_000, (3, 50))
    doc, at = np.divmod(np.arange(150), 50)
    found = lexical_search._scores(tile, doc, at, impacts.ravel(), 3)
    assert (found == impacts @ weight.reshape(50, 4)).all()

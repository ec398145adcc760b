"""Periodic runs against a search of every period at every word."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from touchline.llm.periodic_runs import collapse_runs, run_digests
from touchline.sources.tables import read_table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text, least):
    words = WORDS.findall(text or "")
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 3 * period):
                runs.setdefault((start, length), period)
            start = end + 1
    # A stretch found with a multiple of its period is the same stretch or lies in it.
    found = [(s, n, p) for (s, n), p in runs.items()]
    gone = {i for s, n, p in found for i in range(s + p, s + n)}
    return sorted(found, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def check(spark, texts, least):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, runs int, period int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.kept) for r in collapse_runs(docs, least).collect()}
    assert got == {i: plain(t, least) for i, t in enumerate(texts)}


@pytest.mark.parametrize("least", [3, 10, 24])
def test_made_up_texts(spark, least):
    rng = random.Random(least)
    texts = [None, "", " \t\n", "one", "a " * 500, "a b " * 300, "é ü x " * 40 + "end"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            unit = [rng.choice("abcdefghij") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 40]))]
            length = int(len(unit) * rng.uniform(0.5, 6))
            parts += [unit[i % len(unit)] for i in range(length)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [" ".join(rng.choice("ab") for _ in range(300)) for _ in range(20)]
    check(spark, texts, least)


def test_hand_worked_run(spark):
    docs = spark.createDataFrame([(7, "x " + "a b c " * 8 + "a d"), (None, "a " * 24), (7, "x y")], "doc_id long, text string")
    rows = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.kept) for r in collapse_runs(docs).collect()), key=repr)
    assert rows == [(7, [(1, 25, 3)], "x a b c d"), (7, [], "x y"), (None, [(0, 24, 1)], "a")]


def test_empty_table(spark):
    check(spark, [], 24)


def test_whole_table(spark, odd_root):
    check(spark, [r.text for r in read_table(spark, odd_root, "documents").orderBy("doc_id").limit(150).collect()], 24)


def test_digests(spark):
    text = "b " * 30 + "x " + "a b c " * 20
    docs = spark.createDataFrame([(1, text), (2, "x")], "doc_id long, text string")
    one, two = run_digests(docs).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 0, 30, 1, 30000)
    assert one.runs_sha256 == sha256(b"0,30,1\n31,60,3\n").hexdigest()
    assert one.collapsed_sha256 == sha256(b"b x a b c").hexdigest()
    assert two == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"x").hexdigest())

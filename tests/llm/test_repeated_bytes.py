"""Repeated byte strings against a plain table of every string's first document."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from touchline.llm.repeated_bytes import _phrases, remove_repeated_bytes
from touchline.sources.tables import read_table


def plain(docs, window):
    first, coded = {}, [(d, (t or "").encode()) for d, t in docs]
    for doc, b in coded:
        for i in range(len(b) - window + 1 if doc is not None else 0):
            key = b[i : i + window]
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, b in coded:
        gone = bytearray(len(b))
        for i in range(len(b) - window + 1 if doc is not None else 0):
            if first[b[i : i + window]] < doc:
                gone[i : i + window] = b"\x01" * window
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=repr)


def check(spark, docs, window, block_bytes):
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, block int")
    found = [(*r[:4], bytes(r[4])) for r in remove_repeated_bytes(frame, window, block_bytes=block_bytes).collect()]
    assert sorted(found, key=repr) == plain(docs, window)


@pytest.mark.parametrize("window, block_bytes", [(5, 3000), (30, 10_000), (50, 1 << 20)])
def test_made_up_texts(spark, window, block_bytes):
    rng = random.Random(window)
    passages = ["".join(rng.choice("abé ") for _ in range(rng.randint(window - 1, 3 * window))) for _ in range(6)]
    docs = [(i, "\n ".join(rng.choice([*passages, "own" + str(i), "x y", "é"]) for _ in range(rng.randint(0, 5)))) for i in range(-40, 40)]
    docs += [(50, None), (51, ""), (52, " \t"), (53, "s" * 9000), (54, "s" * 200), (None, passages[0]), (55, passages[0]), (55, passages[0])]
    rng.shuffle(docs)
    check(spark, docs, window, block_bytes)


def test_common_string_among_differing_texts(spark):
    rng = random.Random(1)
    own = lambda: "".join(rng.choice("abcdefgh") for _ in range(40))
    docs = [(i, own() + " the very same notice stands in every one of these texts " + own()) for i in range(2000)]
    check(spark, docs, 50, 20_000)

    # No bucket gets a large part of the windows, as it does if no trigger counts as large.
    texts = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("doc_id % 10 block", "*")
    largest = []
    for most in (600, 1 << 40):
        _, phrases = _phrases(texts, 50, 5, most)
        sizes = phrases.groupBy("bucket").agg(F.sum(F.octet_length("documents"))).collect()
        largest.append(max(r[1] for r in sizes) / sum(r[1] for r in sizes))
    assert largest[0] < 0.25 < largest[1]


def test_empty_table(spark):
    check(spark, [], 50, 1 << 20)


def test_whole_table(spark, odd_root):
    check(spark, [(r.doc_id, r.text) for r in read_table(spark, odd_root, "documents").collect()], 50, 1 << 19)

"""Source mixing: targets against step-by-step sharing, and what the mix takes."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from touchline.llm import source_mix
from touchline.llm.source_mix import mix, mixed_documents
from touchline.sources.tables import read_table


def plain_targets(sizes):
    """Share all sizes by weight; what is over three times a source's size goes round again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    left, got, open_ = float(sum(sizes.values())), dict.fromkeys(names, 0.0), [s for s in names if sizes[s]]
    while open_ and left > 1e-9:
        share, left, w = left, 0.0, sum(weight[s] for s in open_)
        for s in open_:
            got[s] += share * weight[s] / w
            left += max(0.0, got[s] - 3 * sizes[s])
            got[s] = min(got[s], 3.0 * sizes[s])
        open_ = [s for s in open_ if got[s] < 3 * sizes[s]]
    return got


def check(rows, tolerance):
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert all(r.source_size == sizes[r.source] for r in rows)
    assert targets == pytest.approx(plain_targets(sizes))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= tolerance, source


def test_made_up_sources(spark):
    docs = [(i, "a", " x" * 50) for i in range(300)] + [(i, "b", "y\n" * 7) for i in range(300, 320)] + [(i, None, "z") for i in range(320, 330)]
    docs += [(400, "é", None), (401, "é", ""), (402, "c", "w " * 30000), (403, "C", "v"), (403, "C", "v")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, source string, text string, size int")
    rows = mix(frame).collect()
    assert len(rows) == len(docs)
    check(rows, 8)
    assert sorted(map(tuple, mix(frame.repartition(5)).collect()), key=repr) == sorted(map(tuple, rows), key=repr)


def test_small_sources_beside_a_large_one(spark):
    # 16 million words make blocks of over 100 words, which small sources don't fill.
    large = spark.range(16).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), 1_000_000).alias("text"))
    small = [(100, "b", "x " * 10), (101, "c", "x " * 130), (102, "d", "x " * 70), (103, "d", "x " * 200), (104, "e", "x"), (105, "f", "x " * 900)]
    docs = large.union(spark.createDataFrame(small, large.schema)).union(large.selectExpr("doc_id + 200", "'g'", "substr(text, 1, 400000)"))
    check(mix(docs).collect(), 1)
    assert mixed_documents(docs).where("doc_id between 100 and 199").count() == 3 * len(small)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix(empty).count() == 0
    assert [r.taken for r in mix(spark.createDataFrame([(1, None, None)], empty.schema)).collect()] == [0]


def test_whole_table(spark, odd_root):
    documents = read_table(spark, odd_root, "documents")
    rows = mix(documents).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert all(r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) for r in rows)
    check(rows, 30)


def test_documents_are_repeated(spark, odd_root):
    documents = read_table(spark, odd_root, "documents")
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    times = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for r in mix(documents).collect():
        assert abs(times.get(r.doc_id, 0) - (r.taken / r.size if r.size else 0)) < 1


def test_the_schedule_orders_the_mix(spark, monkeypatch):
    """Slots go to sources by their shares all along the mix, and replacing them changes it."""
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "repeat('w ', 40) as text")
    rows = mix(docs, block_words=20).collect()
    slots = sorted((r.first_slot, r.source) for r in rows if r.taken)
    early = [source for _, source in slots[: len(slots) // 4]]
    share = {r.source: r.target for r in rows}["a"] / 120_000
    assert early.count("a") / len(early) == pytest.approx(share, abs=0.05)
    monkeypatch.setattr(source_mix, "GOLDEN", 0.25)
    monkeypatch.setattr(source_mix, "GOLDEN_LEAP", 0.0)
    assert sorted(map(tuple, mix(docs, block_words=20).collect())) != sorted(map(tuple, rows))


def test_no_source_is_lost(spark):
    docs = [(i, "a", "x " * 50) for i in range(30)] + [(40, "b", "y " * 4), (41, "c", "z " * 900), (42, "d", "w")]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    for weights in ((1.0, 2.0, 3.0), (9.0, 1.0, 0.01)):
        assert {r.source for r in mixed_documents(frame, weights).collect()} == {"a", "b", "c", "d"}

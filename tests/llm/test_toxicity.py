"""Toxicity: segments against all spans, odd texts, and accuracy on held-out labels."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import toxicity
from touchline.llm.jobs import run_toxicity
from touchline.sources.tables import read_table


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 2, 5]), min_size=1, max_size=25))
def test_best_segment_is_the_best_span(weights):
    cost = 0.7
    scores = [w or -cost for w in weights]
    best = max(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))
    at = [i for i, w in enumerate(weights) if w]
    found = toxicity.maximal_segments(at, [weights[i] for i in at], cost)
    if at:
        assert max(s for _, _, s in found) == pytest.approx(best)
    for (a, b, s), after in zip(found, [*found[1:], (len(scores), 0, 0)]):
        assert s == pytest.approx(sum(scores[a : b + 1])) and b < after[0]


def test_made_up_texts(spark):
    # Invented insults stand for toxic words.
    train = [(f"plain words number {i} here", 0) for i in range(300)] + [(f"you grobnik number {i} vile zarf here", 1) for i in range(60)] + [(None, 1), ("x", None)]
    model = toxicity.fit(spark.createDataFrame(train, "text string, toxic int"))
    texts = [(1, "what a GROBNIK, a zarf"), (2, "plain words here"), (3, None), (4, ""), (5, "plain " * 20000), (5, "grobnik zarf")]
    docs = spark.createDataFrame([(*t, "old") for t in texts], "doc_id long, text string, score string")
    found = [(r.doc_id, r.score >= 0.5) for r in toxicity.score(docs, model).collect()]
    assert sorted(found) == [(1, True), (2, False), (3, False), (4, False), (5, False), (5, True)]
    assert {(r.doc_id, r.passage) for r in toxicity.passages(docs, model).collect()} == {(1, "GROBNIK, a zarf"), (5, "grobnik zarf")}


def test_words_of_toxic_texts_alone_among_many_labels(spark):
    # Invented insults stand for toxic words; "chance" is in one toxic text only.
    toxic = spark.range(7_200).selectExpr("concat('plain words', if(id < 20, ' grobnik', ''), if(id = 50, ' chance', '')) text", "1 toxic")
    clean = spark.range(56_000).selectExpr("'plain words' text", "0 toxic")
    model = toxicity.fit(toxic.union(clean))
    docs = spark.createDataFrame([(1, "plain grobnik words"), (2, "plain chance words")], "doc_id long, text string")
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.score(docs, model).collect()} == {1: True, 2: False}


def test_words_beyond_the_held_ones_count_alike(spark, odd_root):
    documents, labels = (read_table(spark, odd_root, t) for t in ("documents", "labels"))
    labelled = documents.join(labels.select("doc_id", "toxic"), "doc_id")
    whole, small = toxicity.fit(labelled), toxicity.fit(labelled, held_words=3)
    assert whole.rest is None and small.rest.count() == len(whole.words) - 3 > 3
    scores = [{r.doc_id: r.score for r in toxicity.score(documents.select("doc_id", "text"), m).collect()} for m in (whole, small)]
    assert scores[0] == pytest.approx(scores[1])
    found = [sorted(map(tuple, toxicity.passages(documents, m).select("doc_id", "passage").collect())) for m in (whole, small)]
    assert found[0] == found[1] and found[0]


def test_no_labels(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.score < 0.5 for r in toxicity.score(docs, model).collect()] == [True]


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = run_toxicity(spark, root).where("held_out").join(read_table(spark, root, "labels").where("toxic is not null"), "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) / len(toxic) > 0.9 and sum(clean) / len(clean) < 0.02

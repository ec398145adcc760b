"""Documents reach the store once, in the form that the charts read."""

from __future__ import annotations

import json
from collections import Counter

from touchline import schemas
from touchline.sources import streams, tables
from touchline.streaming import documents, live

from tests.builders import TEAM_A, TEAM_B, message, messages_frame, side


def test_documents_of_the_tables(spark, small_root, tmp_path):
    for _ in range(2):
        found = documents.run_view_documents(spark, small_root, str(tmp_path)).collect()
        totals = live.run_live_match_totals(spark, small_root, f"{tmp_path}/totals").drop("fixture_id", "seq", "minute")
        expected = Counter(json.dumps([int(v) for v in r], separators=(",", ":")) for r in totals.collect())
        texts = [json.loads(r.document) for r in found if r.database == "streaming_view"]
        assert Counter(json.dumps(list(d.values())[:-1], separators=(",", ":")) for d in texts) == expected
    assert list(texts[0])[:2] == ["Home Shots on Goal", "Home Shots off Goal"] and list(texts[0])[-2:] == ["Away Passes %", "minute"]
    goals = {r.document for r in found if r.collection == "total_goals"}
    view = documents.batch_views(tables.results(spark, small_root))["total_goals"].collect()
    assert goals == {json.dumps(r.asDict(), ensure_ascii=False, separators=(",", ":")) for r in view}


def test_text_of_a_document(spark):
    rows = spark.createDataFrame([('é "x"\n\t/', None)], "nation string, `n %` long")
    (row,) = documents.as_documents(rows, documents.F.lit("c"), rows.columns).collect()
    assert row.document == '{"nation":"é \\"x\\"\\n\\t/","n %":null}'


def test_a_store_gets_each_batch_once(spark, tmp_path):
    saved, failing = [], [True]

    def save(rows, database, collection, mode):
        if collection == "fixture_2" and failing.pop():
            raise OSError("made up for the test")
        saved.append((database, collection, mode, [r["_id"] for r in rows.orderBy("_id").collect()]))

    sides = [side(TEAM_A, {"Fouls": "1"}), side(TEAM_B, {})]
    rows = [message(f, i, i, i, sides) for f in (1, 2) for i in range(3)]
    messages_frame(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/in")
    for _ in range(3):
        totals = live.live_match_totals(streams.file_stream(spark, f"{tmp_path}/in", schemas.MESSAGE))
        query = documents.deliver_live(totals, f"{tmp_path}/out", save)
        try:
            query.awaitTermination()
        except Exception:
            assert not failing
        failing = failing or [False]
    assert {c: ids for _, c, _, ids in saved} == {"fixture_1": [1, 2, 3], "fixture_2": [1, 2, 3]}
    assert [c for _, c, _, _ in saved].count("fixture_2") == 1

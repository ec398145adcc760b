"""Results enter the master once, from the stream or from replayed files."""

from __future__ import annotations

import datetime as dt

from touchline import schemas
from touchline.operators import messages as M
from touchline.plans import reconciliation, results_views
from touchline.sources import files, tables
from touchline.streaming import replay

DAY = dt.date(2021, 7, 1)


def _row(home, away, home_score, away_score, tournament="Cup", day=DAY, city="Lund"):
    return (day, home, away, home_score, away_score, tournament, city, "Corland", False)


def test_every_status(spark, tmp_path):
    master = [_row("A", "B", 1, 0), _row("C", "D", None, None), _row("C", "D", None, 2), _row("E", "F", 2, 2, None), _row("G", "H", 1, 1)]
    arriving = [
        _row("A", "B", 1, 0, city="Elsewhere"),
        _row("C", "D", 3, 2),
        _row("E", "F", 2, 2, None),
        _row("G", "H", 1, 2),
        _row("G", "H", 1, 1),
        _row("I", "J", 0, 0),
        _row("I", "J", 0, 0, city=None),
        _row("K", "L", 1, 0),
        _row("K", "L", 0, 1),
        _row("M", None, 1, 0),
        _row("A", "B", 1, 0, "cup"),
    ]
    spark.createDataFrame(master, schemas.RESULTS).write.parquet(f"{tmp_path}/match_results.parquet")
    sent = M.encode_results(spark.createDataFrame(arriving, schemas.RESULTS), "final_results")
    sent.selectExpr("topic", "0 as partition", "monotonically_increasing_id() as offset", "cast(null as string) as key", "value", "current_timestamp() as timestamp").write.parquet(
        f"{tmp_path}/result_messages.parquet"
    )

    def statuses():
        rows = reconciliation.run_reconcile_results(spark, str(tmp_path), f"{tmp_path}/out").collect()
        return {(r.home_team, r.tournament, r.home_score, r.away_score): (r.status, r.copies) for r in rows}

    expected = {
        ("A", "Cup", 1, 0): ("known", 1),
        ("C", "Cup", 3, 2): ("completes", 1),
        ("E", None, 2, 2): ("known", 1),
        ("G", "Cup", 1, 2): ("conflict", 1),
        ("G", "Cup", 1, 1): ("known", 1),
        ("I", "Cup", 0, 0): ("new", 2),
        ("K", "Cup", 1, 0): ("conflict", 1),
        ("K", "Cup", 0, 1): ("conflict", 1),
        ("M", "Cup", 1, 0): ("incomplete", 1),
        ("A", "cup", 1, 0): ("new", 1),
    }
    assert statuses() == expected
    again = {k: ("known" if s in ("new", "completes") else s, n) for k, (s, n) in expected.items()}
    assert statuses() == again
    changes = reconciliation.read_changes(spark, f"{tmp_path}/out")
    now = reconciliation.reconciled(tables.results(spark, str(tmp_path)), changes)
    assert sorted((r.home_team, r.home_score, r.away_score) for r in now.collect()) == [
        ("A", 1, 0), ("A", 1, 0), ("C", 3, 2), ("C", 3, 2), ("E", 2, 2), ("G", 1, 1), ("I", 0, 0)
    ]


def test_replay_from_files(spark, odd_root, tmp_path):
    results = tables.results(spark, odd_root).unionByName(
        spark.createDataFrame([_row(" A\n,B ", 'é "C"', 2, 1, "UEFA Euro"), _row('é "C"', " A\n,B ", None, 3, "UEFA Euro")] * 2, schemas.RESULTS)
    )
    files.write_results_csv(results, f"{tmp_path}/raw")
    dated = results.filter("date is not null").replace("", None)
    views = replay.team_views(dated).values()
    goals, games, hosts = ({r[0]: r[1:] for r in v.collect()} for v in views)
    expected = {n: (*goals.get(n, (None,)), *games.get(n, (None, None)), *hosts.get(n, (None,))) for n in {*goals, *games, *hosts}}
    assert expected[" A\n,B "] == (10, 2, 2, None)
    for _ in range(2):
        rows = replay.replay_results(spark, f"{tmp_path}/raw", f"{tmp_path}/out").collect()
        assert {r.nation: tuple(r)[1:] for r in rows} == expected
    recent = results_views.split_historical(dated).filter("period = 'recent'").count()
    assert spark.read.parquet(f"{tmp_path}/out/messages/run=*").count() == recent

"""Tables as folders, stored views, ingested results and odd result lines."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.builders import TEAM_A, TEAM_B, poll, polls_frame, side
from touchline import schemas
from touchline.jobs import JOBS
from touchline.operators import messages
from touchline.plans import poll_views, results_views
from touchline.sources import files, tables
from touchline.streaming import ingest

STREAMS = [
    "live_match_totals", "live_match_totals_exclusive", "sequence_events", "late_message_audit", "card_alerts", "hopping_totals", "minute_bins",
    "tumbling_totals", "live_match_state", "dedup_stat_messages", "message_sessions", "stat_message_quarantine", "ingest_results",
    "live_total_goals", "live_home_away_games", "live_total_hosts", "stream_polls_to_deltas",
]


@pytest.fixture(scope="module")
def folder_root(tmp_path_factory, small_root):
    """The smallest tables, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("folders")
    for name in tables.TABLE_SCHEMAS:
        table, folder = pq.read_table(os.path.join(small_root, f"{name}.parquet")), root / f"{name}.parquet"
        folder.mkdir()
        step = -(-len(table) // 3)
        for i in range(3):
            pq.write_table(table.slice(i * step, step), folder / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("name", STREAMS)
def test_streams_read_folders_of_part_files(spark, small_root, folder_root, name):
    rows = JOBS[name](spark, small_root).count()
    assert JOBS[name](spark, folder_root).count() == rows
    assert rows or name == "stat_message_quarantine"  # the smallest table has no unusable message


def test_a_view_is_replaced(spark, small_root, tmp_path):
    for job in (results_views.run_total_goals, JOBS["fixture_catalog"], results_views.run_split_historical):
        out = str(tmp_path / job.__name__)
        first = job(spark, small_root, out).count()
        assert job(spark, small_root, out).count() == first
    out = f"{tmp_path}/run_total_goals"
    os.mkdir(f"{out}/version=3")  # what a failed write leaves
    assert files.read_view(spark, out).count() == results_views.run_total_goals(spark, small_root, out).count()
    assert sorted(os.listdir(out)) == ["version=1", "version=2", "version=3", "version=4"]


def test_ingested_results_reach_the_views(spark, small_root, tmp_path):
    before = {r.team: r.score for r in results_views.run_total_goals_full(spark, small_root, f"{tmp_path}/a").collect()}
    added = ingest.run_ingest_results(spark, small_root, f"{tmp_path}/in").collect()
    after = {r.team: r.score for r in results_views.run_total_goals_full(spark, small_root, f"{tmp_path}/a", f"{tmp_path}/in/master").collect()}
    for r in added:
        if r.tournament == "UEFA Euro":
            for team, goals in ((r.home_team, r.home_score), (r.away_team, r.away_score)):
                if team is not None:
                    before[team] = before.get(team, 0) + (goals or 0)
    assert after == before and added


def test_an_empty_line_is_no_result(spark):
    rows = spark.createDataFrame([("final_results", 0, 0, None, '""', dt.datetime(2026, 6, 1))], schemas.MESSAGE)
    assert [r.reason for r in messages.parse_results(rows).collect()] == [messages.FIELD_COUNT]


def test_line_breaks_survive_csv(spark, tmp_path):
    row = (dt.date(2022, 1, 1), "Arden", "Brill", 1, 0, "Cup", 'Two\nlines, "one" city', "Corland", True)
    frame = spark.createDataFrame([row], schemas.RESULTS)
    files.write_results_csv(frame, f"{tmp_path}/csv")
    assert [tuple(r) for r in files.read_results_csv(spark, f"{tmp_path}/csv").collect()] == [row]


def test_null_and_missing_statistics(spark):
    def at(minute, **home):
        return poll(1, minute, [side(TEAM_A, {k.replace("_", " "): v for k, v in home.items()}), side(TEAM_B, {})])

    polls = polls_frame(
        spark,
        [
            at(1, Ball_Possession="60%", Total_Shots="3", Fouls="2"),
            at(2, Ball_Possession=None, Total_Shots="4"),
            at(3, Ball_Possession="58%", Fouls="1"),
            at(15, Ball_Possession="40%", Total_Shots="9", Fouls="1"),
        ],
    )
    assert {tuple(r) for r in poll_views.possession_swings(polls).collect()} == {(1, 15, 58, 40)}
    falls = {(r.minute, r.side, r.stat, r.previous, r.value) for r in poll_views.counter_corrections(polls).collect()}
    assert falls == {(2, 0, "Fouls", 2, 0), (3, 0, "Total Shots", 4, 0)}
    shots = {(r.side, r.minute): (r.total, r.shots_10) for r in poll_views.rolling_shots(polls).collect()}
    assert shots == {(0, 1): (3, 3), (0, 2): (4, 4), (0, 3): (0, 0), (0, 15): (9, 9), **{(1, m): (0, 0) for m in (1, 2, 3, 15)}}


def test_a_published_view_shows_one_version(spark, small_root, tmp_path):
    for _ in range(2):
        stored = results_views.run_total_goals(spark, small_root, f"{tmp_path}/goals")
    assert spark.table("total_goals").count() == stored.count() > 0

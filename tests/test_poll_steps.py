"""What the shared steps over polls and results move, sort and hold in memory."""

from __future__ import annotations

import datetime as dt
import glob
import gzip
import json
import re

from pyspark.sql import functions as F

from tests.builders import TEAM_A, TEAM_B, message, messages_frame, poll, polls_frame, side
from touchline import schemas
from touchline.operators import polls as P
from touchline.plans import poll_views, results_views
from touchline.sources import files
from touchline.streaming import live


def _plan(frame) -> str:
    """Physical plan, the last step first."""
    return frame._jdf.queryExecution().executedPlan().toString()


def _polls(spark):
    sides = [side(TEAM_A, {"Fouls": "1"}), side(TEAM_B, {"Fouls": None})]
    later = dt.datetime(2021, 6, 2)
    return polls_frame(spark, [poll(1, 1, sides), poll(1, 1, sides[:1], modified=later), poll(1, 2, None), poll(1, 3, sides)])


def test_polls_are_shuffled_once_and_not_sorted_before(spark):
    for view in (P.latest, poll_views.prepare_deltas, poll_views.final_match_stats, poll_views.minute_records):
        plan = _plan(view(_polls(spark)))
        assert plan.count("Exchange ") == 1
        before = plan.split("Exchange ")[1]
        assert "Sort" not in before and "Aggregate" not in before


def test_the_latest_version_of_a_path_is_kept(spark):
    rows = P.latest(_polls(spark), with_versions=True).orderBy("minute").collect()
    assert [(r.minute, len(r.response), r.versions, r.status) for r in rows] == [
        (1, 1, 2, P.POPULATED), (2, 0, 1, P.EMPTY), (3, 2, 1, P.POPULATED)
    ]


def test_every_side_of_a_minute_record_has_its_team(spark):
    rows = poll_views.minute_records(_polls(spark)).orderBy("minute").collect()
    assert [[s.team.id for s in r.sides] for r in rows] == [[11], [], [11, 22]]


def test_series_are_stored_compressed(spark, tmp_path):
    files.write_json(poll_views.match_series(_polls(spark)), f"{tmp_path}/series")
    assert glob.glob(f"{tmp_path}/series/*.json.gz")
    assert files.read_series(spark, f"{tmp_path}/series").count() == 3


def test_each_match_has_one_compressed_series_in_minute_order(spark, tmp_path):
    # Polls made up for this test.
    minutes = {1: [10, 9, 2], 2: [3, 1]}
    table = polls_frame(spark, [poll(match, n, None) for match, polled in minutes.items() for n in polled])
    table.write.parquet(f"{tmp_path}/stat_polls.parquet")
    assert poll_views.run_match_series(spark, str(tmp_path), f"{tmp_path}/series").count() == 5
    for match, polled in minutes.items():
        (name,) = glob.glob(f"{tmp_path}/series/fixture_id={match}/*")
        with gzip.open(name, "rt") as lines:
            assert [json.loads(line)["minute"] for line in lines] == sorted(polled)


def test_folders_of_series_are_listed_by_few_tasks(spark, tmp_path):
    # Empty polls, made up for this test.
    polls_frame(spark, [poll(match, 1, None) for match in range(1, 61)]).write.parquet(f"{tmp_path}/stat_polls.parquet")
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual, context = spark.conf.get(listing), spark.sparkContext
    context.setJobGroup("series", "series of 60 matches")
    series = poll_views.run_match_series(spark, str(tmp_path), f"{tmp_path}/series")
    context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("series") for s in status.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= 8
    assert spark.conf.get(listing) == usual and series.count() == 60


def test_small_poll_files_share_tasks(spark, tmp_path):
    # Empty polls, made up for this test.
    for minute in range(1, 301):
        folder = tmp_path / "polls" / f"fixture_{minute % 3}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"match_minute_{minute}.json").write_text('{"get": "fixtures/statistics", "errors": [], "response": []}')
    usual = spark.conf.get("spark.sql.files.openCostInBytes")
    assert poll_views.import_polls(spark, f"{tmp_path}/polls", f"{tmp_path}/out").count() == 300
    assert len(glob.glob(f"{tmp_path}/out/stat_polls.parquet/part-*")) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == usual


def test_results_files_stay_small_enough_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(files.CSV_OPTIONS, "maxRecordsPerFile", "2")
    row = (dt.date(2021, 6, 1), "Arden", "Brill", 1, 0, "Cup", "Lu\nnd", "Varno", True)
    files.write_results_csv(spark.createDataFrame([row] * 5, schemas.RESULTS).coalesce(1), f"{tmp_path}/csv")
    assert len(glob.glob(f"{tmp_path}/csv/*.csv")) == 3
    assert files.read_results_csv(spark, f"{tmp_path}/csv").filter("city = 'Lu\\nnd'").count() == 5


def test_distinct_results_are_counted_after_the_shuffle_only(spark):
    row = (dt.date(2021, 6, 1), "Arden", "Brill", 1, 0, "Cup", "Lund", "Varno", True)
    counted = results_views.dedup_master(spark.createDataFrame([row, row], schemas.RESULTS))
    plan = _plan(counted)
    assert "Aggregate" not in plan.split("Exchange ")[1]
    assert counted.select(F.sum("copies")).first()[0] == 2


def test_published_polls_are_sorted_once(spark):
    plan = _plan(poll_views.delta_messages(_polls(spark)))
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1 and "Generate" not in plan


def test_deltas_of_messages_bridge_polls_without_the_statistic(spark):
    # Statistics made up for this test.
    lists = [{"Fouls": "2", "Offsides": "1"}, {"Fouls": "3"}, {"Offsides": "2"}, None, {"Offsides": "5", "Fouls": "7"}]
    polls = polls_frame(spark, [poll(1, n + 1, values and [side(TEAM_A, values)]) for n, values in enumerate(lists)])
    rows = poll_views.minute_records(polls).orderBy("minute").collect()
    deltas = [{e.stat: e.delta for s in r.sides for e in s.entries} for r in rows]
    assert deltas == [{"Fouls": 2, "Offsides": 1}, {"Fouls": 1}, {"Offsides": 1}, {}, {"Offsides": 3, "Fouls": 4}]


def test_only_the_needed_values_of_polls_are_shuffled(spark):
    for view in (poll_views.wide_stats, poll_views.possession_check, poll_views.possession_swings, poll_views.rolling_shots):
        after = _plan(view(_polls(spark))).split("Exchange ")[0]
        assert "response" not in after


def test_minute_records_keep_the_last_entry_of_each_name(spark):
    # Statistics made up for this test: names that repeat, and one that is missing.
    lists = [[("Fouls", "1"), ("Offsides", "2"), ("Fouls", "3")], [(None, "9"), ("Fouls", "4")], [(None, "8"), (None, "7")], [("Fouls", "6"), ("Offsides", None)]]
    sides = [[{"team": TEAM_A, "statistics": [{"type": t, "value": v} for t, v in entries]}] for entries in lists]
    rows = poll_views.minute_records(polls_frame(spark, [poll(1, n + 1, s) for n, s in enumerate(sides)])).orderBy("minute").collect()
    assert [[(e.pos, e.stat, e.value, e.delta) for s in r.sides for e in s.entries] for r in rows] == [
        [(1, "Offsides", 2, 2), (2, "Fouls", 3, 3)], [(1, "Fouls", 4, 1)], [], [(0, "Fouls", 6, 2), (1, "Offsides", 0, -2)]
    ]


def test_minute_records_compare_the_names_of_two_lists_at_once(spark):
    plan = _plan(poll_views.minute_records(_polls(spark)))
    assert "array_except" in plan and "array_contains" not in plan
    # Only lists that repeat a name are searched for the last entry of each.
    assert plan.count("array_distinct") == plan.count("array_position") == 2


def test_wide_columns_hold_the_last_entry_of_each_name(spark):
    # Statistics made up for this test: names that repeat, one that is missing and one that is unknown.
    lists = [[("Fouls", "1"), ("Offsides", "2"), ("Fouls", "3%")], [(None, "9"), ("Fouls", "x")], [("Cheers", "5"), ("Offsides", None), ("Fouls", "4")], None]
    sides = [[{"team": TEAM_A, "statistics": entries and [{"type": t, "value": v} for t, v in entries]}] for entries in lists]
    rows = poll_views.wide_stats(polls_frame(spark, [poll(1, n + 1, s) for n, s in enumerate(sides)])).orderBy("minute").collect()
    assert [(r.home_fouls, r.home_offsides, r.home_red_cards, r.away_fouls) for r in rows] == [(3, 2, 0, 0), (0, 0, 0, 0), (4, 0, 0, 0), (0, 0, 0, 0)]


def test_the_code_generated_for_wide_columns_is_short_enough_to_be_compiled(spark):
    wide = live.kept_wide(messages_frame(spark, [message(1, 0, 0, 1, [side(TEAM_A, {"Fouls": "1"})])]))
    codegen = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", wide._jdf.queryExecution().explainString(codegen))
    # The JVM interprets methods of more than 8000 bytes.
    assert sizes and max(map(int, sizes)) < 8000

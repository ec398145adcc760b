"""Laws the jobs obey on the smallest tables, and round trips of the codecs."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import poll_views, result_messages, results_views
from touchline.sources import tables
from touchline.streaming import live


def test_summing_deltas_gives_values(spark, small_root):
    stats = poll_views.prepare_deltas(tables.polls(spark, small_root))
    w = Window.partitionBy("fixture_id", "side", "stat").orderBy("minute")
    bad = stats.withColumn("running", F.sum("delta").over(w)).filter(F.col("running") != F.col("value"))
    assert bad.count() == 0


def test_old_and_recent_are_disjoint_and_complete(spark, small_root):
    results = tables.results(spark, small_root)
    split = results_views.split_historical(results)
    dated = results.filter((F.col("tournament") == "UEFA Euro") & F.col("date").isNotNull()).count()
    assert split.count() == dated
    assert split.filter("period = 'old'").filter("date >= date'2021-06-11'").count() == 0
    assert split.filter("period = 'recent'").filter("date < date'2021-06-11'").count() == 0


def test_full_views_add_up(spark, odd_root):
    results = tables.results(spark, odd_root)
    master = results.filter(F.col("tournament") == "UEFA Euro")
    goals = results_views.total_goals(results, how="full").agg(F.sum("score")).first()[0]
    expected = master.select(
        F.sum(F.when(F.col("home_team").isNotNull(), F.col("home_score")))
        + F.sum(F.when(F.col("away_team").isNotNull(), F.col("away_score")))
    ).first()[0]
    assert goals == expected
    homes = results_views.home_away_games(results, how="full").agg(F.sum("home_games")).first()[0]
    assert homes == master.filter(F.col("home_team").isNotNull()).count()


def test_copies_add_up_to_rows(spark, odd_root):
    results = tables.results(spark, odd_root)
    assert results_views.dedup_master(results).agg(F.sum("copies")).first()[0] == results.count()
    messages = tables.stat_messages(spark, odd_root)
    assert live.dedup_stat_messages(messages).agg(F.sum("copies")).first()[0] == messages.count()


def test_published_results_decode_to_the_recent_rows(spark, small_root):
    results = tables.results(spark, small_root)
    recent = results_views.split_historical(results).filter("period = 'recent'").drop("period")
    messages = result_messages.publish_results(results).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value",
        F.current_timestamp().alias("timestamp"),
    )
    back = result_messages.decode_results(messages).drop("partition", "offset")
    # Text fields that were empty strings come back as nulls, by the wire format.
    recent = recent.select(
        *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
          for c, t in recent.dtypes]
    )
    assert back.exceptAll(recent).count() == 0 and recent.exceptAll(back).count() == 0


def test_published_statistics_carry_the_deltas(spark, small_root):
    polls = tables.polls(spark, small_root)
    messages = poll_views.delta_messages(polls).select("topic", "minute", "value").collect()
    got = {}
    for m in messages:
        record = json.loads(m.value)
        assert record["minute"] == m.minute
        for side, entry in enumerate(record["statistics"]):
            for s in entry["statistics"]:
                got[(int(m.topic.split("_")[1]), m.minute, side, s["type"])] = s["value"]
    deltas = poll_views.prepare_deltas(polls).collect()
    assert got == {(r.fixture_id, r.minute, r.side, r.stat): r.delta for r in deltas}
    per_topic = {}
    for m in messages:
        per_topic.setdefault(m.topic, []).append(m.minute)
    kept = poll_views.match_series(polls).count()
    assert sum(len(v) for v in per_topic.values()) == kept


def test_quantiles_are_within_rank_error(spark, small_root):
    polls = tables.polls(spark, small_root)
    final = poll_views.final_match_stats(polls).collect()
    by_stat = {}
    for r in final:
        by_stat.setdefault(r.stat, []).append(r.value)
    for row in poll_views.approx_stat_quantiles(polls).collect():
        values = np.sort(np.array(by_stat[row.stat]))
        n = len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            assert got in values
            exact_rank = int(np.ceil(q * n)) - 1
            ranks = np.nonzero(values == got)[0]
            assert min(abs(ranks - exact_rank)) <= 0.01 * n + 1


def test_batch_plans_run_no_python(spark, small_root):
    from touchline.jobs import JOBS

    batch = ["total_goals", "standings", "prepare_deltas", "wide_stats", "decode_results", "catalog_upsert"]
    for name in batch:
        plan = JOBS[name](spark, small_root)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_wide_columns_follow_the_statistics(spark):
    assert len(schemas.WIDE_COLUMNS) == 32
    assert schemas.WIDE_COLUMNS[9] == "home_ball_possession" and schemas.WIDE_COLUMNS[-1] == "away_passes_pct"

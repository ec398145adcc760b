"""Operators over per-minute statistics polls.

A poll file is named ``fixture_<id>/match_minute_<n>.json`` and holds the
**cumulative** statistics of both sides at poll ``n``. A path may be polled
again later with corrected values; the latest version wins.

Plan shape shared by the jobs:

1. ``latest`` hash-partitions the polls by match and keeps each path's latest
   version there. Nothing is sorted before that one shuffle: few polls have
   several versions, and whole responses would fill a scan task's memory.
2. Windows and aggregations per match reuse the partitions and their order.
3. ``long_stats`` explodes sides and statistics (narrow), and the windows
   over (fixture, side, statistic) reuse the match partitioning: no further
   shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import keys
from touchline.functions import stats as S

FIRST_MINUTE = 1
LAST_MINUTE = 100

POPULATED = "populated"
EMPTY = "empty"
FAILED = "error"


def keyed(polls: DataFrame) -> DataFrame:
    """Add ``fixture_id`` and ``minute`` from the path."""
    return polls.withColumn("fixture_id", keys.fixture_from_path(F.col("path"))).withColumn(
        "minute", keys.minute_from_path(F.col("path"))
    )


def status(response: Column, errors: Column) -> Column:
    """``populated`` with teams, ``empty`` when errors is ``[]``, else ``error``."""
    return (
        F.when(F.size(response) > 0, F.lit(POPULATED))
        .when(F.regexp_replace(errors, r"\s", "") == "[]", F.lit(EMPTY))
        .otherwise(F.lit(FAILED))
    )


def versions(
    polls: DataFrame, first: int | None = FIRST_MINUTE, last: int | None = LAST_MINUTE, with_parameters: bool = False
) -> DataFrame:
    """Every version of each path with its keys and status; minutes outside [first, last] dropped.

    A job that needs few values of a response takes them here, so that ``newest``
    moves and sorts those values and not whole responses.
    """
    rows = keyed(polls)
    if first is not None:
        rows = rows.filter(F.col("minute") >= first)
    if last is not None:
        rows = rows.filter(F.col("minute") <= last)
    carried = ["modified", *(["parameters"] if with_parameters else []), "errors", "response"]
    return rows.select("fixture_id", "minute", "path", *carried, status(F.col("response"), F.col("errors")).alias("status"))


def latest(
    polls: DataFrame,
    first: int | None = FIRST_MINUTE,
    last: int | None = LAST_MINUTE,
    with_versions: bool = False,
    with_parameters: bool = False,
) -> DataFrame:
    """One row per path, its latest version; minutes outside [first, last] dropped.

    Columns: fixture_id, minute, path, modified, errors, response, status,
    and on request ``parameters`` and ``versions`` (distinct modified
    times); only the columns used travel through the shuffle. Rows
    equal in path and modified are copies, so ties are harmless. The result
    is partitioned by match.
    """
    return newest(versions(polls, first, last, with_parameters), with_versions)


def latest_values(polls: DataFrame, **values: Column) -> DataFrame:
    """fixture_id, minute and ``values``, expressions over the response, of each populated latest poll."""
    rows = versions(polls).select("fixture_id", "minute", "path", "modified", "status", *[v.alias(k) for k, v in values.items()])
    return populated(newest(rows)).select("fixture_id", "minute", *values)


def latest_wide(polls: DataFrame) -> DataFrame:
    """fixture_id, minute and the 32 home/away statistic columns of each populated latest poll."""
    keep = ["fixture_id", "minute", "path", "modified", "status"]
    rows = S.with_wide_columns(versions(polls), "response", keep)
    return populated(newest(rows)).drop("path", "modified", "status")


def newest(polls: DataFrame, with_versions: bool = False) -> DataFrame:
    """Latest version of each path of keyed polls, all columns kept, partitioned by match."""
    rows = polls.repartition("fixture_id")
    of_path = Window.partitionBy("fixture_id", "minute", "path")
    if with_versions:
        rows = rows.withColumn("versions", F.size(F.collect_set("modified").over(of_path)).cast("bigint"))
    age = F.row_number().over(of_path.orderBy(F.desc("modified")))
    return rows.withColumn("_age", age).filter("_age = 1").drop("_age")


def populated(polls: DataFrame) -> DataFrame:
    return polls.filter(F.col("status") == POPULATED)


def long_stats(polls: DataFrame, *carry: str) -> DataFrame:
    """One row per poll, side (0 home, 1 away) and statistic name.

    Columns: fixture_id, minute, side, team_id, team, pos (place in the
    side's list), stat, raw_value (text as polled) and value (its integer,
    null as 0). A name listed twice keeps its last entry. ``carry`` columns
    of the poll are kept on every row.
    """
    sides = polls.select(
        "fixture_id", "minute", *carry, F.posexplode("response").alias("side", "s")
    ).filter(F.col("side") < 2)
    entries = sides.select(
        "fixture_id",
        "minute",
        *carry,
        "side",
        F.col("s.team.id").alias("team_id"),
        F.col("s.team").alias("team"),
        F.col("s.statistics").alias("all"),
        F.posexplode("s.statistics").alias("pos", "e"),
    )
    entries = entries.filter(S.is_last_of_type(F.col("all"), F.col("pos"), F.col("e.type")))
    return entries.select(
        "fixture_id",
        "minute",
        *carry,
        "side",
        "team_id",
        "team",
        "pos",
        F.col("e.type").alias("stat"),
        F.col("e.value").alias("raw_value"),
        S.stat_number(F.col("e.value")).alias("value"),
    )


def stat_window() -> Window:
    return Window.partitionBy("fixture_id", "side", "stat").orderBy("minute")


def with_previous(stats: DataFrame) -> DataFrame:
    """Add ``previous``: the value at the statistic's latest earlier populated minute."""
    return stats.withColumn("previous", F.lag("value").over(stat_window()))


def with_deltas(stats: DataFrame, restart: Column | None = None) -> DataFrame:
    """Add ``delta`` = value minus the previous populated value (or value itself).

    ``restart`` (a boolean column) marks rows that start again from their own
    value, such as the first poll after an empty or failed one.
    """
    prev = F.lag("value").over(stat_window())
    delta = F.col("value") - F.coalesce(prev, F.lit(0))
    if restart is not None:
        delta = F.when(restart, F.col("value")).otherwise(delta)
    return stats.withColumn("delta", delta.cast("bigint"))


def after_gap(polls: DataFrame) -> DataFrame:
    """Add ``after_gap``: the previous kept poll of the match is empty or failed."""
    w = Window.partitionBy("fixture_id").orderBy("minute")
    prev = F.lag("status").over(w)
    return polls.withColumn("after_gap", F.coalesce(prev != F.lit(POPULATED), F.lit(False)))


def wide(polls: DataFrame) -> DataFrame:
    """fixture_id, minute and the 32 home/away statistic columns per poll."""
    return S.with_wide_columns(polls, "response", ["fixture_id", "minute"])


def final_polls(polls: DataFrame) -> DataFrame:
    """Each match's populated poll with the largest minute."""
    last = populated(polls).groupBy("fixture_id").agg(
        F.max_by(F.struct("minute", "response"), F.col("minute")).alias("p")
    )
    return last.select("fixture_id", "p.minute", "p.response")

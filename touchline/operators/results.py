"""Row-level operators over the results master.

``team_sides`` is the workhorse: it turns each match row into one row per
side with ``inline`` (a narrow Generate, no shuffle), so every per-team view
is a single scan and a single partial-then-final aggregation instead of two
aggregations and a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The tournament whose results form the master dataset, compared exactly.
MASTER_TOURNAMENT = "UEFA Euro"
# First day of the recent period; earlier dates are old.
CUTOFF = "2021-06-11"


def master(results: DataFrame, tournament: str = MASTER_TOURNAMENT) -> DataFrame:
    """Rows of one tournament, name compared exactly (case and spaces matter)."""
    return results.filter(F.col("tournament") == F.lit(tournament))


def played(results: DataFrame) -> DataFrame:
    """Rows with a date, both teams and both scores."""
    return results.filter(
        F.col("date").isNotNull()
        & F.col("home_team").isNotNull()
        & F.col("away_team").isNotNull()
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
    )


def team_sides(results: DataFrame, *carry: str) -> DataFrame:
    """One row per side of each match.

    Columns: ``team``, ``opponent``, ``goals_for``, ``goals_against``,
    ``is_home`` (true for the home side) and the ``carry`` columns.
    """
    keep = [F.col(c).alias(c) for c in carry]
    home = F.struct(
        F.col("home_team").alias("team"),
        F.col("away_team").alias("opponent"),
        F.col("home_score").alias("goals_for"),
        F.col("away_score").alias("goals_against"),
        F.lit(True).alias("is_home"),
        *keep,
    )
    away = F.struct(
        F.col("away_team").alias("team"),
        F.col("home_team").alias("opponent"),
        F.col("away_score").alias("goals_for"),
        F.col("home_score").alias("goals_against"),
        F.lit(False).alias("is_home"),
        *keep,
    )
    return results.select(F.inline(F.array(home, away)))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0 when none)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def sum_or_zero(c: Column) -> Column:
    """Sum that gives 0, not null, for an empty or all-null group."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def outcome_counts() -> list[Column]:
    """played, won, drawn, lost, goals_for, goals_against over team sides."""
    return [
        F.count(F.lit(1)).alias("played"),
        count_if(F.col("goals_for") > F.col("goals_against")).alias("won"),
        count_if(F.col("goals_for") == F.col("goals_against")).alias("drawn"),
        count_if(F.col("goals_for") < F.col("goals_against")).alias("lost"),
        sum_or_zero(F.col("goals_for")).alias("goals_for"),
        sum_or_zero(F.col("goals_against")).alias("goals_against"),
    ]


def points(won: Column, drawn: Column) -> Column:
    """Three points per win and one per draw."""
    return (3 * won + drawn).cast("bigint")

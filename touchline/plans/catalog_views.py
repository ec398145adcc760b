"""Jobs over the fixture catalog built from fetched fixture-list responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import catalog as C
from touchline.operators import results as R
from touchline.plans import poll_views
from touchline.session import run_dir, view_dir
from touchline.sources import files, tables

FLAT_SCHEMA = (
    "path STRING, id BIGINT, date STRING, round STRING, home_team STRING, away_team STRING, "
    "score STRUCT<home: BIGINT, away: BIGINT>"
)


def upcoming_fixtures(pages: DataFrame) -> DataFrame:
    """Fixtures whose newest entry says they have not started (status NS)."""
    return C.current(pages).filter(F.col("status") == "NS").select(
        "id", "date", "league_id", "round", "home_team", "away_team"
    )


def catalog_round_summary(pages: DataFrame) -> DataFrame:
    """Listed fixtures, played fixtures and goals per league, season and round."""
    cat = C.current(pages)
    is_played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    return cat.groupBy("league_id", "season", "round").agg(
        F.count(F.lit(1)).alias("fixtures"),
        R.count_if(is_played).alias("played"),
        R.sum_or_zero(F.when(is_played, F.col("home_goals") + F.col("away_goals"))).alias("goals"),
    )


def league_standings(pages: DataFrame) -> DataFrame:
    """League table per league and season from the newest played entries."""
    cat = C.played(C.current(pages))
    sides = cat.select(
        "league_id",
        "season",
        F.inline(
            F.array(
                F.struct(
                    F.col("home_team_id").alias("team_id"),
                    F.col("home_goals").alias("goals_for"),
                    F.col("away_goals").alias("goals_against"),
                ),
                F.struct(
                    F.col("away_team_id").alias("team_id"),
                    F.col("away_goals").alias("goals_for"),
                    F.col("home_goals").alias("goals_against"),
                ),
            )
        ),
    )
    table = sides.groupBy("league_id", "season", "team_id").agg(*R.outcome_counts())
    return table.withColumn("points", R.points(F.col("won"), F.col("drawn")))


def catalog_with_final_stats(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Each catalogued match beside its final polled shots and possession.

    Both inputs are aggregated by fixture id before the join, so the join
    keys arrive hash-partitioned and the sort-merge join adds no exchange.
    """
    cat = C.current(pages).select("id", "round", "home_team", "away_team", "home_goals", "away_goals")
    final = poll_views.final_match_stats(polls).filter(F.col("stat").isin("Total Shots", "Ball Possession"))

    def pick(stat: str, side: int):
        return F.max(F.when((F.col("stat") == stat) & (F.col("side") == side), F.col("value")))

    wide = final.groupBy(F.col("fixture_id").alias("id")).agg(
        pick("Total Shots", 0).alias("home_shots"),
        pick("Total Shots", 1).alias("away_shots"),
        pick("Ball Possession", 0).alias("home_possession"),
        pick("Ball Possession", 1).alias("away_possession"),
    )
    return cat.join(wide, "id")


def run_fixture_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Flatten every fetched page and store the catalog's next version as JSON records."""
    out = out or view_dir(spark, "fixture_catalog")
    return files.write_view(C.flatten(tables.catalog_pages(spark, root)), out, "json")


def run_catalog_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all fetched pages into the catalog table at ``table``.

    Each merge writes a new version of the table (copy on write) beside the
    earlier ones and returns it; readers take the highest version.
    """
    table = table or run_dir(spark, "catalog_upsert")
    version, current = files.latest_version(spark, table)
    merged = C.upsert(current, tables.catalog_pages(spark, root))
    written = files.write_version(merged, table, version + 1)
    return written.drop("source")


def run_upcoming_fixtures(spark: SparkSession, root: str) -> DataFrame:
    return upcoming_fixtures(tables.catalog_pages(spark, root))


def run_catalog_round_summary(spark: SparkSession, root: str) -> DataFrame:
    return catalog_round_summary(tables.catalog_pages(spark, root))


def run_league_standings(spark: SparkSession, root: str) -> DataFrame:
    return league_standings(tables.catalog_pages(spark, root))


def run_catalog_with_final_stats(spark: SparkSession, root: str) -> DataFrame:
    return catalog_with_final_stats(tables.catalog_pages(spark, root), tables.polls(spark, root))


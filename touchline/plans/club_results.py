"""Finished club matches of the fixture lists as a results dataset.

The dataset has the columns of the results table, so every results job runs on it:
``results_reports.run_standings(spark, club_results.results_root(spark, store))``. It
is updated from newer lists by fixture id. Beside it, ``entries`` keeps the newest
listing of every match, unfinished ones included: a list that arrives late then
cannot bring back a result that a newer one has withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import catalog as C
from touchline.session import run_dir
from touchline.sources import files, tables

# Full time, after extra time, after penalties.
FINISHED = ["FT", "AET", "PEN"]
TABLE = "match_results"


def entries(pages: DataFrame) -> DataFrame:
    """Every listed match with the columns of the results table, its status and its file.

    The date is the day as written, whatever the offset. The lists name no city and no
    neutral grounds.
    """
    return C.elements(pages).select(
        F.col("f.fixture.id").alias("id"),
        F.substring_index("f.fixture.date", "T", 1).try_cast("date").alias("date"),
        F.col("f.teams.home.name").alias("home_team"),
        F.col("f.teams.away.name").alias("away_team"),
        F.col("f.goals.home").alias("home_score"),
        F.col("f.goals.away").alias("away_score"),
        F.col("f.league.name").alias("tournament"),
        F.lit(None).cast("string").alias("city"),
        F.col("f.league.country").alias("country"),
        F.lit(False).alias("neutral"),
        F.col("f.fixture.status.short").alias("status"),
        F.col("modified").alias("fetched"),
        F.col("path").alias("source"),
    )


def finished_matches(newest: DataFrame) -> DataFrame:
    """Results of the matches that their newest listing shows as finished, with both scores."""
    ended = F.col("status").isin(FINISHED) & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    return newest.filter(ended).select("id", *schemas.RESULT_COLUMNS)


def club_results(pages: DataFrame) -> DataFrame:
    """One results row per finished match of the fixture lists."""
    return finished_matches(C.newest(entries(pages)))


def results_root(spark: SparkSession, store: str) -> str:
    """Folder that results jobs take as their root to read the dataset's current version."""
    return f"{store}/results/version={files.finished(spark, f'{store}/results', table=f'{TABLE}.parquet')[-1]}"


def update_results(pages: DataFrame, store: str) -> DataFrame:
    """Merge fetched lists into the dataset at ``store`` and return its rows, each match once."""
    spark = pages.sparkSession
    version, known = files.latest_version(spark, f"{store}/entries")
    rows = entries(pages)
    merged = C.newest(rows if known is None else known.unionByName(rows))
    newest = files.write_version(merged, f"{store}/entries", version + 1)
    finished_matches(newest).write.parquet(tables.table_path(f"{store}/results/version={version + 1}", TABLE))
    return spark.read.parquet(tables.table_path(results_root(spark, store), TABLE))


def run_club_results(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Turn all fetched fixture lists into the results dataset at ``store`` and return it."""
    return update_results(tables.catalog_pages(spark, root), store or run_dir(spark, "club_results"))

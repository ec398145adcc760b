"""Every version of each catalogued match, with the time it was current.

Fixture lists are fetched again and again. A match's history shows when its kick-off
was moved, when its score was corrected, and what was known at any time. It is kept
in two tables below one folder: ``listings`` holds what each file said of each match,
and ``history`` the versions made from it. A late file can split a version that
looked whole, so the versions of the matches it lists are made anew from all their
listings; those of other matches are taken over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import catalog as C
from touchline.session import run_dir
from touchline.sources import files, tables

# A change in any of these starts a new version.
VALUES = ["date", "round", "status", "home_goals", "away_goals"]
LISTINGS = (
    "id bigint, date string, round string, status string, home_goals bigint, away_goals bigint, "
    "fetched timestamp, source string, run int"
)


def listings(pages: DataFrame) -> DataFrame:
    """What each fetched file says of each match it lists."""
    return C.table_rows(pages).select("id", *VALUES, "fetched", "source")


def versions(listed: DataFrame) -> DataFrame:
    """One row per match and version, numbered from 1 by the time it became current.

    Of files fetched at the same time, the one with the larger path counts. Values
    that return to an earlier state start a new version; ``valid_to`` is null for
    the newest. One shuffle by match serves all steps.
    """
    each = listed.repartition("id").groupBy("id", "fetched").agg(F.max_by(F.struct(*VALUES), "source").alias("now"))
    by_time = Window.partitionBy("id").orderBy("fetched")
    changed = each.withColumn("before", F.lag("now").over(by_time)).filter(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(
        "id",
        F.row_number().over(by_time).cast("bigint").alias("version"),
        "now.*",
        F.col("fetched").alias("valid_from"),
        F.lead("fetched").over(by_time).alias("valid_to"),
    )


def _read_listings(spark: SparkSession, path: str) -> DataFrame:
    """The listings of all runs that wrote theirs in full."""
    folders = [f"{path}/run={n}" for n in files.finished(spark, path, "run")]
    if not folders:
        return spark.createDataFrame([], LISTINGS)
    return spark.read.schema(LISTINGS).option("basePath", path).parquet(*folders)


def update_history(pages: DataFrame, store: str) -> DataFrame:
    """Bring the history at ``store`` up to date with the files in ``pages`` and return it.

    Files that it has seen are skipped, and files may arrive in any order. A run
    that failed between the two tables is made up for by the next one.
    """
    spark = pages.sparkSession
    listed, history = f"{store}/listings", f"{store}/history"
    seen = _read_listings(spark, listed).select(F.col("source").alias("path"), F.col("fetched").alias("modified")).distinct()
    run = max([*files.runs(spark, listed), files.latest_version(spark, history)[0]], default=0) + 1
    listings(pages.join(seen, ["path", "modified"], "left_anti")).write.parquet(f"{listed}/run={run}")

    every = _read_listings(spark, listed)
    done = files.finished(spark, history)
    if not done:
        return files.write_version(versions(every), history, run)
    current = files.read_view(spark, history)
    touched = every.filter(F.col("run") > done[-1]).select("id").distinct()
    if touched.isEmpty():
        return current
    anew = versions(every.join(touched, "id", "left_semi"))
    return files.write_version(current.join(touched, "id", "left_anti").unionByName(anew), history, run)


def run_fixture_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Add all fetched fixture lists to the history at ``store`` and return every version."""
    return update_history(tables.catalog_pages(spark, root), store or run_dir(spark, "fixture_history"))

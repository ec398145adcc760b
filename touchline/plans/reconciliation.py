"""Check finished results against the master before they enter it.

A match is identified by its date, teams and tournament. Results that are new enter
the master once, scores that it lacks are filled in, and results that contradict it or
each other are set aside for review. The master's own files stay as they are: what a
run adds goes to ``<store>/changes``, one folder for each run, and ``reconciled`` lays
it over the results table. So a run writes as much as arrived, however large the
master is, and a replay of the same messages finds nothing left to do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import messages as M
from touchline.session import run_dir
from touchline.sources import files, tables

MATCH = ["date", "home_team", "away_team", "tournament"]
SCORES = ["home_score", "away_score"]
OTHERS = ["city", "country", "neutral"]

INCOMPLETE, KNOWN, CONFLICT, COMPLETES, NEW = "incomplete", "known", "conflict", "completes", "new"


def _same_match(left: DataFrame, right: DataFrame) -> Column:
    """Equal match columns, two nulls being equal."""
    same = F.lit(True)
    for c in MATCH:
        same = same & left[c].eqNullSafe(right[f"_{c}"])
    return same


def _renamed(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({c: f"_{c}" for c in MATCH})


def reconcile(arriving: DataFrame, master: DataFrame) -> DataFrame:
    """One row per distinct match and pair of scores among the arriving results.

    Columns: the match, its scores, ``status``, ``copies`` (arriving rows that
    carry it) and ``details`` (city, country and neutral of one of them). The
    status is the first that applies: ``incomplete`` without a date, team or
    score; ``known`` if the master has the match with these scores; ``conflict``
    if the master or another arriving row has it with other scores;
    ``completes`` if the master has it, but without scores; else ``new``.
    """
    details = F.when(F.col("arrived") == 1, F.struct(*OTHERS))
    wanted = _renamed(arriving.select(*MATCH).distinct())
    # Only the master's rows of arriving matches are shuffled.
    met = master.join(wanted, _same_match(master, wanted), "left_semi")
    rows = arriving.withColumn("arrived", F.lit(1)).unionByName(met.select(*schemas.RESULT_COLUMNS).withColumn("arrived", F.lit(0)))
    pairs = rows.groupBy(*MATCH, *SCORES).agg(
        F.sum("arrived").cast("bigint").alias("copies"), F.min("arrived").alias("unlisted"), F.min(details).alias("details")
    )
    complete = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    matches = pairs.groupBy(*MATCH).agg(
        F.count(F.when(complete, 1)).alias("results"),
        F.min("unlisted").alias("unlisted_match"),
        F.collect_list(F.when(F.col("copies") > 0, F.struct(*SCORES, "copies", "unlisted", "details"))).alias("pairs"),
    )
    status = (
        F.when(~complete | F.col("date").isNull() | F.col("home_team").isNull() | F.col("away_team").isNull(), INCOMPLETE)
        .when(F.col("unlisted") == 0, KNOWN)
        .when(F.col("results") > 1, CONFLICT)
        .when(F.col("unlisted_match") == 0, COMPLETES)
        .otherwise(NEW)
    )
    listed = matches.select(*MATCH, "results", "unlisted_match", F.inline("pairs"))
    return listed.select(*MATCH, *SCORES, status.alias("status"), "copies", "details")


def reconciled(results: DataFrame, changes: DataFrame) -> DataFrame:
    """The results with new ones added and missing scores filled in."""
    filled = _renamed(changes.filter(F.col("status") == COMPLETES).select(*MATCH, F.struct(*SCORES).alias("final")))
    lacking = F.col("home_score").isNull() | F.col("away_score").isNull()
    rows = results.join(filled, _same_match(results, filled) & lacking, "left")
    scores = {c: F.when(F.col("final").isNotNull(), F.col(f"final.{c}")).otherwise(F.col(c)) for c in SCORES}
    added = changes.filter(F.col("status") == NEW).select(*MATCH, *SCORES, "details.*")
    return rows.withColumns(scores).select(*schemas.RESULT_COLUMNS).unionByName(added)


def read_changes(spark: SparkSession, store: str) -> DataFrame:
    """What earlier runs added to the master."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RESULTS.fields if f.name not in OTHERS)
    schema = f"{columns}, status string, copies bigint, details struct<city:string,country:string,neutral:boolean>, run int"
    if not files.runs(spark, f"{store}/changes"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/changes")


def run_reconcile_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reconcile the results stream with the master and update it; return every result's status.

    Conflicting and incomplete results go to ``out/review``. Run it again with
    the same ``out`` and it takes earlier runs into account.
    """
    out = out or run_dir(spark, "reconcile_results")
    master = reconciled(tables.results(spark, root), read_changes(spark, out))
    arriving = M.result_rows(M.parse_results(tables.result_messages(spark, root)))
    run = max(files.runs(spark, f"{out}/statuses"), default=0) + 1
    reconcile(arriving, master).write.parquet(f"{out}/statuses/run={run}")
    found = spark.read.parquet(f"{out}/statuses/run={run}")
    found.filter(F.col("status").isin(CONFLICT, INCOMPLETE)).write.parquet(f"{out}/review/run={run}")
    found.filter(F.col("status").isin(NEW, COMPLETES)).write.parquet(f"{out}/changes/run={run}")
    return found.select(*MATCH, *SCORES, "status", "copies")

"""Finished results arriving on the results stream, appended to the master.

``ingest_results`` decodes each micro-batch and writes its data lines to
``<master>/ingested/batch=<id>`` with overwrite: a retried micro-batch
replaces its own earlier output, and the checkpoint records which input it
has consumed, so a restart neither loses nor repeats rows. Lines that are
not data lines go to a quarantine folder the same way; headers are dropped
silently.

The live views keep per-team and per-country counts current with one
streaming aggregation over the master's existing rows and the decoded
stream, so their state is one row per team or country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import messages as M
from touchline.operators import results as R
from touchline.plans import results_views
from touchline.session import run_dir
from touchline.sources import streams
from touchline.sources.tables import INGESTED
from touchline.streaming import sinks


def _write_batch(master: str, quarantine: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.persist()
        try:
            rows = M.result_rows(parsed, "partition", "offset")
            rows.write.mode("overwrite").parquet(f"{master}/{INGESTED}/batch={batch_id}")
            bad = parsed.filter(F.col("reason").isNotNull() & (F.col("reason") != M.HEADER))
            bad.select("partition", "offset", "reason", "value").write.mode("overwrite").parquet(
                f"{quarantine}/batch={batch_id}"
            )
        finally:
            parsed.unpersist()

    return write


def ingest_results(messages: DataFrame, master: str, quarantine: str, checkpoint: str, available_now: bool = True):
    """Start appending every data line of the results stream to ``master``."""
    writer = (
        M.parse_results(messages)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(master, quarantine))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, master: str) -> DataFrame:
    """Rows appended by the stream: partition, offset and the nine columns."""
    schema = "partition INT, offset BIGINT, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.RESULTS.fields
    )
    log = sinks.read_log(spark, f"{master}/{INGESTED}", schema)
    return log.drop("batch")


def read_master(spark: SparkSession, *locations: str) -> DataFrame:
    """The results master: existing tables plus every ingested micro-batch.

    ``locations`` are master folders (their ``ingested`` part is read) or
    plain results tables.
    """
    parts = []
    for loc in locations:
        if loc.endswith(".parquet"):
            parts.append(spark.read.schema(schemas.RESULTS).parquet(loc))
        else:
            parts.append(read_ingested(spark, loc).select(*schemas.RESULT_COLUMNS))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def results_stream(spark: SparkSession, root: str) -> DataFrame:
    """The master's rows followed by the data lines of the results stream."""
    existing = streams.table_stream(spark, root, "match_results")
    incoming = M.result_rows(M.parse_results(streams.table_stream(spark, root, "result_messages")))
    return existing.unionByName(incoming)


def team_side_counts(rows: DataFrame, tournament: str = R.MASTER_TOURNAMENT) -> DataFrame:
    """Running home/away games and goals per team of the tournament's rows."""
    sides = R.team_sides(R.master(rows, tournament)).filter(F.col("team").isNotNull())
    return sides.groupBy("team").agg(
        R.count_if(F.col("is_home")).alias("home_games"),
        R.count_if(~F.col("is_home")).alias("away_games"),
        R.sum_or_zero(F.col("goals_for")).alias("score"),
    )


def host_counts(rows: DataFrame, tournament: str = R.MASTER_TOURNAMENT) -> DataFrame:
    """Running matches hosted per country of the tournament's rows."""
    return results_views.total_hosts(rows, tournament)


def _run_team_counts(spark: SparkSession, root: str, out: str) -> DataFrame:
    stream = team_side_counts(results_stream(spark, root))
    sinks.run_available(sinks.changelog(stream, f"{out}/changes", f"{out}/checkpoint"))
    schema = "team STRING, home_games BIGINT, away_games BIGINT, score BIGINT"
    return sinks.read_current(spark, f"{out}/changes", ["team"], schema)


def run_ingest_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the results stream to a master folder; return the appended rows.

    The master is ``root``'s results table together with ``out/master``.
    """
    out = out or run_dir(spark, "ingest_results")
    source = streams.table_stream(spark, root, "result_messages")
    sinks.run_available(ingest_results(source, f"{out}/master", f"{out}/quarantine", f"{out}/checkpoint"))
    return read_ingested(spark, f"{out}/master")


def run_live_total_goals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    counts = _run_team_counts(spark, root, out or run_dir(spark, "live_total_goals"))
    both = counts.filter((F.col("home_games") > 0) & (F.col("away_games") > 0))
    return both.select("team", "score")


def run_live_home_away_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    counts = _run_team_counts(spark, root, out or run_dir(spark, "live_home_away_games"))
    both = counts.filter((F.col("home_games") > 0) & (F.col("away_games") > 0))
    return both.select(F.col("team").alias("nation"), "home_games", "away_games")


def run_live_total_hosts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "live_total_hosts")
    stream = host_counts(results_stream(spark, root))
    sinks.run_available(sinks.changelog(stream, f"{out}/changes", f"{out}/checkpoint"))
    return sinks.read_current(spark, f"{out}/changes", ["nation"], "nation STRING, n_hosted BIGINT")


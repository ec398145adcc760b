"""Streaming jobs over statistics polls: live deltas and an end-to-end replay.

``stream_polls_to_deltas`` merges poll files as they land into the delta
table. A later version of a poll, or a poll filling a gap, changes the rows
of its match after that minute, so each micro-batch recomputes the matches it
touches from their latest polls and replaces those matches' rows:

* the poll store keeps each path's latest version, written per micro-batch
  as ``store/batch=<id>/bucket=<b>`` where ``b`` is the match id modulo
  ``BUCKETS``; a micro-batch reads only the buckets it touches, so the read
  is pruned by partition and never scans the whole history;
* the delta table is written the same way; a match's current rows are those
  of the highest batch that wrote the match.

Every write overwrites its own batch folder, so a retried micro-batch
replaces its earlier output, and the checkpoint tracks the files consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import keys
from touchline.operators import polls as P
from touchline.plans import poll_views
from touchline.session import run_dir
from touchline.sources import streams
from touchline.streaming import live, sinks

BUCKETS = 64
REPLAY_EPOCH = 1600000000

_POLL_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POLL.fields)
_STATS_DDL = (
    "fixture_id BIGINT, minute INT, side INT, stat STRING, raw_value STRING, value BIGINT, delta BIGINT"
)


def _bucket(fixture_id):
    return F.pmod(fixture_id, F.lit(BUCKETS))


def _current(log: DataFrame) -> DataFrame:
    """Rows of each match from the highest batch that wrote the match."""
    w = Window.partitionBy("fixture_id")
    return log.withColumn("_top", F.max("batch").over(w)).filter(F.col("batch") == F.col("_top")).drop("_top")


def _merge_batch(spark: SparkSession, store: str, table: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        # Only the match ids are kept in memory; the polls themselves are read from the source again.
        touched = batch.select(keys.fixture_from_path(F.col("path")).alias("fixture_id")).distinct().persist()
        try:
            buckets = [r[0] for r in touched.select(_bucket(F.col("fixture_id"))).distinct().collect()]
            if not buckets:
                return
            old = sinks.read_log(spark, store, f"{_POLL_DDL}, fixture_id BIGINT, bucket INT")
            old = _current(old.filter(F.col("bucket").isin(buckets))).join(touched, "fixture_id", "left_semi")
            polls = old.select(*schemas.POLL.fieldNames()).unionByName(batch.select(*schemas.POLL.fieldNames()))
            latest = P.newest(P.keyed(polls)).drop("minute").withColumn("bucket", _bucket(F.col("fixture_id")))
            latest.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch={batch_id}")
            merged = spark.read.parquet(f"{store}/batch={batch_id}").select(*schemas.POLL.fieldNames())
            deltas = poll_views.prepare_deltas(merged).withColumn("bucket", _bucket(F.col("fixture_id")))
            deltas.write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/batch={batch_id}")
        finally:
            touched.unpersist()

    return merge


def stream_polls_to_deltas(
    spark: SparkSession, polls: DataFrame, out: str, available_now: bool = True
):
    """Start merging a stream of poll rows into the delta table below ``out``."""
    writer = (
        polls.writeStream.option("checkpointLocation", f"{out}/checkpoint")
        .foreachBatch(_merge_batch(spark, f"{out}/store", f"{out}/deltas"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_deltas(spark: SparkSession, out: str) -> DataFrame:
    """Current delta table: each match's rows from its latest recomputation."""
    log = sinks.read_log(spark, f"{out}/deltas", f"{_STATS_DDL}, bucket INT")
    return _current(log.drop("bucket")).drop("batch")


def run_stream_polls_to_deltas(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "stream_polls_to_deltas")
    source = streams.table_stream(spark, root, "stat_polls", max_files_per_trigger)
    sinks.run_available(stream_polls_to_deltas(spark, source, out))
    return read_deltas(spark, out)


def replay_messages(polls: DataFrame, epoch: int = REPLAY_EPOCH) -> DataFrame:
    """Delta messages of every polled match, minute m stamped at ``epoch + m``."""
    return poll_views.delta_messages(polls, F.timestamp_seconds(F.lit(epoch) + F.col("minute")))


def run_replay_match_statistics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay polled matches end to end and return each match's final live totals.

    Writes the delta messages as a file-backed stream, runs the live totals
    job over it to completion and keeps the last row of each match.
    """
    out = out or run_dir(spark, "replay_match_statistics")
    polls = spark.read.schema(schemas.POLL).parquet(f"{root.rstrip('/')}/stat_polls.parquet")
    poll_views.write_messages(replay_messages(polls), f"{out}/messages")
    stream = streams.file_stream(spark, f"{out}/messages", schemas.MESSAGE)
    totals = live.run_appending(spark, live.live_match_totals(stream), f"{out}/live")
    cols = ["seq", "minute", *schemas.WIDE_COLUMNS]
    # One number each, which a hash aggregation can hold: a struct would have all rows sorted.
    return totals.groupBy("fixture_id").agg(*[F.max_by(c, "seq").alias(c) for c in cols])

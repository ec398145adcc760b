"""Sinks of the streaming jobs and ways to run a query to the end of its input.

Append-only outputs use Spark's file sink, which commits each micro-batch
exactly once through its metadata log. Outputs whose rows change over time
(running aggregates) go to a *changelog*: every micro-batch writes its
updated rows to ``batch=<id>`` with overwrite, so a retried micro-batch
replaces its own earlier output, and readers take each key's row from the
highest batch that wrote it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish; raise its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream's rows to a file table, exactly once per micro-batch."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``path/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def changelog(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    mode: str = "update",
    available_now: bool = True,
) -> StreamingQuery:
    """Write an aggregating stream's changed rows to a changelog table."""
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(path))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_current(
    spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None, before: int | None = None
) -> DataFrame:
    """Current rows of a changelog: each key's row from the highest batch, or from that below ``before``.

    When a compacted snapshot exists (see ``compact``), only the snapshot and
    the batches after it are read; the batch filter prunes the older folders.
    One aggregation by key, partial before its shuffle.
    """
    log = read_log(spark, path, schema)
    if before is not None:
        log = log.filter(F.col("batch") < before)
    upto, snapshot = _latest_snapshot(spark, path, schema, before)
    if snapshot is not None:
        log = snapshot.withColumn("batch", F.lit(upto).cast("bigint")).unionByName(
            log.filter(F.col("batch") > upto)
        )
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def compact(
    spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None, before: int | None = None
) -> int:
    """Write the changelog's current rows, or those below ``before``, as a snapshot beside it; return its batch.

    Snapshots go to ``<path>_snapshots/upto=<batch>``. Later reads start from
    the newest snapshot, so their cost follows the number of keys and the
    batches since, not the whole history. Folders of batches up to the
    snapshot are no longer read and may be removed by the operator.
    """
    log = read_log(spark, path, schema)
    if before is not None:
        log = log.filter(F.col("batch") < before)
    top = log.select(F.max("batch")).first()[0]
    if top is None:
        return -1
    if _latest_snapshot(spark, path, schema, before)[0] == top:
        return int(top)
    current = read_current(spark, path, keys, schema, before).cache()
    # A snapshot whose write failed is written again.
    current.write.mode("overwrite").parquet(f"{path}_snapshots/upto={top}")
    current.unpersist()
    return int(top)


def _latest_snapshot(spark: SparkSession, path: str, schema: str | None, before: int | None = None):
    try:
        snapshots = spark.read.parquet(f"{path}_snapshots")
    except AnalysisException:
        return None, None
    if before is not None:
        snapshots = snapshots.filter(F.col("upto") < before)
    top = snapshots.select(F.max("upto")).first()[0]
    if top is None:
        return None, None
    rows = snapshots.filter(F.col("upto") == top).drop("upto")
    if schema:
        rows = rows.select(*[c.strip().split(" ")[0] for c in schema.split(",")])
    return int(top), rows


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows of a batch-partitioned table, with its ``batch`` column.

    With ``schema`` given, a table that no micro-batch has written yet reads
    as empty.
    """
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch BIGINT")
    try:
        return reader.parquet(path)
    except AnalysisException:
        if schema:
            return spark.createDataFrame([], f"{schema}, batch BIGINT")
        raise

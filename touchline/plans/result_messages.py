"""Jobs over the finished-results stream read as a table of messages.

Decoding is JVM-side: the value is unwrapped as a JSON string with
``from_json`` and split as one CSV record with ``from_csv``; a record with the
wrong number of fields is caught by the CSV parser's corrupt-record column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import messages as M
from touchline.operators import results as R
from touchline.plans import results_views
from touchline.session import run_dir
from touchline.sources import tables

RESULTS_TOPIC = "final_results"


def decode_results(messages: DataFrame) -> DataFrame:
    """Typed results rows of every data line, keyed by partition and offset."""
    return M.result_rows(M.parse_results(messages), "partition", "offset")


def result_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not data lines, with the first reason that applies."""
    parsed = M.parse_results(messages)
    return parsed.filter(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def dedup_result_messages(messages: DataFrame) -> DataFrame:
    """Each distinct result once, with its earliest timestamp and copy count."""
    rows = M.result_rows(M.parse_results(messages), "timestamp")
    return rows.groupBy(*schemas.RESULT_COLUMNS).agg(
        F.min("timestamp").alias("first_timestamp"), F.count(F.lit(1)).alias("copies")
    )


def publish_results(
    results: DataFrame,
    topic: str = RESULTS_TOPIC,
    tournament: str = R.MASTER_TOURNAMENT,
    cutoff: str = R.CUTOFF,
) -> DataFrame:
    """The tournament's recent rows encoded as results messages, no header."""
    recent = results_views.split_historical(results, tournament, cutoff).filter(F.col("period") == "recent")
    return M.encode_results(recent, topic)


def write_result_messages(messages: DataFrame, path: str) -> None:
    """Write results messages as Parquet files with the stream's columns.

    Partition 0 holds every message; offsets follow the input order of each
    task, which keeps the write free of a global sort.
    """
    out = messages.select(
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("string").alias("key"),
        "value",
        F.current_timestamp().alias("timestamp"),
    )
    out.write.mode("errorifexists").parquet(path)


def send_result_messages(messages: DataFrame, servers: str) -> None:
    """Send results messages to a Kafka cluster (needs the Kafka connector)."""
    messages.select("topic", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def run_decode_results(spark: SparkSession, root: str) -> DataFrame:
    return decode_results(tables.result_messages(spark, root))


def run_result_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return result_quarantine(tables.result_messages(spark, root))


def run_dedup_result_messages(spark: SparkSession, root: str) -> DataFrame:
    return dedup_result_messages(tables.result_messages(spark, root))


def run_publish_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the recent rows as results messages and return topic and value."""
    out = out or run_dir(spark, "publish_results")
    write_result_messages(publish_results(tables.results(spark, root)), out)
    return spark.read.schema(schemas.MESSAGE).parquet(out).select("topic", "value")

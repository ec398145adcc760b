"""Streaming sources: message tables as file streams, or a Kafka cluster.

A file stream tracks the files it has read in its checkpoint, so a restarted
query picks up exactly the files that landed since. Message tables carry the
columns of Spark's Kafka source with key and value already as text, so every
job runs unchanged on either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schemas
from touchline.sources.tables import TABLE_SCHEMAS


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of ``folder`` (those matching ``glob``) as they land."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream table ``name`` as its files land.

    The table is the file ``<root>/<name>.parquet`` or a folder of part files of
    that name; files ``<root>/<name>-<anything>.parquet`` beside it add to it.
    """
    path = f"{root.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    return file_stream(spark, path, TABLE_SCHEMAS[name], None, max_files_per_trigger)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topics: str | None = None,
    pattern: str | None = None,
    starting: str = "latest",
) -> DataFrame:
    """Subscribe to Kafka topics by list or pattern; needs the Kafka connector.

    Returns the message columns with key and value cast to text.
    """
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topics)
    raw = reader.option("startingOffsets", starting).load()
    return raw.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if f.name in ("key", "value") else F.col(f.name)
            for f in schemas.MESSAGE.fields
        ]
    )

"""Batch readers for the tables the jobs start from.

Each table lives as ``<root>/<name>.parquet`` (a file or a folder of part
files). Tables are read with their fixed schema so a job never pays for
schema inference, and Catalyst prunes the columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "match_results": schemas.RESULTS,
    "stat_polls": schemas.POLL,
    "catalog_pages": schemas.CATALOG_PAGE,
    "stat_messages": schemas.MESSAGE,
    "result_messages": schemas.MESSAGE,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its fixed schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_results")


# Folder of a master that holds what the results stream appended, by micro-batch.
INGESTED = "ingested"


def master(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """The results table, with the rows ingested into the master folder ``ingested``."""
    rows = results(spark, root)
    if ingested is None:
        return rows
    added = spark.read.schema(schemas.RESULTS).parquet(f"{ingested}/{INGESTED}")
    return rows.unionByName(added.select(*rows.columns))


def polls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_polls")


def catalog_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_pages")


def stat_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_messages")


def result_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "result_messages")

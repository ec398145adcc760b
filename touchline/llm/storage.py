"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts the lineage: a lost executor costs a
later job only its own tasks, and the planner knows the table's real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.session import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` as Parquet into a fresh shared folder and read them back."""
    path = run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

"""Session helpers: where jobs keep their outputs and checkpoints.

Jobs write tables and streaming checkpoints below the shared folder the
cluster names in ``spark.checkpoint.dir``. That folder must be reachable from
every executor (HDFS, S3, a shared mount); a machine-local folder would lose
data when an executor goes away. The setting is read from the session and
never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def view_dir(spark: SparkSession, view: str) -> str:
    """The one folder of a stored view below the shared folder, the same for every run."""
    return f"{shared_dir(spark)}/touchline/views/{view}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/touchline/{job}/{uuid.uuid4().hex}"

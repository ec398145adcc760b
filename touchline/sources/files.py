"""File sources and sinks: the CSV master, JSON poll files, series and views.

Readers take a fixed schema and cast known columns by name. Writers create
new folders and never delete existing output; a job's run folder, or the next
version of a table, holds the output that replaces the previous one. Paths may be local, HDFS or object
store URIs and may hold globs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import keys
from touchline.functions.documents import json_documents

# Options shared by the CSV reader and writer: RFC 4180 quoting.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    # Line breaks may stand in fields, so a file is read by one task: many files, none of them large.
    "maxRecordsPerFile": "1000000",
}


def read_results_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan results CSV files with a header and type the known columns by name.

    Columns are matched by header name, so files may order them differently;
    columns the master does not know pass through as text.
    """
    raw = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").csv(list(paths))
    typed = []
    for field in schemas.RESULTS.fields:
        if field.name not in raw.columns:
            col = F.lit(None).cast(field.dataType)
        elif field.name == "neutral":
            col = F.upper(F.col("neutral")).try_cast("boolean")
        else:
            col = F.col(field.name).try_cast(field.dataType)
        typed.append(col.alias(field.name))
    extra = [c for c in raw.columns if c not in schemas.RESULT_COLUMNS]
    return raw.select(*typed, *extra)


def csv_form(results: DataFrame) -> DataFrame:
    """Results as the CSV files write them: ``neutral`` as TRUE or FALSE."""
    if "neutral" not in results.columns:
        return results
    return results.withColumn("neutral", F.when(F.col("neutral"), "TRUE").when(~F.col("neutral"), "FALSE"))


def write_results_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write results as CSV files with a header into a new folder."""
    csv_form(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_poll_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan per-minute statistics poll files, each holding one or more JSON documents.

    ``path`` is a folder, searched with all folders in it, or a glob; a folder is
    far quicker to list. The file path becomes ``path``, from which the match id
    and poll number are derived. The poller appends to a minute's file when it polls again, so the
    last document is the newest. ``document`` counts a file's documents from 1,
    and ``modified`` is the file's time for the last one; the times of those
    before it are not known, and each is set a microsecond before the next. A
    document that is cut short has nulls for what it lacks.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "match_minute_*.json")
    raw = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("written"),
        json_documents(F.col("value")).alias("documents"),
    )
    each = raw.select("path", "written", F.size("documents").alias("count"), F.posexplode("documents").alias("at", "text"))
    poll = F.from_json("text", schemas.POLL_FILE)
    return each.select(
        "path",
        F.timestamp_micros(F.unix_micros("written") - (F.col("count") - 1 - F.col("at"))).alias("modified"),
        F.inline(F.array(poll)),
        (F.col("at") + 1).alias("document"),
    )


def read_catalog_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Scan fixture-list response files (one JSON document each, may span lines)."""
    raw = spark.read.schema(schemas.CATALOG_FILE).option("multiLine", "true").json(pattern)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        *schemas.CATALOG_FILE.fieldNames(),
    )


def read_series(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read series files: minute records, one JSON object per line by default.

    Set ``multi_line`` for files holding one JSON array of records. The match
    id comes from a ``fixture_id=<id>`` folder or a ``_<id>.json`` file name.
    """
    raw = spark.read.schema(schemas.MINUTE_RECORD).option("multiLine", str(multi_line).lower()).json(path)
    file_path = F.col("_metadata.file_path")
    fixture = F.coalesce(
        F.regexp_extract(file_path, r"fixture_id=(\d+)", 1).try_cast("bigint"),
        F.regexp_extract(file_path, r"_(\d+)\.json$", 1).try_cast("bigint"),
    )
    return raw.select(fixture.alias("fixture_id"), "minute", "statistics")


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write JSON Lines into a new folder, as gzip files: each record repeats all names."""
    writer = df.write.mode(mode).option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)


def publish_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Let the session catalog's view ``name`` show the current version of the view at ``path``.

    Its readers need no version: ``SELECT * FROM name`` gives the newest rows once.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{view_path(spark, path)}`")


def write_view(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Store a view as the next version of the table at ``path`` and return it.

    Each write adds ``version=<n>`` beside the earlier versions instead of
    deleting them, and thereby replaces them for readers (see ``read_view``).
    Parquet by default; any installed file format works through ``fmt``.
    """
    spark = df.sparkSession
    target = f"{path}/version={max(_versions(spark, path), default=0) + 1}"
    df.write.format(fmt).mode("errorifexists").options(**options).save(target)
    return spark.read.format(fmt).schema(df.schema).options(**options).load(target)


def read_view(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The current version of a stored view."""
    return spark.read.format(fmt).options(**options).load(view_path(spark, path))


def view_path(spark: SparkSession, path: str) -> str:
    """Folder of a stored view's current version: the newest whose write has ended."""
    done = [n for n, complete in _versions(spark, path).items() if complete]
    return f"{path}/version={max(done)}"


def _versions(spark: SparkSession, path: str, label: str = "version", marker: str = "_SUCCESS") -> dict[int, bool]:
    """Versions of the table at ``path`` by folder name, and whether each is complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    found = [f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith(f"{label}=")]
    success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(f.getName().removeprefix(f"{label}=")): store.exists(success(f, marker)) for f in found}


def runs(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``run=<n>`` folders that jobs have begun to write at ``path``."""
    return list(_versions(spark, path, "run"))


def finished(spark: SparkSession, path: str, label: str = "version", table: str | None = None) -> list[int]:
    """Numbers of the ``<label>=<n>`` folders at ``path`` whose write has ended, lowest first.

    For folders that hold several tables, ``table`` is the one to be written last.
    """
    marker = f"{table}/_SUCCESS" if table else "_SUCCESS"
    return sorted(n for n, complete in _versions(spark, path, label, marker).items() if complete)


def poll_keys(polls: DataFrame) -> DataFrame:
    """Add ``fixture_id`` and ``minute`` taken from each poll's path."""
    return polls.withColumn("fixture_id", keys.fixture_from_path(F.col("path"))).withColumn(
        "minute", keys.minute_from_path(F.col("path"))
    )


def latest_version(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Highest ``version=<n>`` folder of a copy-on-write table, and its current rows.

    Versions are found by folder name. Returns ``(0, None)`` when the table does
    not exist yet; a version whose write failed counts, but is never read.
    """
    versions = _versions(spark, table)
    current = read_view(spark, table) if any(versions.values()) else None
    return max(versions, default=0), current


def write_version(df: DataFrame, table: str, version: int) -> DataFrame:
    """Write ``df`` as version ``version`` of a copy-on-write table and read it back."""
    path = f"{table}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

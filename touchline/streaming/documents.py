"""Views and live totals delivered as documents, for the store behind the charts.

The batch views replace their collections on each run. Live totals go to one
collection per match, each micro-batch once: batches that were delivered are noted in
``delivered``, and a batch that is tried again after a failure carries the same ids, so
a store that replaces documents by ``_id`` holds each once as well.

``save`` delivers rows to any store with a Spark connector; without one, collections
are kept as files of JSON documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import keys
from touchline.plans import results_views
from touchline.session import run_dir
from touchline.sources import files, streams, tables
from touchline.streaming import live, sinks

BATCH_DATABASE, LIVE_DATABASE = "batch_view", "streaming_view"
DOCUMENT_SCHEMA = "collection STRING, document STRING"

# Saves rows to a database and collection, in the mode "overwrite" or "append".
Save = Callable[[DataFrame, str, str, str], None]


def connector(fmt: str, **options: str) -> Save:
    """Save to the document store of an installed connector, such as ``mongodb``."""

    def save(rows: DataFrame, database: str, collection: str, mode: str) -> None:
        rows.write.format(fmt).mode(mode).options(database=database, collection=collection, **options).save()

    return save


def as_documents(rows: DataFrame, collection: Column, fields: list[str]) -> DataFrame:
    """Rows as JSON text of the given fields in order, nulls included."""
    document = F.to_json(F.struct(*[F.col(f"`{f}`") for f in fields]), {"ignoreNullFields": "false"})
    return rows.select(collection.alias("collection"), document.alias("document"))


def batch_views(results: DataFrame) -> dict[str, DataFrame]:
    """The batch views by collection."""
    return {
        "total_goals": results_views.total_goals(results),
        "home_away_games": results_views.home_away_games(results),
        "total_hosts": results_views.total_hosts(results),
    }


def live_fields(totals: DataFrame) -> DataFrame:
    """Live totals with the names that the charts read, and each document's ``_id``."""
    named = [
        F.col(f"{prefix}_{schemas.stat_slug(stat)}").alias(f"{prefix.title()} {stat}")
        for prefix in schemas.SIDE_PREFIXES
        for stat in schemas.STAT_NAMES
    ]
    return totals.select("fixture_id", F.col("seq").alias("_id"), *named, "minute")


def deliver_views(views: dict[str, DataFrame], out: str, save: Save | None = None) -> None:
    """Replace the collection of each view."""
    for name, rows in views.items():
        if save is None:
            files.write_view(as_documents(rows, F.lit(name), rows.columns), f"{out}/{BATCH_DATABASE}/{name}")
        else:
            save(rows, BATCH_DATABASE, name, "overwrite")


def deliver_live(totals: DataFrame, out: str, save: Save | None = None, available_now: bool = True):
    """Start adding a stream of live totals to the matches' collections."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = live_fields(batch)
        if save is None:
            fields = [c for c in rows.columns if c not in ("fixture_id", "_id")]
            documents = as_documents(rows, keys.topic_for_fixture(F.col("fixture_id")), fields)
            documents.write.mode("overwrite").parquet(f"{out}/{LIVE_DATABASE}/batch={batch_id}")
            return
        if batch_id in files.runs(batch.sparkSession, f"{out}/delivered"):
            return
        rows = rows.persist()
        try:
            matches = rows.select("fixture_id").distinct()
            for match in matches.toLocalIterator():
                of_match = rows.filter(F.col("fixture_id") == match.fixture_id).drop("fixture_id")
                save(of_match, LIVE_DATABASE, f"fixture_{match.fixture_id}", "append")
            matches.write.mode("overwrite").parquet(f"{out}/delivered/run={batch_id}")
        finally:
            rows.unpersist()

    writer = totals.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_documents(spark: SparkSession, out: str) -> DataFrame:
    """All documents kept as files: database, collection and JSON text."""
    parts = [files.read_view(spark, f"{out}/{BATCH_DATABASE}/{name}") for name in ("total_goals", "home_away_games", "total_hosts")]
    found = [p.select(F.lit(BATCH_DATABASE).alias("database"), "collection", "document") for p in parts]
    added = sinks.read_log(spark, f"{out}/{LIVE_DATABASE}", DOCUMENT_SCHEMA)
    found.append(added.select(F.lit(LIVE_DATABASE).alias("database"), "collection", "document"))
    return found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])


def run_view_documents(spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliver the batch views and all live totals as files, and return every document."""
    out = out or run_dir(spark, "view_documents")
    deliver_views(batch_views(tables.results(spark, root)), out)
    source = streams.table_stream(spark, root, "stat_messages", max_files_per_trigger)
    sinks.run_available(deliver_live(live.live_match_totals(source), out))
    return read_documents(spark, out)

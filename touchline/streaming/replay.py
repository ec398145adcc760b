"""Replay a tournament's results end to end, from raw files to the team views.

The raw results are split at the cutoff. Old rows seed the master folder; recent rows
are sent as messages, ingested from the stream into the same folder, and every view is
built from that folder alone. Only rows that were not sent before are sent, repeated
ones as often as they stand in the files, so a second run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import messages as M
from touchline.operators import results as R
from touchline.plans import results_views
from touchline.plans.result_messages import RESULTS_TOPIC, write_result_messages
from touchline.sources import files, streams
from touchline.streaming import ingest, sinks

SEED = "seed"


def read_master(spark: SparkSession, master: str) -> DataFrame:
    """The master folder's seed and everything that was ingested into it."""
    seed = files.read_view(spark, f"{master}/{SEED}")
    return seed.unionByName(ingest.read_ingested(spark, master).select(*schemas.RESULT_COLUMNS))


def send_new(spark: SparkSession, recent: DataFrame, path: str) -> None:
    """Send the rows that the messages at ``path`` don't hold yet."""
    messages = M.encode_results(recent, RESULTS_TOPIC)
    runs = files.runs(spark, path)
    if runs:
        sent = spark.read.schema(schemas.MESSAGE).parquet(f"{path}/run=*")
        messages = messages.exceptAll(sent.select("topic", "value"))
    write_result_messages(messages, f"{path}/run={max(runs, default=0) + 1}")


def team_views(master: DataFrame) -> dict[str, DataFrame]:
    """The stored views by name."""
    return {
        "total_goals": results_views.total_goals(master),
        "home_away_games": results_views.home_away_games(master),
        "total_hosts": results_views.total_hosts(master),
    }


def replay_results(
    spark: SparkSession, raw: str, out: str, tournament: str = R.MASTER_TOURNAMENT, cutoff: str = R.CUTOFF
) -> DataFrame:
    """Replay the results files of the folder ``raw``; return every nation's row of the views.

    Below ``out`` stand the CSV sets ``old`` and ``recent``, the ``messages``, the
    ``master`` and the ``views``, each set and view as its next version.
    """
    split = results_views.split_historical(files.read_results_csv(spark, raw), tournament, cutoff)
    sets = {}
    for period in ("old", "recent"):
        rows = files.csv_form(split.filter(F.col("period") == period).drop("period"))
        files.write_view(rows, f"{out}/{period}", "csv", **files.CSV_OPTIONS)
        sets[period] = files.read_results_csv(spark, files.view_path(spark, f"{out}/{period}")).select(*schemas.RESULT_COLUMNS)
    master = f"{out}/master"
    files.write_view(sets["old"], f"{master}/{SEED}")
    send_new(spark, sets["recent"], f"{out}/messages")
    stream = streams.file_stream(spark, f"{out}/messages/run=*", schemas.MESSAGE)
    sinks.run_available(ingest.ingest_results(stream, master, f"{out}/quarantine", f"{out}/checkpoint"))
    views = team_views(read_master(spark, master))
    goals, games, hosts = (files.write_view(view, f"{out}/views/{name}") for name, view in views.items())
    return (
        goals.withColumnRenamed("team", "nation")
        .join(games, "nation", "full")
        .join(hosts, "nation", "full")
        .select("nation", "score", "home_games", "away_games", "n_hosted")
    )

"""Live scoreboard: the current state of every match being streamed.

The job runs until it is stopped. Its table has one current row per match: each
micro-batch adds its messages' changes to the stored rows of the matches that it
touches, so a match costs no state in the stream once its messages stop, and a late
message still counts in full. Rows go to ``board/batch=<id>``; a micro-batch that is
tried again starts from the rows before it and replaces its own, so a restart neither
loses nor repeats a message. The table is compacted every ``COMPACT_BATCHES``.

The stream's only state is the digests that tell a record sent again. It keeps them
for good, or with ``resent_within`` for as long as a record may be sent again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators import catalog as C
from touchline.operators import messages as M
from touchline.session import run_dir
from touchline.sources import streams, tables
from touchline.streaming import sinks

COMPACT_BATCHES = 50

# Columns of a side, with the statistic that each sums up.
STATISTICS = {
    "shots": "total_shots",
    "shots_on_goal": "shots_on_goal",
    "possession": "ball_possession",
    "corners": "corner_kicks",
    "yellow_cards": "yellow_cards",
    "red_cards": "red_cards",
}
TOTALS = {f"{side}_{name}": f"{side}_{stat}" for side in ("home", "away") for name, stat in STATISTICS.items()}
SCHEMA = "fixture_id BIGINT, round STRING, home_team STRING, away_team STRING, minute INT, " + ", ".join(f"{c} BIGINT" for c in TOTALS)


def delivered_once(messages: DataFrame, resent_within: str | None = None) -> DataFrame:
    """Messages without those sent again: same topic, value and timestamp."""
    rows = messages.withColumn("digest", F.sha2("value", 256))
    keys = ["topic", "timestamp", "digest"]
    if resent_within is None:
        return rows.dropDuplicates(keys)
    return rows.withWatermark("timestamp", resent_within).dropDuplicatesWithinWatermark(keys)


def match_changes(messages: DataFrame) -> DataFrame:
    """Per match of parsed messages, its latest minute and summed statistics."""
    rows = M.kept_wide(messages, "fixture_id", "minute").filter(F.col("fixture_id").isNotNull())
    sums = [F.sum(stat).cast("bigint").alias(name) for name, stat in TOTALS.items()]
    return rows.groupBy("fixture_id").agg(F.max("minute").alias("minute"), *sums)


def _merge(catalog: DataFrame, out: str):
    board = f"{out}/board"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id and batch_id % COMPACT_BATCHES == 0:
            sinks.compact(spark, board, ["fixture_id"], SCHEMA, before=batch_id)
        parsed = M.parse_stat_messages(batch).persist()
        try:
            bad = parsed.filter(F.col("problem") == M.NOT_JSON)
            bad.select("topic", "offset", "value").write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
            stored = sinks.read_current(spark, board, ["fixture_id"], SCHEMA, before=batch_id)
            earlier = stored.select("fixture_id", F.struct("minute", *TOTALS).alias("before"))
            rows = match_changes(parsed).join(earlier, "fixture_id", "left")
            names = C.current(catalog).select(F.col("id").alias("fixture_id"), "round", "home_team", "away_team")
            current = rows.join(names, "fixture_id", "left").select(
                "fixture_id",
                "round",
                "home_team",
                "away_team",
                F.greatest("minute", "before.minute").alias("minute"),
                *[(F.col(c) + F.coalesce(f"before.{c}", F.lit(0))).alias(c) for c in TOTALS],
            )
            current.write.mode("overwrite").parquet(f"{board}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return merge


def live_scoreboard(
    messages: DataFrame, catalog: DataFrame, out: str, resent_within: str | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start the scoreboard over a stream of messages; it runs until stopped.

    ``catalog`` are the fetched fixture lists, read anew for each micro-batch.
    With ``available_now`` the query ends when it has taken up all input.
    """
    rows = delivered_once(messages, resent_within)
    writer = rows.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(_merge(catalog, out))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_scoreboard(spark: SparkSession, out: str) -> DataFrame:
    """The current row of every match."""
    columns = [c.split(" ")[0] for c in SCHEMA.split(", ")]
    return sinks.read_current(spark, f"{out}/board", ["fixture_id"], SCHEMA).select(*columns)


def run_live_scoreboard(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take up all messages there are, then return the scoreboard."""
    out = out or run_dir(spark, "live_scoreboard")
    source = streams.table_stream(spark, root, "stat_messages", max_files_per_trigger)
    sinks.run_available(live_scoreboard(source, tables.catalog_pages(spark, root), out, available_now=True))
    return read_scoreboard(spark, out)

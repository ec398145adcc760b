"""Streaming jobs over the live statistics stream (one topic per match).

Every job takes a stream of message rows (a file stream of the message
table, or Kafka) and returns a streaming DataFrame; ``run_*`` functions wire
it to a checkpointed sink, run it over all available input and return the
sink's contents. Any number of matches share one query: the stream is
shuffled once by match id and each match's state lives in the state store.

Values hold deltas. A message is kept when its value is valid JSON with a
non-empty ``statistics`` array; redelivered copies count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from touchline import schemas
from touchline.functions import keys
from touchline.operators import messages as M
from touchline.session import run_dir
from touchline.sources import streams
from touchline.streaming import sinks, state

WINDOW_SECONDS = 100

TOTALS_SCHEMA = "fixture_id BIGINT, seq BIGINT, minute INT, " + ", ".join(
    f"{c} BIGINT" for c in schemas.WIDE_COLUMNS
)


def _until_closed(rows: DataFrame, closes_after: int | None) -> tuple[DataFrame, str]:
    """Rows and timeout for state that ends ``closes_after`` seconds after a match's last message.

    The stream's time then follows its newest message by that much, and a message
    that is older than the stream's time is dropped. By default state never ends.
    """
    if closes_after is None:
        return rows, GroupStateTimeout.NoTimeout
    return rows.withWatermark("timestamp", f"{closes_after} seconds"), GroupStateTimeout.EventTimeTimeout


def kept_wide(messages: DataFrame) -> DataFrame:
    """Kept messages with fixture_id, offset, timestamp, second, minute and 32 deltas."""
    parsed = M.parse_stat_messages(messages)
    return M.kept_wide(parsed, "fixture_id", "offset", "timestamp", "second", "minute")


def live_match_totals(
    messages: DataFrame,
    size: int = WINDOW_SECONDS,
    include_current: bool = True,
    max_lateness: int | None = None,
    closes_after: int | None = None,
) -> DataFrame:
    """One row per kept message: its arrival number and trailing-window totals.

    Inclusive windows cover seconds [s - size + 1, s] up to the message;
    exclusive ones cover [s - size, s - 1] before it.
    """
    rows, timeout = _until_closed(kept_wide(messages), closes_after)
    fn = state.trailing_totals(size, include_current, max_lateness, closes_after)
    emitted = "seq BIGINT, fixture_id BIGINT, minute INT, " + ", ".join(
        f"{c} BIGINT" for c in schemas.WIDE_COLUMNS
    )
    totals = rows.groupBy("fixture_id").applyInPandasWithState(
        fn, emitted, state.TOTALS_STATE, "append", timeout
    )
    # Reordering the columns keeps a projection that turns the Arrow-backed
    # rows of the state operator into Spark rows, which a partitioned file
    # sink needs for its sort.
    return totals.select("fixture_id", "seq", "minute", *schemas.WIDE_COLUMNS)


def sequence_events(messages: DataFrame, closes_after: int | None = None) -> DataFrame:
    """Arrival number of each kept message within its match, beside its minute."""
    rows = kept_wide(messages).select("fixture_id", "offset", "timestamp", "second", "minute")
    rows, timeout = _until_closed(rows, closes_after)
    return rows.groupBy("fixture_id").applyInPandasWithState(
        state.arrival_numbers(closes_after),
        "fixture_id BIGINT, offset BIGINT, seq BIGINT, minute INT",
        state.COUNTER_STATE,
        "append",
        timeout,
    )


def late_message_audit(messages: DataFrame, closes_after: int | None = None) -> DataFrame:
    """Messages stamped earlier than a message before them in their topic."""
    rows = messages.select(
        keys.fixture_from_topic(F.col("topic")).alias("fixture_id"), "offset", "timestamp"
    )
    rows, timeout = _until_closed(rows, closes_after)
    return rows.groupBy("fixture_id").applyInPandasWithState(
        state.late_arrivals(closes_after),
        "fixture_id BIGINT, offset BIGINT, timestamp TIMESTAMP, behind BIGINT",
        state.HIGH_STATE,
        "append",
        timeout,
    )


def card_alerts(messages: DataFrame) -> DataFrame:
    """One row per kept message, side and card statistic with a positive value."""
    rows = kept_wide(messages)
    cards = F.array(
        *[
            F.struct(F.lit(side).alias("side"), F.lit(card).alias("card"), F.col(f"{prefix}_{slug}").alias("value"))
            for side, prefix in (("Home", "home"), ("Away", "away"))
            for card, slug in (("Yellow Cards", "yellow_cards"), ("Red Cards", "red_cards"))
        ]
    )
    return rows.select("fixture_id", "offset", "minute", F.inline(cards)).filter(F.col("value") > 0)


def windowed_totals(messages: DataFrame, size: str, watermark: str | None = None) -> DataFrame:
    """Per match and time window: message count, latest minute and delta sums.

    Without ``watermark`` the state keeps every window, as exact totals for
    any lateness require; a watermark lets Spark drop closed windows.
    """
    rows = kept_wide(messages)
    if watermark:
        rows = rows.withWatermark("timestamp", watermark)
    agg = rows.groupBy("fixture_id", F.window("timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(F.struct("offset", "minute")).alias("latest"),
        *[F.sum(c).cast("bigint").alias(c) for c in schemas.WIDE_COLUMNS],
    )
    return agg.select(
        "fixture_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        F.col("latest.minute").alias("minute"),
        F.col("latest.offset").alias("last_offset"),
        *schemas.WIDE_COLUMNS,
    )


def hopping_windows(bins: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Totals in ``size``-second windows sliding by one second, from one-second bins.

    Each window that holds a bin is one row: the bins' running totals up to its
    end less those before its start. No message is copied into its windows.
    """
    second = F.unix_seconds("window_start")
    in_order = Window.partitionBy("fixture_id").orderBy("second")
    bins = bins.withColumn("second", second).select("fixture_id", "second", F.struct("last_offset", "minute").alias("latest"), "messages", *schemas.WIDE_COLUMNS)
    first = F.col("second") - size + 1
    # A bin opens the windows that hold it and no earlier bin.
    after = F.lag("second").over(in_order) + 1
    starts = bins.withColumn("first", F.greatest(first, after)).select(
        "fixture_id", F.explode(F.sequence("first", "second")).alias("second"), F.lit(True).alias("starts")
    )
    rows = bins.unionByName(starts, allowMissingColumns=True)
    until = in_order.rangeBetween(Window.unboundedPreceding, size - 1)
    before = in_order.rangeBetween(Window.unboundedPreceding, -1)

    def total(c: str) -> Column:
        return (F.sum(c).over(until) - F.coalesce(F.sum(c).over(before), F.lit(0))).cast("bigint").alias(c)

    totals = rows.select(
        "fixture_id",
        F.timestamp_seconds("second").alias("window_start"),
        F.timestamp_seconds(F.col("second") + size).alias("window_end"),
        total("messages"),
        F.max("latest").over(in_order.rangeBetween(0, size - 1))["minute"].alias("minute"),
        *[total(c) for c in schemas.WIDE_COLUMNS],
        "starts",
    )
    return totals.filter("starts").drop("starts")


def minute_bins(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Totals in one-second bins."""
    return windowed_totals(messages, "1 second", watermark)


def hopping_totals(messages: DataFrame, size: int = WINDOW_SECONDS) -> DataFrame:
    """Totals of a table of messages in ``size``-second windows sliding by one second."""
    return hopping_windows(minute_bins(messages), size)


def tumbling_totals(messages: DataFrame, size: int = WINDOW_SECONDS, watermark: str | None = None) -> DataFrame:
    """Totals in fixed, non-overlapping ``size``-second windows aligned to the epoch."""
    return windowed_totals(messages, f"{size} seconds", watermark)


def live_match_state(messages: DataFrame) -> DataFrame:
    """Whole-match totals of all deltas so far, latest minute and message count."""
    rows = kept_wide(messages)
    return rows.groupBy("fixture_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("offset").alias("last_offset"),
        F.max_by("minute", "offset").alias("minute"),
        *[F.sum(c).cast("bigint").alias(c) for c in schemas.WIDE_COLUMNS],
    )


def dedup_stat_messages(messages: DataFrame, watermark: str | None = None) -> DataFrame:
    """Deliveries: messages of a topic with equal value and timestamp, counted.

    The state is keyed by a SHA-256 digest of the value, not the value.
    """
    rows = messages
    if watermark:
        rows = rows.withWatermark("timestamp", watermark)
    return rows.groupBy(
        keys.fixture_from_topic(F.col("topic")).alias("fixture_id"),
        "topic",
        "timestamp",
        F.sha2("value", 256).alias("digest"),
    ).agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))


def message_sessions(messages: DataFrame, gap: str = "30 seconds") -> DataFrame:
    """Delivery sessions per match: runs of messages without a silence over ``gap``."""
    rows = messages.select(
        keys.fixture_from_topic(F.col("topic")).alias("fixture_id"), "timestamp"
    )
    agg = rows.groupBy("fixture_id", F.session_window("timestamp", gap)).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
    )
    return agg.select("fixture_id", "session_start", "session_end", "messages")


def stat_message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be used, with the first reason that applies."""
    parsed = M.parse_stat_messages(messages)
    return parsed.filter(F.col("problem").isNotNull()).select(
        "topic", "offset", F.col("problem").alias("reason")
    )


# Jobs: stream the message table below ``root`` through a checkpointed sink.


def _source(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    return streams.table_stream(spark, root, "stat_messages", max_files_per_trigger)


def run_appending(
    spark: SparkSession, stream: DataFrame, out: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Append ``stream`` to ``out/table`` with its checkpoint in ``out/checkpoint``."""
    sinks.run_available(
        sinks.append_files(stream, f"{out}/table", f"{out}/checkpoint", partition_by)
    )
    return spark.read.schema(stream.schema).parquet(f"{out}/table")


def run_changelog(
    spark: SparkSession, stream: DataFrame, out: str, keys: list[str], mode: str = "update"
) -> DataFrame:
    """Run an aggregating stream into a changelog and return its current rows."""
    sinks.run_available(sinks.changelog(stream, f"{out}/changes", f"{out}/checkpoint", mode))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema.fields)
    if mode == "complete":
        log = sinks.read_log(spark, f"{out}/changes", schema)
        top = log.select(F.max("batch")).scalar()
        return log.filter(F.col("batch") == top).drop("batch")
    return sinks.read_current(spark, f"{out}/changes", keys, schema)


def run_live_match_totals(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, closes_after: int | None = None
) -> DataFrame:
    """Append each message's live totals to a table partitioned by fixture_id.

    Messages that are not valid JSON go to ``out/quarantine`` instead.
    """
    out = out or run_dir(spark, "live_match_totals")
    source = _source(spark, root, max_files_per_trigger)
    bad = stat_message_quarantine(source).filter(F.col("reason") == M.NOT_JSON)
    q_bad = sinks.append_files(bad, f"{out}/quarantine", f"{out}/checkpoint_quarantine")
    result = run_appending(spark, live_match_totals(source, closes_after=closes_after), out, ("fixture_id",))
    sinks.run_available(q_bad)
    return result.select(*[c.split(" ")[0] for c in TOTALS_SCHEMA.split(", ")])


def run_live_match_totals_exclusive(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, closes_after: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "live_match_totals_exclusive")
    stream = live_match_totals(_source(spark, root, max_files_per_trigger), include_current=False, closes_after=closes_after)
    return run_appending(spark, stream, out)


def run_sequence_events(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, closes_after: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "sequence_events")
    return run_appending(spark, sequence_events(_source(spark, root, max_files_per_trigger), closes_after), out)


def run_late_message_audit(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, closes_after: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "late_message_audit")
    return run_appending(spark, late_message_audit(_source(spark, root, max_files_per_trigger), closes_after), out)


def run_card_alerts(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "card_alerts")
    return run_appending(spark, card_alerts(_source(spark, root, max_files_per_trigger)), out)


def _run_windows(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    return run_changelog(spark, stream, out, ["fixture_id", "window_start"])


def run_hopping_totals(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, watermark: str | None = None
) -> DataFrame:
    """Keep one-second bins in the stream and form the sliding windows from them."""
    stream = minute_bins(_source(spark, root, max_files_per_trigger), watermark)
    return hopping_windows(_run_windows(spark, stream, out or run_dir(spark, "hopping_totals")))


def run_minute_bins(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, watermark: str | None = None
) -> DataFrame:
    stream = minute_bins(_source(spark, root, max_files_per_trigger), watermark)
    return _run_windows(spark, stream, out or run_dir(spark, "minute_bins")).drop("last_offset")


def run_tumbling_totals(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None, watermark: str | None = None
) -> DataFrame:
    stream = tumbling_totals(_source(spark, root, max_files_per_trigger), watermark=watermark)
    return _run_windows(spark, stream, out or run_dir(spark, "tumbling_totals")).drop("last_offset")


def run_live_match_state(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "live_match_state")
    stream = live_match_state(_source(spark, root, max_files_per_trigger))
    return run_changelog(spark, stream, out, ["fixture_id"])


def run_dedup_stat_messages(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    out = out or run_dir(spark, "dedup_stat_messages")
    stream = dedup_stat_messages(_source(spark, root, max_files_per_trigger))
    current = run_changelog(spark, stream, out, ["topic", "timestamp", "digest"])
    return current.select("fixture_id", "offset", "timestamp", "copies")


def run_message_sessions(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sessions per match; complete mode, since session windows cannot update."""
    out = out or run_dir(spark, "message_sessions")
    stream = message_sessions(_source(spark, root, max_files_per_trigger))
    return run_changelog(spark, stream, out, ["fixture_id", "session_start"], mode="complete")


def run_stat_message_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "stat_message_quarantine")
    return run_appending(spark, stat_message_quarantine(_source(spark, root, None)), out)

"""Jobs over the per-minute statistics polls.

The series stage merges each match's polls into minute records; the filled
stage reads nulls as zero; the delta stage turns cumulative values into
per-minute changes, bridging empty polls, failed polls and missing minutes.
All matches are processed in one plan: see ``touchline.operators.polls``
for its shuffle layout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import keys
from touchline.functions import stats as S
from touchline.operators import polls as P
from touchline.session import run_dir
from touchline.sources import files, tables

LONG_COLUMNS = ["fixture_id", "minute", "side", "stat", "raw_value", "value", "delta"]
# Bytes that opening a poll file counts for when files are dealt out to tasks.
POLL_FILE_COST = 65536


def load_snapshots(polls: DataFrame) -> DataFrame:
    """One row per poll path with its latest version, status and version count."""
    latest = P.latest(polls, first=None, last=None, with_versions=True, with_parameters=True)
    return latest.select(
        "fixture_id",
        "minute",
        "modified",
        "status",
        F.size("response").alias("teams"),
        "versions",
        (F.col("parameters.fixture") == F.col("fixture_id").cast("string")).alias("fixture_matches"),
    )


def snapshot_status(polls: DataFrame) -> DataFrame:
    """Per match: polls by status in minutes 1-100, polls past 100, re-polled paths."""
    latest = P.latest(polls, first=None, last=None, with_versions=True)
    in_range = F.col("minute").between(P.FIRST_MINUTE, P.LAST_MINUTE)
    pop = in_range & (F.col("status") == P.POPULATED)

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return latest.groupBy("fixture_id").agg(
        n(pop).alias("populated"),
        n(in_range & (F.col("status") == P.EMPTY)).alias("empty"),
        n(in_range & (F.col("status") == P.FAILED)).alias("failed"),
        n(F.col("minute") > P.LAST_MINUTE).alias("over_limit"),
        n(F.col("versions") > 1).alias("repolled"),
        F.min(F.when(pop, F.col("minute"))).alias("first_populated"),
        F.max(F.when(pop, F.col("minute"))).alias("last_populated"),
    )


def match_series(polls: DataFrame) -> DataFrame:
    """Each kept poll as a minute record; empty and failed polls give []."""
    latest = P.latest(polls)
    return latest.select("fixture_id", "minute", F.col("response").alias("statistics"))


def collect_series(polls: DataFrame) -> DataFrame:
    """Each match's minute records gathered into one array ordered by minute.

    A match has at most one record per minute in 1-100, so no array grows
    past 100 elements.
    """
    series = match_series(polls)
    return series.groupBy("fixture_id").agg(
        F.sort_array(F.collect_list(F.struct("minute", "statistics"))).alias("records")
    )


def long_stats(polls: DataFrame) -> DataFrame:
    """Filled long statistics of the populated polls, partitioned by match."""
    return P.long_stats(P.populated(P.latest(polls)))


def prepare_deltas(polls: DataFrame) -> DataFrame:
    """Filled values and per-minute changes for every match, side and statistic."""
    return P.with_deltas(long_stats(polls)).select(*LONG_COLUMNS)


def prepare_deltas_restart(polls: DataFrame) -> DataFrame:
    """As ``prepare_deltas``, restarting after an empty or failed poll."""
    kept = P.after_gap(P.latest(polls))
    stats = P.long_stats(P.populated(kept), "after_gap")
    return P.with_deltas(stats, restart=F.col("after_gap")).select(*LONG_COLUMNS)


def wide_stats(polls: DataFrame) -> DataFrame:
    """One row per populated poll with the 32 home and away statistics."""
    return P.latest_wide(polls)


def final_match_stats(polls: DataFrame) -> DataFrame:
    """Each match's statistics per side at its last populated minute up to 100."""
    last = P.final_polls(P.latest(polls)).withColumn("status", F.lit(P.POPULATED))
    stats = P.long_stats(last)
    return stats.select("fixture_id", "side", "team_id", "stat", "minute", "value")


def team_match_stats(polls: DataFrame) -> DataFrame:
    """Per team and statistic: matches, total and average of final values."""
    final = final_match_stats(polls)
    per_match = final.groupBy("team_id", "stat", "fixture_id").agg(F.sum("value").alias("value"))
    table = per_match.groupBy("team_id", "stat").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("value").cast("bigint").alias("total")
    )
    return table.withColumn("average", F.col("total") / F.col("matches"))


def approx_stat_quantiles(polls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each statistic's final values.

    ``percentile_approx`` keeps a bounded quantile summary per statistic and
    merges summaries across partitions; its rank error is 1/``accuracy``.
    """
    final = final_match_stats(polls)
    q = final.groupBy("stat").agg(
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("stat", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def counter_corrections(polls: DataFrame) -> DataFrame:
    """Counters that fall from one populated poll to the next, a missing one to 0."""
    now = F.array(*[S.stat_map(S.side_entries(F.col("response"), side)) for side in (0, 1)])
    stats = P.populated(P.latest(polls)).select("fixture_id", "minute", now.alias("now"))
    before = F.lag("now").over(Window.partitionBy("fixture_id").orderBy("minute"))
    sides = stats.withColumn("before", before).select("fixture_id", "minute", "now", F.posexplode("before").alias("side", "earlier"))
    counters = sides.select(
        "fixture_id", "minute", "side", F.get("now", F.col("side")).alias("now"), F.explode("earlier").alias("stat", "previous")
    ).filter(~F.col("stat").isin(*schemas.PERCENT_STATS))
    value = F.coalesce(F.element_at("now", F.col("stat")), F.lit(0).cast("bigint"))
    return counters.select("fixture_id", "minute", "side", "stat", "previous", value.alias("value")).filter("value < previous")


def possession_check(polls: DataFrame) -> DataFrame:
    """Populated polls whose home and away ball possession do not add to 100."""
    sides = [S.last_value(S.side_entries(F.col("response"), side), "Ball Possession") for side in (0, 1)]
    poss = P.latest_values(polls, home=sides[0], away=sides[1])
    return poss.filter(F.col("home") + F.col("away") != 100)


def possession_swings(polls: DataFrame, points: int = 10) -> DataFrame:
    """Polls where home possession moves more than ``points`` from the last known value.

    Momentum alerts: one row per match and minute with a known home
    ``Ball Possession`` that differs from the match's last known one before by
    more than ``points``, with both values. A null or missing value is unknown,
    not 0, and neither raises an alert nor hides a later one.
    """
    known = F.filter(S.side_entries(F.col("response"), 0), lambda e: e["type"] == "Ball Possession")
    last = F.try_element_at(known["value"], F.lit(-1))
    poss = P.latest_values(polls, home=F.substring_index(last, "%", 1).try_cast("bigint")).filter("home is not null")
    w = Window.partitionBy("fixture_id").orderBy("minute")
    swings = poss.withColumn("previous", F.lag("home").over(w))
    return swings.filter(F.abs(F.col("home") - F.col("previous")) > points).select(
        "fixture_id", "minute", "previous", "home"
    )


def rolling_shots(polls: DataFrame, minutes: int = 10, stat: str = "Total Shots") -> DataFrame:
    """Shots per side in the ``minutes`` minutes up to each populated poll."""
    totals = F.array(*[S.last_value(S.side_entries(F.col("response"), side), stat) for side in (0, 1)])
    stats = P.latest_values(polls, totals=totals).select("fixture_id", "minute", F.posexplode("totals").alias("side", "value"))
    w = Window.partitionBy("fixture_id", "side").orderBy("minute").rangeBetween(
        Window.unboundedPreceding, -minutes
    )
    before = F.coalesce(F.last("value").over(w), F.lit(0))
    return stats.select(
        "fixture_id", "side", "minute", F.col("value").alias("total"), (F.col("value") - before).alias("shots_10")
    )


def snapshot_gaps(polls: DataFrame) -> DataFrame:
    """Minutes with no poll file inside each match's populated span."""
    latest = P.latest(polls)
    pop = F.col("status") == P.POPULATED
    spans = latest.groupBy("fixture_id").agg(
        F.min(F.when(pop, F.col("minute"))).alias("first"),
        F.max(F.when(pop, F.col("minute"))).alias("last"),
        F.collect_list("minute").alias("present"),
    ).filter(F.col("last") - F.col("first") >= 2)
    missing = F.array_except(F.sequence(F.col("first") + 1, F.col("last") - 1), F.col("present"))
    return spans.select("fixture_id", F.explode(missing).alias("minute"))


def repoll_changes(polls: DataFrame) -> DataFrame:
    """Statistics whose value differs between a path's first and latest version."""
    rows = P.keyed(polls)
    versions = rows.groupBy("fixture_id", "minute", "path").agg(
        F.min_by("response", "modified").alias("first"),
        F.max_by("response", "modified").alias("last"),
        F.size(F.collect_set("modified")).alias("versions"),
    ).filter(F.col("versions") > 1)
    per_side = versions.select(
        "fixture_id",
        "minute",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(side).alias("side"),
                        S.stat_map(S.side_entries(F.col("first"), side)).alias("a"),
                        S.stat_map(S.side_entries(F.col("last"), side)).alias("b"),
                    )
                    for side in (0, 1)
                ]
            )
        ).alias("s"),
    )
    names = F.array_distinct(F.concat(F.map_keys("s.a"), F.map_keys("s.b")))
    changes = per_side.select(
        "fixture_id",
        "minute",
        F.col("s.side").alias("side"),
        F.explode(
            F.transform(
                names,
                lambda k: F.struct(
                    k.alias("stat"),
                    F.coalesce(F.element_at("s.a", k), F.lit(0).cast("bigint")).alias("first_value"),
                    F.coalesce(F.element_at("s.b", k), F.lit(0).cast("bigint")).alias("last_value"),
                ),
            )
        ).alias("c"),
    )
    return changes.select("fixture_id", "minute", "side", "c.*").filter(
        F.col("first_value") != F.col("last_value")
    )


def minute_records(polls: DataFrame) -> DataFrame:
    """Each kept poll as a minute record with filled values and changes.

    Columns: fixture_id, minute, status and ``sides``, in order, each with its
    ``side`` (0 home, 1 away), ``team`` and ``entries`` (pos, stat, raw_value,
    value, delta) in polled order. Every kept poll has a record: polls without
    sides have none here, and sides without statistics have no entries.
    """
    kept = P.latest(polls)
    in_order = Window.partitionBy("fixture_id").orderBy("minute")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A match's rows stay one per poll: each finds earlier values in the side's last list before it.
    kept = kept.withColumns({f"entries{side}": S.side_entries(F.col("response"), side) for side in (0, 1)})
    kept = kept.withColumns({f"listed{side}": _listed(F.col(f"entries{side}")) for side in (0, 1)})
    for side in (0, 1):
        listed = F.col(f"listed{side}")
        kept = kept.withColumn(f"now{side}", F.when(F.size(listed) > 0, F.map_from_arrays(listed["stat"], listed["value"])))
    kept = kept.withColumns({f"last{side}": F.last(f"now{side}", ignorenulls=True).over(before) for side in (0, 1)})
    # Statistics that a list leaves out are rare, and keep their last value here.
    kept = kept.withColumns({f"gone{side}": F.array_except(F.map_keys(f"last{side}"), F.map_keys(f"now{side}")) for side in (0, 1)})
    kept = kept.withColumns({f"left{side}": F.collect_list(_left_out(side)).over(so_far) for side in (0, 1)})
    sides = F.array(*[F.when(F.size("response") > side, _side_record(side)) for side in (0, 1)])
    return kept.select("fixture_id", "minute", "status", F.filter(sides, lambda s: s.isNotNull()).alias("sides"))


def _left_out(side: int) -> Column:
    """Name and value of what the side's last list had and this one lacks; null when nothing."""
    gone = F.col(f"gone{side}")
    values = F.transform(gone, lambda name: F.struct(name.alias("key"), F.element_at(f"last{side}", name).alias("value")))
    return F.when(F.size(gone) > 0, values)


def _listed(entries: Column) -> Column:
    """The last entry of each name, in polled order: pos, stat, raw_value and value."""

    def fields(e: Column, pos: Column) -> Column:
        return F.struct(pos.alias("pos"), e["type"].alias("stat"), e["value"].alias("raw_value"), S.stat_number(e["value"]).alias("value"))

    every = F.transform(entries, fields)
    named = F.filter(every, lambda e: e["stat"].isNotNull())
    last = F.filter(every, lambda e: S.is_last_of_type(entries, e["pos"], e["stat"]))
    # Few lists repeat a name, and only those need a search for the last entry of each.
    return F.when(F.size(F.array_distinct(entries["type"])) == F.size(entries), named).otherwise(last)


def _side_record(side: int) -> Column:
    """A side's number, team and listed statistics, each with its change since it was last listed."""

    def with_delta(e: Column) -> Column:
        left = F.filter(F.flatten(f"left{side}"), lambda gone: gone["key"] == e["stat"])
        previous = F.coalesce(F.element_at(f"last{side}", e["stat"]), F.try_element_at(left, F.lit(-1))["value"], F.lit(0))
        return F.struct(*[e[c].alias(c) for c in ("pos", "stat", "raw_value", "value")], (e["value"] - previous).cast("bigint").alias("delta"))

    entries = F.transform(f"listed{side}", with_delta)
    return F.struct(F.lit(side).alias("side"), F.get("response", F.lit(side))["team"].alias("team"), entries.alias("entries"))


def as_series(records: DataFrame, value: Callable[[Column], Column]) -> DataFrame:
    """Minute records nested as in the feed, ``value`` giving each entry's value."""
    statistics = F.transform(
        "sides",
        lambda s: F.struct(
            s["team"].alias("team"),
            F.transform(s["entries"], lambda e: F.struct(e["stat"].alias("type"), value(e).alias("value"))).alias("statistics"),
        ),
    )
    return records.select("fixture_id", "minute", statistics.alias("statistics"))


def filled_value(entry: Column) -> Column:
    """An entry's text as polled, null or empty text being ``0``, or ``0%`` for percentages."""
    zero = F.when(entry["stat"].isin(*schemas.PERCENT_STATS), F.lit("0%")).otherwise(F.lit("0"))
    return F.coalesce(F.nullif(entry["raw_value"], F.lit("")), zero)


def delta_records(polls: DataFrame) -> DataFrame:
    """Each kept poll as a minute record of deltas, nested as in the feed.

    Columns: fixture_id, minute and statistics (sides in order, each with its
    team and ``{type, value}`` entries in polled order, value the integer
    delta). Empty and failed polls give an empty array.
    """
    return as_series(minute_records(polls), lambda e: e["delta"])


def delta_messages(polls: DataFrame, timestamp: F.Column | None = None) -> DataFrame:
    """Delta records as stream messages, one topic per match, offsets by minute.

    Columns are those of a message-broker source: topic, partition, offset,
    key, value, timestamp, plus minute. ``timestamp`` defaults to now. A match's
    messages stand together in one partition, in minute order.
    """
    records = delta_records(polls).sortWithinPartitions("fixture_id", "minute")
    topic = keys.topic_for_fixture(F.col("fixture_id"))
    w = Window.partitionBy("fixture_id").orderBy("minute")
    return records.select(
        topic.alias("topic"),
        F.lit(0).alias("partition"),
        (F.row_number().over(w) - 1).cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct("minute", "statistics")).alias("value"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        "minute",
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write the messages of ``delta_messages``, in their order, as Parquet files with the stream's columns."""
    messages.select([f.name for f in schemas.MESSAGE.fields]).write.mode("errorifexists").parquet(path)


def send_messages(messages: DataFrame, servers: str) -> None:
    """Send messages to a Kafka cluster (needs the Kafka connector on the classpath)."""
    (
        messages.repartition("topic")
        .sortWithinPartitions("topic", "offset")
        .select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .save()
    )


# Jobs over the tables below ``root``.


def run_load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return load_snapshots(tables.polls(spark, root))


def run_snapshot_status(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_status(tables.polls(spark, root))


def run_match_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write one JSON series per match (records in minute order) and read it back."""
    out = out or run_dir(spark, "match_series")
    series = match_series(tables.polls(spark, root))
    ordered = series.sortWithinPartitions("fixture_id", "minute")
    files.write_json(ordered, out, partition_by="fixture_id")
    listing = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    usual = spark.conf.get(listing)
    # By default Spark starts a task for every match's folder to list its one file.
    spark.conf.set(listing, spark.sparkContext.defaultParallelism)
    try:
        return files.read_series(spark, out)
    finally:
        spark.conf.set(listing, usual)


def run_collect_series(spark: SparkSession, root: str) -> DataFrame:
    return collect_series(tables.polls(spark, root))


def run_prepare_deltas(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the delta table, and the filled and delta series as JSON records.

    The series hold one record per match and minute, empty records kept,
    each match's records together and in minute order. The polls are read and
    shuffled once, into ``out/records``; all three outputs come from there.
    """
    out = out or run_dir(spark, "prepare_deltas")
    records = minute_records(tables.polls(spark, root)).sortWithinPartitions("fixture_id", "minute")
    records.write.mode("errorifexists").parquet(f"{out}/records")
    records = spark.read.schema(records.schema).parquet(f"{out}/records")
    stats = records.select("fixture_id", "minute", F.inline("sides")).select("fixture_id", "minute", "side", F.inline("entries"))
    stats.select(*LONG_COLUMNS).write.mode("errorifexists").parquet(f"{out}/stats")
    for name, value in (("filled", filled_value), ("deltas", lambda e: e["delta"])):
        files.write_json(as_series(records, value), f"{out}/{name}")
    return spark.read.parquet(f"{out}/stats")


def import_polls(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Import the poll files below ``folder`` into the table ``out/stat_polls.parquet`` that the poll jobs read.

    Returns one row per document of a file: fixture_id, minute, document (its
    position in the file, from 1), status and response. No document is left
    out, and the jobs take each file's last one, its newest poll.
    """
    table = tables.table_path(out, "stat_polls")
    cost = "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(cost)
    # By default a file counts as 4 MB at least, which would start a task for every 32 polls.
    spark.conf.set(cost, POLL_FILE_COST)
    try:
        files.read_poll_files(spark, folder).write.mode("errorifexists").parquet(table)
    finally:
        spark.conf.set(cost, usual)
    polls = P.keyed(spark.read.parquet(table))
    return polls.select("fixture_id", "minute", "document", P.status(F.col("response"), F.col("errors")).alias("status"), "response")


def run_prepare_deltas_restart(spark: SparkSession, root: str) -> DataFrame:
    return prepare_deltas_restart(tables.polls(spark, root))


def run_wide_stats(spark: SparkSession, root: str) -> DataFrame:
    return wide_stats(tables.polls(spark, root))


def run_final_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return final_match_stats(tables.polls(spark, root))


def run_team_match_stats(spark: SparkSession, root: str) -> DataFrame:
    return team_match_stats(tables.polls(spark, root))


def run_approx_stat_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_stat_quantiles(tables.polls(spark, root))


def run_counter_corrections(spark: SparkSession, root: str) -> DataFrame:
    return counter_corrections(tables.polls(spark, root))


def run_possession_check(spark: SparkSession, root: str) -> DataFrame:
    return possession_check(tables.polls(spark, root))


def run_possession_swings(spark: SparkSession, root: str) -> DataFrame:
    return possession_swings(tables.polls(spark, root))


def run_rolling_shots(spark: SparkSession, root: str) -> DataFrame:
    return rolling_shots(tables.polls(spark, root))


def run_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_gaps(tables.polls(spark, root))


def run_repoll_changes(spark: SparkSession, root: str) -> DataFrame:
    return repoll_changes(tables.polls(spark, root))


def run_publish_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each match's delta records as messages on its own topic, minute order."""
    out = out or run_dir(spark, "publish_stats")
    messages = delta_messages(tables.polls(spark, root))
    write_messages(messages, out)
    written = spark.read.schema(schemas.MESSAGE).parquet(out)
    minute = F.get_json_object("value", "$.minute").cast("int")
    return written.select("topic", minute.alias("minute"), "value")

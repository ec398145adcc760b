"""Operators over message-broker rows: the results and the statistics streams.

Everything here is stateless and row-local, so it applies unchanged to a
batch table of messages and to a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions import codec, keys
from touchline.functions import stats as S

# Reasons a result message is set aside, in the order they are checked.
NOT_JSON = "not_json"
HEADER = "header"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

# Reasons a statistics message is unusable, in the order they are checked.
NO_MINUTE = "no_minute"
NO_STATISTICS = "no_statistics"

_STATS_TYPE = (
    "array<struct<team:struct<id:bigint,name:string,logo:string>,"
    "statistics:array<struct<type:string,value:string>>>>"
)
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_results(messages: DataFrame) -> DataFrame:
    """Decode result messages; adds ``line``, ``raw`` fields and a ``reason``.

    ``reason`` is null for a data line, else the first that applies of
    not_json, header, field_count and bad_value.
    """
    line = codec.decode_json_string(F.col("value"))
    parsed = messages.withColumn("line", line).withColumn("raw", codec.split_line(F.col("line")))
    reason = (
        F.when(F.col("line").isNull(), F.lit(NOT_JSON))
        .when(F.col("line") == F.lit(codec.RESULTS_HEADER), F.lit(HEADER))
        .when((F.col("line") == "") | F.col("raw._bad_line").isNotNull(), F.lit(FIELD_COUNT))
        .when(codec.field_problem(F.col("raw")), F.lit(BAD_VALUE))
    )
    return parsed.withColumn("reason", reason)


def result_rows(parsed: DataFrame, *carry: str) -> DataFrame:
    """Typed results rows of the data lines of parsed result messages."""
    return parsed.filter(F.col("reason").isNull()).select(*carry, *codec.typed_fields(F.col("raw")))


def encode_results(results: DataFrame, topic: str) -> DataFrame:
    """Results rows as messages: a JSON string holding one CSV line each."""
    line = codec.encode_line(*[F.col(c) for c in schemas.RESULT_COLUMNS])
    return results.select(F.lit(topic).alias("topic"), codec.json_string(line).alias("value"))


def parse_stat_messages(messages: DataFrame) -> DataFrame:
    """Parse statistics messages once into typed columns.

    Adds fixture_id (from the topic), ``second`` (whole epoch seconds of the
    timestamp), ``minute``, ``statistics`` (typed) and ``problem``: null for a
    usable message, else not_json, no_minute or no_statistics.
    """
    v = F.col("_v")
    minute_type = F.schema_of_variant(F.variant_get(v, "$.minute", "variant"))
    stats_type = F.schema_of_variant(F.variant_get(v, "$.statistics", "variant"))
    problem = (
        F.when(v.isNull(), F.lit(NOT_JSON))
        .when(~F.coalesce(minute_type.isin(*_INTEGER_TYPES), F.lit(False)), F.lit(NO_MINUTE))
        .when(~F.coalesce(stats_type.startswith("ARRAY"), F.lit(False)), F.lit(NO_STATISTICS))
    )
    # The parse results come out of a one-row generator: filters on them
    # (such as the kept-message filter) cannot be pushed below it, so each
    # value is parsed once instead of once per filter and projection.
    parsed = F.struct(
        F.try_variant_get(v, "$.minute", "int").alias("minute"),
        F.try_variant_get(v, "$.statistics", _STATS_TYPE).alias("statistics"),
        problem.alias("problem"),
        v.isNotNull().alias("valid_json"),
    )
    with_variant = messages.withColumn("_v", F.try_parse_json(F.col("value")))
    return with_variant.select(
        *messages.columns,
        keys.fixture_from_topic(F.col("topic")).alias("fixture_id"),
        F.unix_seconds(F.col("timestamp")).alias("second"),
        F.inline(F.array(parsed)),
    )


def kept(parsed: DataFrame) -> DataFrame:
    """Messages with valid JSON and a non-empty statistics array."""
    return parsed.filter(F.col("valid_json") & (F.coalesce(F.size("statistics"), F.lit(0)) > 0))


def kept_wide(parsed: DataFrame, *keep: str) -> DataFrame:
    """Kept messages with ``keep`` columns and the 32 home/away deltas."""
    return S.with_wide_columns(kept(parsed), "statistics", list(keep))

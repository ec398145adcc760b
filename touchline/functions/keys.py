"""Keys carried in file paths and topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOPIC_PREFIX = "fixture_"


def fixture_from_path(path: Column) -> Column:
    """Match id in a poll path ``.../fixture_<id>/match_minute_<n>.json``."""
    return F.regexp_extract(path, r"fixture_(\d+)/", 1).try_cast("bigint")


def minute_from_path(path: Column) -> Column:
    """Poll number in a poll path ``.../match_minute_<n>.json``."""
    return F.regexp_extract(path, r"match_minute_(\d+)\.json", 1).try_cast("int")


def topic_for_fixture(fixture_id: Column) -> Column:
    """Topic of a match's statistics stream: ``fixture_<id>``."""
    return F.concat(F.lit(TOPIC_PREFIX), fixture_id.cast("string"))


def fixture_from_topic(topic: Column) -> Column:
    """Match id after ``fixture_`` in a topic name."""
    return F.regexp_extract(topic, r"^fixture_(\d+)$", 1).try_cast("bigint")

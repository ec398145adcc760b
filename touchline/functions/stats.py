"""Expressions over statistic entries ``{type, value}`` of a match feed.

All of these are built-in Spark expressions (higher-order functions over the
nested arrays), so they run inside whole-stage code generation and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas


def stat_number(value: Column) -> Column:
    """Integer before any ``%`` of a statistic's text; null or junk gives 0.

    ``"45%"`` gives 45, ``"7"`` gives 7 and ``"-3"`` (a delta) gives -3.
    """
    return F.coalesce(
        F.substring_index(value, "%", 1).try_cast("bigint"), F.lit(0).cast("bigint")
    )


def last_value(entries: Column, name: str) -> Column:
    """Integer value of the last entry called ``name``; 0 when there is none.

    Native array expressions only: the names and values are reversed and the
    first position of ``name`` in the reversed names is its last entry.
    """
    position = F.array_position(F.reverse(entries["type"]), F.lit(name)).cast("int")
    value = F.element_at(F.reverse(entries["value"]), F.greatest(position, F.lit(1)))
    return F.when(position > 0, stat_number(value)).otherwise(F.lit(0).cast("bigint"))


def is_last_of_type(entries: Column, pos: Column, name: Column) -> Column:
    """True when entry ``pos`` (0-based) is the last entry called ``name``."""
    last = F.size(entries) - F.array_position(F.reverse(entries["type"]), name)
    return name.isNotNull() & (pos == last)


def stat_map(entries: Column) -> Column:
    """Map of statistic name to integer value for one side (last entry wins)."""
    names = F.array_distinct(F.array_compact(entries["type"]))
    last = F.transform(
        names,
        lambda n: stat_number(
            F.element_at(F.reverse(entries["value"]), F.array_position(F.reverse(entries["type"]), n).cast("int"))
        ),
    )
    # Few lists repeat a name or lack one, and only those need a search for the last entry of each.
    values = F.when(F.size(names) == F.size(entries), F.transform(entries["value"], stat_number)).otherwise(last)
    return F.map_from_arrays(names, values)


def side_entries(response: Column, side: int) -> Column:
    """Statistic entries of side ``side`` (0 home, 1 away); empty when absent."""
    return F.coalesce(
        F.get(response, side)["statistics"],
        F.array().cast("array<struct<type:string,value:string>>"),
    )


def with_wide_columns(df: DataFrame, response: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the 32 ``home_<stat>``/``away_<stat>`` columns.

    Each side's statistics become a map once, and every column is a lookup in
    it: a search of the lists for each column would make the code generated for
    a row too long for the JVM to compile. A statistic a side does not list counts as 0.
    """
    sides = [stat_map(side_entries(F.col(response), side)).alias(f"_s{side}") for side in (0, 1)]
    cols = [
        F.coalesce(F.element_at(f"_s{side}", F.lit(name)), F.lit(0).cast("bigint")).alias(f"{prefix}_{schemas.stat_slug(name)}")
        for side, prefix in enumerate(schemas.SIDE_PREFIXES)
        for name in schemas.STAT_NAMES
    ]
    return df.select(*keep, *sides).select(*keep, *cols)

"""Operators over fetched fixture-list responses.

A league season may be fetched several times; each fixture id then takes its
entry from the newest file that lists it (latest ``modified``, ties broken by
the larger path). Choosing it is one aggregation by fixture id that is partial
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns of the merged catalog table; ``source`` is the file a row came from.
TABLE_COLUMNS = [
    "id",
    "date",
    "round",
    "league_id",
    "season",
    "home_team_id",
    "home_team",
    "away_team_id",
    "away_team",
    "home_goals",
    "away_goals",
    "status",
    "fetched",
    "source",
]


def elements(pages: DataFrame) -> DataFrame:
    """One row per listed fixture: path, modified and the response element ``f``."""
    return pages.select("path", "modified", F.explode("response").alias("f"))


def flatten(pages: DataFrame) -> DataFrame:
    """One record per listed fixture and file: id, kick-off, round, teams, score."""
    return elements(pages).select(
        "path",
        F.col("f.fixture.id").alias("id"),
        F.col("f.fixture.date").alias("date"),
        F.col("f.league.round").alias("round"),
        F.col("f.teams.home.name").alias("home_team"),
        F.col("f.teams.away.name").alias("away_team"),
        F.col("f.goals").alias("score"),
    )


def table_rows(pages: DataFrame) -> DataFrame:
    """Every listed fixture as a row of the catalog table, before choosing."""
    return elements(pages).select(
        F.col("f.fixture.id").alias("id"),
        F.col("f.fixture.date").alias("date"),
        F.col("f.league.round").alias("round"),
        F.col("f.league.id").alias("league_id"),
        F.col("f.league.season").alias("season"),
        F.col("f.teams.home.id").alias("home_team_id"),
        F.col("f.teams.home.name").alias("home_team"),
        F.col("f.teams.away.id").alias("away_team_id"),
        F.col("f.teams.away.name").alias("away_team"),
        F.col("f.goals.home").alias("home_goals"),
        F.col("f.goals.away").alias("away_goals"),
        F.col("f.fixture.status.short").alias("status"),
        F.col("modified").alias("fetched"),
        F.col("path").alias("source"),
    )


def newest(rows: DataFrame) -> DataFrame:
    """Per id, the row from the newest fetch (latest ``fetched``, then larger ``source``)."""
    others = [c for c in rows.columns if c != "id"]
    chosen = rows.groupBy("id").agg(
        F.max_by(F.struct(*others), F.struct("fetched", "source")).alias("r")
    )
    return chosen.select("id", *[F.col(f"r.{c}").alias(c) for c in others])


def current(pages: DataFrame) -> DataFrame:
    """The catalog as of all fetched pages: one row per fixture id."""
    return newest(table_rows(pages))


def upsert(table: DataFrame | None, pages: DataFrame) -> DataFrame:
    """Merge newly fetched pages into a catalog table keyed by id.

    Newer fetches replace a fixture's row, new ids are added, and ids absent
    from the new pages keep their row.
    """
    rows = table_rows(pages)
    if table is not None:
        rows = table.select(*TABLE_COLUMNS).unionByName(rows)
    return newest(rows)


def played(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())

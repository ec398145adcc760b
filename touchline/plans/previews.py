"""What is known before a match: form, earlier meetings and title chances.

Form and meetings are window sums over matches with an earlier kick-off, so a later
result never changes a preview. A window holds one club's matches in a league, or
those between two clubs, which the calendar bounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import catalog as C
from touchline.operators import results as R
from touchline.sources import tables

FORM_MATCHES = 5
# Seasons are played out this often, in blocks that run apart. The standard error of a
# chance is at most 0.5 / sqrt(TRIALS), or 0.0028.
TRIALS = 32_000
TRIALS_PER_BLOCK = 4_000


def _played() -> Column:
    return F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()


def _points(own: str, other: str) -> Column:
    return F.when(F.col(own) > F.col(other), 3).when(F.col(own) == F.col(other), 1).when(F.col(own) < F.col(other), 0)


def team_form_by_tournament(results: DataFrame, matches: int = FORM_MATCHES) -> DataFrame:
    """Points per match of each team over its latest matches in each tournament.

    Match days are taken whole from the latest backwards until they hold ``matches``
    matches. Rows that are equal in all columns are one match.
    """
    rows = R.played(results).filter(F.col("tournament").isNotNull() & (F.col("home_team") != F.col("away_team")))
    sides = R.team_sides(rows.distinct(), "tournament", "date")
    days = sides.groupBy("team", "tournament", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_points("goals_for", "goals_against")).alias("p")
    )
    later = Window.partitionBy("team", "tournament").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    taken = days.withColumn("later", F.coalesce(F.sum("n").over(later), F.lit(0)))
    form = taken.filter(F.col("later") < matches).groupBy("team", "tournament").agg(F.sum("n").alias("matches"), F.sum("p").alias("points"))
    return form.withColumn("points_per_game", F.col("points") / F.col("matches"))


def fixture_previews(pages: DataFrame, last: int = FORM_MATCHES) -> DataFrame:
    """Each catalogued match with both clubs' league form and their earlier meetings.

    Form covers a club's ``last`` latest earlier matches in the same league, any season.
    Without a kick-off time, league or club there is nothing earlier to count.
    """
    listed = C.elements(pages).select(
        F.col("f.fixture.id").alias("id"),
        F.col("f.fixture.timestamp").alias("kick_off"),
        F.col("f.fixture.date").alias("date"),
        F.col("f.league.id").alias("league_id"),
        *[F.col(f"f.teams.{s}.{c}").alias(f"{s}_{n}") for s in ("home", "away") for c, n in (("id", "id"), ("name", "team"))],
        *[F.col(f"f.goals.{s}").alias(f"{s}_goals") for s in ("home", "away")],
        F.col("modified").alias("fetched"),
        F.col("path").alias("source"),
    )
    fixtures = C.newest(listed).drop("fetched", "source")

    # Form: number a club's played matches, sum the points of the last few at each of
    # them, and take the sum at the latest one with an earlier kick-off.
    whole = F.struct(*fixtures.columns)
    sides = fixtures.select(
        "kick_off",
        "league_id",
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("home"), F.col("home_id").alias("club"), _points("home_goals", "away_goals").alias("points"), "id", whole.alias("fixture")),
                F.struct(F.lit(False).alias("home"), F.col("away_id").alias("club"), _points("away_goals", "home_goals").alias("points"), "id", F.lit(None).alias("fixture")),
            )
        ),
    )
    countable = F.col("kick_off").isNotNull() & F.col("league_id").isNotNull() & F.col("club").isNotNull()
    club = Window.partitionBy("league_id", "club")
    before = (Window.unboundedPreceding, -1)
    form = (
        sides.withColumn("points", F.when(countable, F.col("points")))
        .withColumn("number", F.count("points").over(club.orderBy("kick_off", "id").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("recent", F.sum("points").over(club.orderBy("number").rangeBetween(1 - last, 0)))
        .withColumn("form", F.max(F.struct("number", "recent")).over(club.orderBy("kick_off").rangeBetween(*before)))
    )
    columns = []
    for side, here in (("home", F.col("home")), ("away", ~F.col("home"))):
        columns.append(F.max(F.when(here, F.least(F.coalesce("form.number", F.lit(0)), F.lit(last)))).alias(f"{side}_matches"))
        columns.append(F.max(F.when(here, F.col("form.recent"))).alias(f"{side}_points"))
    joined = form.groupBy("id").agg(F.max("fixture").alias("fixture"), *columns).select("fixture.*", *[f"{s}_{c}" for s in ("home", "away") for c in ("matches", "points")])

    # Meetings: both clubs' matches against each other, whoever was at home.
    known = _played() & F.col("kick_off").isNotNull() & F.col("home_id").isNotNull() & F.col("away_id").isNotNull()
    winner = F.when(F.col("home_goals") > F.col("away_goals"), F.col("home_id")).when(F.col("home_goals") < F.col("away_goals"), F.col("away_id"))
    low, high = F.least("home_id", "away_id"), F.greatest("home_id", "away_id")
    earlier = Window.partitionBy("low", "high").orderBy("kick_off").rangeBetween(*before)
    met = joined.withColumns({"low": low, "high": high}).withColumns(
        {
            "meetings": F.count(F.when(known, 1)).over(earlier),
            "low_wins": F.count(F.when(known & (winner == low), 1)).over(earlier),
            "high_wins": F.count(F.when(known & (winner == high), 1)).over(earlier),
        }
    )
    both = F.col("home_id").isNotNull() & F.col("away_id").isNotNull()
    at_low = F.col("home_id") == F.col("low")
    counts = {
        **{c: F.col(c) for c in ("home_matches", "home_points", "away_matches", "away_points")},
        "meetings": F.when(both, F.col("meetings")),
        "home_wins": F.when(both, F.when(at_low, F.col("low_wins")).otherwise(F.col("high_wins"))),
        "away_wins": F.when(both, F.when(at_low, F.col("high_wins")).otherwise(F.col("low_wins"))),
    }
    return met.select(
        "id", "date", "league_id", "home_team", "away_team", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in counts.items()]
    )


def _play_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Play each season's matches to come many times; count a club's titles, shared ones in part."""
    for batch in batches:
        found = []
        for season in batch.to_pylist():
            clubs = season["clubs"]
            row = {c["team_id"]: i for i, c in enumerate(clubs)}
            table = np.repeat(np.array([[c["points"]] for c in clubs], np.int32), TRIALS_PER_BLOCK, axis=1)
            rng = np.random.default_rng(season["seed"])
            for match in season["coming"]:
                draw = rng.random(TRIALS_PER_BLOCK)
                home_win, away_win = draw < season["home_share"], draw >= 1 - season["away_share"]
                for club, won, lost in ((match["home_id"], home_win, away_win), (match["away_id"], away_win, home_win)):
                    if club in row:
                        table[row[club]] += np.where(won, 3, np.where(lost, 0, 1)).astype(np.int32)
            first = table == table.max(axis=0)
            titles = (first / first.sum(axis=0)).sum(axis=1).tolist()
            found += [{"league_id": season["league_id"], "season": season["season"], **c, "titles": t} for c, t in zip(clubs, titles)]
        yield pa.RecordBatch.from_pylist(
            found,
            pa.schema([("league_id", pa.int64()), ("season", pa.int32()), ("team_id", pa.int64()), ("points", pa.int64()), ("remaining", pa.int64()), ("titles", pa.float64())]),
        )


def title_chances(pages: DataFrame) -> DataFrame:
    """Points, matches to come and the chance to finish first of every club in each season.

    Each match to come ends as a home win, draw or away win as often as the league's
    played matches of all seasons did, or a third each without any. Clubs level at the
    top share the title. Blocks of trials run as tasks of their own, and a fixed seed for each
    makes reruns agree. Clubs without an id have no row.
    """
    matches = C.current(pages).withColumn("played", _played())
    season = ["league_id", "season"]
    sides = matches.select(
        *season,
        "played",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), _points("home_goals", "away_goals").alias("p")),
                F.struct(F.col("away_team_id").alias("team_id"), _points("away_goals", "home_goals").alias("p")),
            )
        ),
    ).filter(F.col("team_id").isNotNull())
    clubs = sides.groupBy(*season, "team_id").agg(R.sum_or_zero(F.col("p")).alias("points"), R.count_if(~F.col("played")).alias("remaining"))
    tables_now = clubs.groupBy(*season).agg(F.sort_array(F.collect_list(F.struct("team_id", "points", "remaining"))).alias("clubs"))

    coming = F.when(~F.col("played"), F.struct(F.col("home_team_id").alias("home_id"), F.col("away_team_id").alias("away_id")))
    ends = matches.groupBy(*season).agg(
        F.sort_array(F.collect_list(coming)).alias("coming"),
        R.count_if(F.col("played")).alias("n"),
        R.count_if(F.col("home_goals") > F.col("away_goals")).alias("home_wins"),
        R.count_if(F.col("home_goals") < F.col("away_goals")).alias("away_wins"),
    )
    league = Window.partitionBy("league_id")

    def share(c: str) -> Column:
        return F.coalesce(F.sum(c).over(league) / F.nullif(F.sum("n").over(league), F.lit(0)), F.lit(1 / 3))

    ends = ends.select(F.col("league_id").alias("_league"), F.col("season").alias("_season"), "coming", share("home_wins").alias("home_share"), share("away_wins").alias("away_share"))
    same = F.col("league_id").eqNullSafe(F.col("_league")) & F.col("season").eqNullSafe(F.col("_season"))
    blocks = TRIALS // TRIALS_PER_BLOCK
    trials = tables_now.join(ends, same).select(
        *season, "clubs", "coming", "home_share", "away_share", F.explode(F.sequence(F.lit(1), F.lit(blocks))).alias("block")
    )
    trials = trials.withColumn("seed", F.abs(F.xxhash64(*season, "block") % (1 << 62))).repartition(*season, "block")
    titles = trials.mapInArrow(_play_out, "league_id bigint, season int, team_id bigint, points bigint, remaining bigint, titles double")
    return titles.groupBy(*season, "team_id", "points", "remaining").agg((F.sum("titles") / TRIALS).alias("title_chance"))


def run_team_form_by_tournament(spark: SparkSession, root: str) -> DataFrame:
    return team_form_by_tournament(tables.results(spark, root))


def run_fixture_previews(spark: SparkSession, root: str) -> DataFrame:
    return fixture_previews(tables.catalog_pages(spark, root))


def run_title_chances(spark: SparkSession, root: str) -> DataFrame:
    return title_chances(tables.catalog_pages(spark, root))

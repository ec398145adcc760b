"""Reports over all historical results: tables, records, form and rankings.

All reports start from a single scan of the results table. Per-team reports
unpivot the two sides with a narrow ``inline`` and aggregate once, partially
before the shuffle, so the team found on a tenth of all rows is combined on
every mapper. Windows are partitioned by team over one row per team and day;
the table grows by adding rows over the same span of dates, so such a
partition is bounded by the calendar, not by the data.

Top-k and ranking reports never sort the whole table on one task: the k-th
value is found with a distributed ``orderBy().limit()`` (partial top-k per
partition) and fed back as a scalar subquery, and dense ranks are numbered
over the distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators import results as R
from touchline.sources import tables

TOP_K = 10


def _played_sides(results: DataFrame, *carry: str) -> DataFrame:
    return R.team_sides(R.played(results), *carry)


def standings(results: DataFrame) -> DataFrame:
    """Points table per tournament, calendar year and team."""
    rows = R.played(results).filter(F.col("tournament").isNotNull())
    sides = R.team_sides(rows, "tournament", "date")
    table = sides.groupBy("tournament", F.year("date").alias("season"), "team").agg(*R.outcome_counts())
    return table.withColumn("points", R.points(F.col("won"), F.col("drawn")))


def head_to_head(results: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams that met, team_a < team_b."""
    rows = R.played(results).filter(F.col("home_team") != F.col("away_team"))
    team_a = F.least("home_team", "away_team")
    a_home = F.col("home_team") == team_a
    pairs = rows.select(
        team_a.alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        F.when(a_home, F.col("home_score")).otherwise(F.col("away_score")).alias("a_goals"),
        F.when(a_home, F.col("away_score")).otherwise(F.col("home_score")).alias("b_goals"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        R.count_if(F.col("a_goals") > F.col("b_goals")).alias("a_wins"),
        R.count_if(F.col("a_goals") < F.col("b_goals")).alias("b_wins"),
        R.count_if(F.col("a_goals") == F.col("b_goals")).alias("draws"),
        R.sum_or_zero(F.col("a_goals")).alias("a_goals"),
        R.sum_or_zero(F.col("b_goals")).alias("b_goals"),
    )


def team_records(results: DataFrame) -> DataFrame:
    """All-time results, goals and first and last match per team."""
    return _played_sides(results, "date").groupBy("team").agg(
        *R.outcome_counts(), F.min("date").alias("first_match"), F.max("date").alias("last_match")
    )


def rolling_points(results: DataFrame, days: int = 365) -> DataFrame:
    """Matches and points per team over the ``days`` days up to each match day."""
    sides = _played_sides(results, "date")
    pts = F.when(F.col("goals_for") > F.col("goals_against"), 3).when(
        F.col("goals_for") == F.col("goals_against"), 1
    ).otherwise(0)
    daily = sides.groupBy("team", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(pts).cast("bigint").alias("p")
    )
    w = Window.partitionBy("team").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "team",
        "date",
        F.sum("n").over(w).cast("bigint").alias("matches"),
        F.sum("p").over(w).cast("bigint").alias("points"),
    )


def host_advantage(results: DataFrame) -> DataFrame:
    """Home-side outcomes per tournament and neutral flag."""
    rows = R.played(results).filter(F.col("tournament").isNotNull() & F.col("neutral").isNotNull())
    table = rows.groupBy("tournament", "neutral").agg(
        F.count(F.lit(1)).alias("played"),
        R.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
        R.count_if(F.col("home_score") == F.col("away_score")).alias("draws"),
        R.count_if(F.col("home_score") < F.col("away_score")).alias("away_wins"),
    )
    return table.withColumn("home_win_rate", F.col("home_wins") / F.col("played"))


def goals_by_year(results: DataFrame) -> DataFrame:
    """Matches, goals and goals per match per calendar year."""
    table = R.played(results).groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("matches"),
        R.sum_or_zero(F.col("home_score") + F.col("away_score")).alias("goals"),
    )
    return table.withColumn("goals_per_match", F.col("goals") / F.col("matches"))


def _scored(results: DataFrame) -> DataFrame:
    return results.filter(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def scoreline_distribution(results: DataFrame) -> DataFrame:
    """How often each final score occurs, and its share of all scored rows."""
    scored = _scored(results)
    total = scored.select(F.count(F.lit(1))).scalar()
    counts = scored.groupBy("home_score", "away_score").agg(F.count(F.lit(1)).alias("matches"))
    return counts.withColumn("share", F.col("matches") / total)


def frequent_scorelines(results: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Scores making up at least ``min_share`` of all scored rows.

    Scorelines form a small key domain, so an exact aggregate with map-side
    combining is as cheap as a sketch and has no error.
    """
    scored = _scored(results)
    total = scored.select(F.count(F.lit(1))).scalar()
    counts = scored.groupBy("home_score", "away_score").agg(F.count(F.lit(1)).alias("matches"))
    return counts.filter(F.col("matches") >= total * F.lit(min_share))


def _top_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` ranks in the top ``k`` (rank = 1 + strictly larger)."""
    kth = df.select(value).orderBy(F.col(value).desc()).limit(k).select(F.min(value)).scalar()
    top = df.filter(F.col(value) >= kth)
    # Ranks come from the distinct values, at most k of them, not from the tied rows.
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = top.groupBy(value).agg(F.count("*").alias("ties"))
    rank = (F.coalesce(F.sum("ties").over(larger), F.lit(0)) + 1).cast("int")
    return top.join(ranks.select(F.col(value).alias("_value"), rank.alias("rank")), F.col(value) == F.col("_value")).drop("_value")


def biggest_wins(results: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rows with the ``k`` largest winning margins, ties included."""
    scored = _scored(results).select(
        "date", "home_team", "away_team", "home_score", "away_score", "tournament",
        F.abs(F.col("home_score") - F.col("away_score")).alias("margin"),
    )
    return _top_with_ties(scored, "margin", k)


def team_goals(results: DataFrame) -> DataFrame:
    """Goals per team over all rows; null scores add 0, null names are ignored."""
    sides = R.team_sides(results).filter(F.col("team").isNotNull())
    return sides.groupBy("team").agg(R.sum_or_zero(F.col("goals_for")).alias("goals"))


def top_scoring_teams(results: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` teams with most goals, ties included."""
    return _top_with_ties(team_goals(results), "goals", k)


def clean_sheets(results: DataFrame) -> DataFrame:
    """Played rows per team and those in which it conceded nothing."""
    return _played_sides(results).groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        R.count_if(F.col("goals_against") == 0).alias("clean_sheets"),
    )


def goal_difference_ranking(results: DataFrame) -> DataFrame:
    """Teams by goal difference with dense ranks (equal differences share one)."""
    diffs = _played_sides(results).groupBy("team").agg(
        R.sum_or_zero(F.col("goals_for") - F.col("goals_against")).alias("goal_difference")
    )
    # The distinct differences form a bounded integer domain; only they are ordered.
    ranks = diffs.select("goal_difference").distinct().withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("goal_difference").desc()))
    )
    return diffs.join(ranks, "goal_difference").select("team", "goal_difference", "rank")


def goals_rollup(results: DataFrame) -> DataFrame:
    """Matches and goals per tournament and year, with subtotals and a total."""
    rows = R.played(results).filter(F.col("tournament").isNotNull())
    table = rows.rollup("tournament", F.year("date").alias("year")).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("matches"),
        R.sum_or_zero(F.col("home_score") + F.col("away_score")).alias("goals"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return table.select(level.alias("level"), "tournament", "year", "matches", "goals")


def first_meetings(results: DataFrame) -> DataFrame:
    """First and last meeting and number of meetings of every pair of teams."""
    rows = results.filter(
        F.col("date").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    )
    return rows.groupBy(
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
    ).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("meetings"),
    )


def unbeaten_runs(results: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive match days without a defeat.

    Match days are numbered by a running count of lost days (gaps and
    islands); one run is the unbeaten days between two lost days.
    """
    sides = _played_sides(results, "date")
    days = sides.groupBy("team", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        (R.count_if(F.col("goals_for") < F.col("goals_against")) > 0).alias("lost"),
    )
    w = Window.partitionBy("team").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("run_id", F.sum(F.col("lost").cast("int")).over(w))
    unbeaten = ~F.col("lost")
    runs = days.groupBy("team", "run_id").agg(
        R.sum_or_zero(F.when(unbeaten, F.col("rows"))).alias("longest"),
        F.min(F.when(unbeaten, F.col("date"))).alias("run_start"),
        F.max(F.when(unbeaten, F.col("date"))).alias("run_end"),
    )
    best = runs.groupBy("team").agg(
        F.max_by(
            F.struct("longest", "run_start", "run_end"),
            F.struct(F.col("longest"), -F.coalesce(F.unix_date("run_start"), F.lit(0))),
        ).alias("best")
    )
    return best.select("team", "best.longest", "best.run_start", "best.run_end")


def name_variants(results: DataFrame) -> DataFrame:
    """Team names written in several ways that differ only in case or outer spaces."""
    names = results.select(F.explode(F.array("home_team", "away_team")).alias("name")).filter(
        F.col("name").isNotNull()
    )
    spellings = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normal = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    grouped = spellings.groupBy(normal.alias("normal")).agg(
        F.sort_array(F.collect_list("name")).alias("variants"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.filter(F.size("variants") >= 2)


def approx_distinct_opponents(results: DataFrame) -> DataFrame:
    """Distinct opponents per team, for quick exploration.

    Counted exactly in two stages: distinct (team, opponent) pairs first,
    combined map-side, then one count per team. The pair domain is small
    (teams squared at most), so this costs about what a sketch would, and
    unlike a HyperLogLog it has no error at the small counts teams have.
    """
    rows = results.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
    pairs = R.team_sides(rows).select("team", "opponent").distinct()
    return pairs.groupBy("team").agg(F.count(F.lit(1)).alias("opponents"))


def approx_distinct_teams_per_year(results: DataFrame) -> DataFrame:
    """Distinct teams that played in each calendar year, counted in two stages."""
    rows = results.filter(F.col("date").isNotNull())
    names = rows.select(
        F.year("date").alias("year"), F.explode(F.array("home_team", "away_team")).alias("team")
    ).filter(F.col("team").isNotNull())
    return names.distinct().groupBy("year").agg(F.count(F.lit(1)).alias("teams"))


def run_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings(tables.results(spark, root))


def run_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(tables.results(spark, root))


def run_team_records(spark: SparkSession, root: str) -> DataFrame:
    return team_records(tables.results(spark, root))


def run_rolling_points(spark: SparkSession, root: str) -> DataFrame:
    return rolling_points(tables.results(spark, root))


def run_host_advantage(spark: SparkSession, root: str) -> DataFrame:
    return host_advantage(tables.results(spark, root))


def run_goals_by_year(spark: SparkSession, root: str) -> DataFrame:
    return goals_by_year(tables.results(spark, root))


def run_scoreline_distribution(spark: SparkSession, root: str) -> DataFrame:
    return scoreline_distribution(tables.results(spark, root))


def run_approx_frequent_scorelines(spark: SparkSession, root: str) -> DataFrame:
    return frequent_scorelines(tables.results(spark, root))


def run_biggest_wins(spark: SparkSession, root: str) -> DataFrame:
    return biggest_wins(tables.results(spark, root))


def run_top_scoring_teams(spark: SparkSession, root: str) -> DataFrame:
    return top_scoring_teams(tables.results(spark, root))


def run_clean_sheets(spark: SparkSession, root: str) -> DataFrame:
    return clean_sheets(tables.results(spark, root))


def run_goal_difference_ranking(spark: SparkSession, root: str) -> DataFrame:
    return goal_difference_ranking(tables.results(spark, root))


def run_goals_rollup(spark: SparkSession, root: str) -> DataFrame:
    return goals_rollup(tables.results(spark, root))


def run_first_meetings(spark: SparkSession, root: str) -> DataFrame:
    return first_meetings(tables.results(spark, root))


def run_unbeaten_runs(spark: SparkSession, root: str) -> DataFrame:
    return unbeaten_runs(tables.results(spark, root))


def run_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return name_variants(tables.results(spark, root))


def run_approx_distinct_opponents(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_opponents(tables.results(spark, root))


def run_approx_distinct_teams_per_year(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_teams_per_year(tables.results(spark, root))

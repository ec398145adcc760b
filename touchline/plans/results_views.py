"""Views over the results master: goals, games and hosts per team or country.

The master dataset is one tournament's rows of the results table. Each view
is one scan, a narrow unpivot of the two sides and one aggregation that is
partial before its shuffle, so a team on a tenth of all rows is combined
map-side and never lands whole on one task. A team must appear on both sides
for the default views; ``how="full"`` keeps teams seen on one side only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import results as R
from touchline.session import run_dir, view_dir
from touchline.sources import files, tables


def _side_totals(master: DataFrame) -> DataFrame:
    sides = R.team_sides(master).filter(F.col("team").isNotNull())
    return sides.groupBy("team").agg(
        R.count_if(F.col("is_home")).alias("home_games"),
        R.count_if(~F.col("is_home")).alias("away_games"),
        R.sum_or_zero(F.col("goals_for")).alias("score"),
    )


def _keep_sides(totals: DataFrame, how: str) -> DataFrame:
    if how == "inner":
        return totals.filter((F.col("home_games") > 0) & (F.col("away_games") > 0))
    if how == "full":
        return totals
    raise ValueError(f"how must be 'inner' or 'full', not {how!r}")


def total_goals(results: DataFrame, how: str = "inner", tournament: str = R.MASTER_TOURNAMENT) -> DataFrame:
    """Goals per team: home_score summed as home team plus away_score as away team.

    Null scores add 0. ``how="inner"`` keeps teams seen on both sides.
    """
    totals = _side_totals(R.master(results, tournament))
    return _keep_sides(totals, how).select("team", "score")


def home_away_games(results: DataFrame, how: str = "inner", tournament: str = R.MASTER_TOURNAMENT) -> DataFrame:
    """Rows per team as home side and as away side, whatever the scores."""
    totals = _side_totals(R.master(results, tournament))
    return _keep_sides(totals, how).select(F.col("team").alias("nation"), "home_games", "away_games")


def total_hosts(results: DataFrame, tournament: str = R.MASTER_TOURNAMENT) -> DataFrame:
    """Matches per host country; rows without a country are dropped."""
    return (
        R.master(results, tournament)
        .filter(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("nation"))
        .agg(F.count(F.lit(1)).alias("n_hosted"))
    )


def split_historical(
    results: DataFrame, tournament: str = R.MASTER_TOURNAMENT, cutoff: str = R.CUTOFF
) -> DataFrame:
    """One tournament's dated rows labelled ``old`` (before cutoff) or ``recent``."""
    dated = R.master(results, tournament).filter(F.col("date").isNotNull())
    period = F.when(F.col("date") < F.lit(cutoff).cast("date"), "old").otherwise("recent")
    return dated.select(*schemas.RESULT_COLUMNS, period.alias("period"))


def old_vs_recent(results: DataFrame, tournament: str = R.MASTER_TOURNAMENT, cutoff: str = R.CUTOFF) -> DataFrame:
    """Per team, games and own goals before and from the cutoff date."""
    dated = R.master(results, tournament).filter(F.col("date").isNotNull())
    sides = R.team_sides(dated, "date").filter(F.col("team").isNotNull())
    old = F.col("date") < F.lit(cutoff).cast("date")
    return sides.groupBy("team").agg(
        R.count_if(old).alias("old_games"),
        R.sum_or_zero(F.when(old, F.col("goals_for"))).alias("old_goals"),
        R.count_if(~old).alias("recent_games"),
        R.sum_or_zero(F.when(~old, F.col("goals_for"))).alias("recent_goals"),
    )


def dedup_master(results: DataFrame) -> DataFrame:
    """Distinct rows over all nine columns (nulls equal) with their copy counts.

    Most rows are distinct, so rows are dealt out before they are counted: counting
    within the scan's tasks first would hold nearly all of a task's rows in memory.
    """
    return results.repartition(*schemas.RESULT_COLUMNS).groupBy(*schemas.RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Validity rules of a results row, in report order.
QUALITY_RULES = ["null_date", "null_team", "null_score", "same_team", "untrimmed_name", "repeated_row"]


def _rule_flags() -> dict[str, F.Column]:
    def untrimmed(c: str) -> F.Column:
        return F.col(c).rlike(r"(?U)^\s|\s$")

    return {
        "null_date": F.col("date").isNull(),
        "null_team": F.col("home_team").isNull() | F.col("away_team").isNull(),
        "null_score": F.col("home_score").isNull() | F.col("away_score").isNull(),
        "same_team": F.col("home_team").isNotNull() & (F.col("home_team") == F.col("away_team")),
        "untrimmed_name": F.coalesce(untrimmed("home_team"), F.lit(False))
        | F.coalesce(untrimmed("away_team"), F.lit(False)),
    }


def quality_breaches(results: DataFrame) -> DataFrame:
    """Distinct rows breaking at least one rule, with rule names and row counts.

    ``rows`` is the number of input rows carrying the distinct row and
    breaking its rules; for a row breaking only ``repeated_row`` it is the
    copies beyond the first.
    """
    flags = _rule_flags()
    grouped = dedup_master(results)
    rule_names = F.filter(
        F.array(
            *[F.when(flag, F.lit(name)) for name, flag in flags.items()],
            F.when(F.col("copies") > 1, F.lit("repeated_row")),
        ),
        lambda x: x.isNotNull(),
    )
    return grouped.select(*schemas.RESULT_COLUMNS, "copies", rule_names.alias("rules")).filter(
        F.size("rules") > 0
    )


def results_quality(results: DataFrame) -> DataFrame:
    """Number of rows breaking each rule; always all six rules."""
    flags = _rule_flags()
    grouped = dedup_master(results)
    sums = [R.sum_or_zero(F.when(flag, F.col("copies"))).alias(name) for name, flag in flags.items()]
    sums.append(R.sum_or_zero(F.col("copies") - 1).alias("repeated_row"))
    totals = grouped.agg(*sums)
    return totals.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("rows")) for n in QUALITY_RULES]))
    )


# Jobs: read the tables below ``root``, run the view, store and publish it.


def _store(view: DataFrame, name: str, out: str | None) -> DataFrame:
    """Write the view's next version, which the session catalog's view ``name`` then shows."""
    spark = view.sparkSession
    path = out or view_dir(spark, name)
    stored = files.write_view(view, path)
    files.publish_view(spark, name, path)
    return stored


def run_total_goals(spark: SparkSession, root: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Store goals per team of the master (teams on both sides), as the view's next version."""
    return _store(total_goals(tables.master(spark, root, ingested)), "total_goals", out)


def run_total_goals_full(spark: SparkSession, root: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Store goals per team of the master, one-sided teams kept, as the view's next version."""
    view = total_goals(tables.master(spark, root, ingested), how="full")
    return _store(view, "total_goals_full", out)


def run_home_away_games(spark: SparkSession, root: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Store home and away games per team of the master, as the view's next version."""
    view = home_away_games(tables.master(spark, root, ingested))
    return _store(view, "home_away_games", out)


def run_home_away_games_full(spark: SparkSession, root: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Store home and away games per team, one-sided teams kept, as the view's next version."""
    view = home_away_games(tables.master(spark, root, ingested), how="full")
    return _store(view, "home_away_games_full", out)


def run_total_hosts(spark: SparkSession, root: str, out: str | None = None, ingested: str | None = None) -> DataFrame:
    """Store matches hosted per country of the master, as the view's next version."""
    return _store(total_hosts(tables.master(spark, root, ingested)), "total_hosts", out)


def run_split_historical(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the master's old and recent rows as two CSV folders with a header.

    A run adds the next version to each. Returns both sets, labelled by ``period``.
    """
    out = out or view_dir(spark, "split_historical")
    split = split_historical(tables.results(spark, root))
    for period in ("old", "recent"):
        rows = files.csv_form(split.filter(F.col("period") == period).drop("period"))
        files.write_view(rows, f"{out}/{period}", "csv", **files.CSV_OPTIONS)
    return split


def run_old_vs_recent(spark: SparkSession, root: str) -> DataFrame:
    return old_vs_recent(tables.results(spark, root))


def run_dedup_master(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the deduplicated master, with copy counts, as a new table."""
    return files.write_view(dedup_master(tables.results(spark, root)), out or run_dir(spark, "dedup_master"))


def run_results_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count rule breaches and write the breaching rows to a quarantine folder."""
    out = out or run_dir(spark, "results_quality")
    results = tables.results(spark, root)
    quality_breaches(results).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return results_quality(results)

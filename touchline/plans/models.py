"""Models fitted on the results and statistics tables.

``team_strength_fit`` fits a Poisson model of goals: a side's expected goals
are attack(team) x defence(opponent) x home_advantage when it plays at home
on non-neutral ground. The maximum-likelihood equations are solved by
alternating closed-form updates (each one raises the likelihood):

    attack_i   = goals scored by i   / sum over i's games of defence_opp * h
    defence_j  = goals conceded by j / sum over j's games of attack_opp * h
    home       = home goals          / sum over home games of attack * defence

One pseudo-game at the league rate keeps teams without goals finite. The
matches are first reduced to one row per (team, opponent, at home) pair, so
each iteration is a join and an aggregation over a table bounded by the
number of team pairs, not by the number of matches; the parameter table is
checkpointed to the shared folder after each iteration to cut lineage.

``outcome_from_stats`` trains a multinomial logistic regression (Spark ML,
distributed) that predicts home win, draw or away win from a match's final
polled statistics, labelled by the catalog's final goals, and reports its
predictions on a held-out fifth of the matches.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import catalog as C
from touchline.operators import polls as P
from touchline.operators import results as R
from touchline.session import run_dir
from touchline.sources import tables

# The fit ends when no team's attack factor moves by more than this share.
TOLERANCE = 1e-4
PRIOR_GAMES = 1.0


def _pairs(results: DataFrame) -> DataFrame:
    """Games and goals per (team, opponent, home) over played rows."""
    rows = R.played(results).filter(F.col("home_team") != F.col("away_team"))
    sides = R.team_sides(rows, "neutral")
    at_home = F.col("is_home") & (F.col("neutral") == F.lit(False))
    return sides.groupBy("team", "opponent", at_home.alias("home")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("goals_for").cast("double").alias("g")
    )


def team_strength_fit(results: DataFrame, iterations: int | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """Attack, defence and home-advantage factors per team (Poisson model).

    Updates go on until no attack factor moves by more than ``tolerance``, or for
    exactly ``iterations`` if given. Each iteration runs two jobs: one computes and checkpoints the new
    attack and defence factors, one aggregation yields both the new home
    factor and the scale that fixes the geometric mean of attack at 1.
    """
    pairs = _pairs(results).checkpoint()
    totals = pairs.agg(F.sum("g").alias("g"), F.sum("n").alias("n")).first()
    rate = (totals["g"] or 0.0) / max(totals["n"] or 1.0, 1.0)
    prior = PRIOR_GAMES * max(rate, 1e-9)
    scored = pairs.groupBy("team").agg(F.sum("g").alias("scored"), F.sum("n").alias("games"))
    conceded = pairs.groupBy(F.col("opponent").alias("team")).agg(F.sum("g").alias("conceded"))
    base = scored.join(conceded, "team", "full").na.fill(0.0, ["scored", "conceded", "games"]).checkpoint()
    params = base.select("team", F.lit(1.0).alias("attack"), F.lit(1.0).alias("defence"))
    home, scale = 1.0, 1.0
    done, moved = 0, math.inf
    while moved > tolerance if iterations is None else done < iterations:
        done += 1
        current = params.select(
            "team", (F.col("attack") / scale).alias("attack"), (F.col("defence") * scale).alias("defence")
        )
        boost = F.when(F.col("home"), F.lit(home)).otherwise(F.lit(1.0))
        opp_def = current.select(F.col("team").alias("opponent"), F.col("defence").alias("d"))
        exp_for = pairs.join(opp_def, "opponent").groupBy("team").agg(F.sum(F.col("n") * F.col("d") * boost).alias("e"))
        attack = base.join(exp_for, "team", "left").select(
            "team", ((F.col("scored") + prior) / (F.coalesce(F.col("e"), F.lit(0.0)) + PRIOR_GAMES)).alias("attack")
        )
        att = attack.select(F.col("team").alias("t"), F.col("attack").alias("a"))
        exp_against = (
            pairs.join(att, pairs["team"] == att["t"])
            .groupBy(F.col("opponent").alias("team"))
            .agg(F.sum(F.col("n") * F.col("a") * boost).alias("e"))
        )
        defence = base.join(exp_against, "team", "left").select(
            "team", ((F.col("conceded") + prior) / (F.coalesce(F.col("e"), F.lit(0.0)) + PRIOR_GAMES)).alias("defence")
        )
        before = current.select("team", F.log("attack").alias("before"))
        params = attack.join(defence, "team").join(before, "team").checkpoint()
        home_games = (
            pairs.filter("home")
            .join(params.select("team", "attack"), "team")
            .join(params.select(F.col("team").alias("opponent"), "defence"), "opponent")
            .select("g", (F.col("n") * F.col("attack") * F.col("defence")).alias("e"))
        )
        logs = params.select(F.log("attack").alias("la"), (F.log("attack") - F.col("before")).alias("step"))
        step = logs.unionByName(home_games, allowMissingColumns=True).agg(
            F.avg("la").alias("la"), F.min("step").alias("low"), F.max("step").alias("high"), F.sum("g").alias("g"), F.sum("e").alias("e")
        ).first()
        level = step["la"] or 0.0
        scale = math.exp(level)
        moved = max(abs((step["low"] or 0.0) - level), abs((step["high"] or 0.0) - level))
        # attack * defence is unchanged by the normalisation, so is the home factor.
        home = step["g"] / step["e"] if step["e"] else 1.0
    final = params.select(
        "team", (F.col("attack") / scale).alias("attack"), (F.col("defence") * scale).alias("defence")
    )
    out = final.join(base.select("team", F.col("games").cast("bigint").alias("matches")), "team")
    return out.select("team", "attack", "defence", F.lit(home).alias("home_advantage"), "matches")


OUTCOMES = ["home_win", "draw", "away_win"]


def outcome_data(pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Final polled statistics of each catalogued, played match and its outcome."""
    final = P.final_polls(P.latest(polls))
    wide = P.wide(final)
    cat = C.played(C.current(pages)).select(F.col("id").alias("fixture_id"), "home_goals", "away_goals")
    label = (
        F.when(F.col("home_goals") > F.col("away_goals"), 0.0)
        .when(F.col("home_goals") == F.col("away_goals"), 1.0)
        .otherwise(2.0)
    )
    return wide.join(cat, "fixture_id").withColumn("label", label)


def outcome_from_stats(pages: DataFrame, polls: DataFrame, test_fraction: int = 5) -> DataFrame:
    """Held-out predictions of a model of the outcome given final statistics.

    Matches whose id hashes to 0 modulo ``test_fraction`` are held out; the
    model is fitted on the rest. One row per held-out match: actual and
    predicted outcome and the three class probabilities.
    """
    # One small row per match, read by every pass of the fit.
    data = outcome_data(pages, polls).checkpoint()
    held_out = F.pmod(F.xxhash64("fixture_id"), F.lit(test_fraction)) == 0
    train, test = data.filter(~held_out), data.filter(held_out)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=schemas.WIDE_COLUMNS, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(family="multinomial", maxIter=100, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(o) for o in OUTCOMES])
    return scored.select(
        "fixture_id",
        F.element_at(names, F.col("label").cast("int") + 1).alias("actual"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
        *[probs[i].alias(f"p_{o}") for i, o in enumerate(OUTCOMES)],
    )


def run_team_strength_fit(spark: SparkSession, root: str) -> DataFrame:
    return team_strength_fit(tables.results(spark, root))


def run_outcome_from_stats(spark: SparkSession, root: str) -> DataFrame:
    return outcome_from_stats(tables.catalog_pages(spark, root), tables.polls(spark, root))


# Features of one side at one moment of a match, all from cumulative statistics.
FORECAST_STATS = ["shots_on_goal", "total_shots", "corner_kicks", "ball_possession"]
MATCH_MINUTES = 90.0
# Average matches that count towards each club's scoring rates.
FORM_PRIOR = 10
# Weight of the forecast's penalty, in matches.
PENALTY_MATCHES = 10


def _club_sides(pages: DataFrame) -> DataFrame:
    """Both clubs of every catalogued match, with its kick-off and, once played, its goals."""
    cat = C.current(pages)
    done = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    home, away = F.when(done, F.col("home_goals")), F.when(done, F.col("away_goals"))
    return cat.select(
        F.col("id").alias("fixture_id"),
        F.unix_timestamp(F.try_to_timestamp("date")).alias("kick_off"),
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("home_team_id").alias("team_id"), home.alias("gf"), away.alias("ga")),
                F.struct(F.lit(1).alias("side"), F.col("away_team_id").alias("team_id"), away.alias("gf"), home.alias("ga")),
            )
        ),
    )


def _side_rows(wide: DataFrame) -> DataFrame:
    """One row per fixture, minute and side with that side's statistics."""
    sides = []
    for side, (own, other) in enumerate((("home", "away"), ("away", "home"))):
        sides.append(
            F.struct(
                F.lit(side).alias("side"),
                *[F.col(f"{own}_{s}").cast("double").alias(s) for s in FORECAST_STATS],
                F.col(f"{other}_goalkeeper_saves").cast("double").alias("opponent_saves"),
            )
        )
    return wide.select("fixture_id", "minute", F.inline(F.array(*sides)))


def _with_form(rows: DataFrame, clubs: DataFrame, results: DataFrame) -> DataFrame:
    """Add each side's and its opponent's scoring rates, as known at kick-off.

    A rate covers the club's matches with an earlier kick-off and ``FORM_PRIOR``
    matches at the average goals per side of the historical results, so that a few
    matches move it little. Matches that the catalog lacks take that average.
    """
    played = R.played(results)
    base = F.coalesce(played.select(((F.sum("home_score") + F.sum("away_score")) / (2 * F.count(F.lit(1)))).alias("r")).scalar(), F.lit(1.0))
    earlier = Window.partitionBy("team_id").orderBy("kick_off").rangeBetween(Window.unboundedPreceding, -1)
    datable = F.col("kick_off").isNotNull() & F.col("team_id").isNotNull()

    def rate(goals: str):
        known = F.when(datable, F.col(goals))
        return F.coalesce(F.sum(known).over(earlier), F.lit(0)), F.count(known).over(earlier)

    (scored, games), (conceded, _) = rate("gf"), rate("ga")
    sums = clubs.select("fixture_id", "side", "team_id", scored.alias("scored"), conceded.alias("conceded"), games.alias("games"))
    own = sums.select(
        "fixture_id", "side", "team_id",
        *[((F.col(c) + FORM_PRIOR * base) / (F.col("games") + FORM_PRIOR)).alias(n) for c, n in (("scored", "attack_rate"), ("conceded", "defence_rate"))],
    )
    opp = own.select("fixture_id", (1 - F.col("side")).alias("side"), F.col("defence_rate").alias("opponent_concedes"))
    form = own.join(opp, ["fixture_id", "side"]).select("fixture_id", "side", "team_id", "attack_rate", "opponent_concedes")
    joined = rows.join(form, ["fixture_id", "side"], "left")
    return joined.withColumns({c: F.coalesce(c, base) for c in ("attack_rate", "opponent_concedes")})


def _features() -> list[str]:
    return [f"log_{c}" for c in (*FORECAST_STATS, "opponent_saves", "attack_rate", "opponent_concedes")] + ["elapsed"]


def _log_features(rows: DataFrame) -> DataFrame:
    """Counts and rates as logarithms, so the log link multiplies their effects."""
    return rows.select(
        "*",
        *[
            F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}")
            for c in (*FORECAST_STATS, "opponent_saves", "attack_rate", "opponent_concedes")
        ],
    )


def goals_training(results: DataFrame, pages: DataFrame, polls: DataFrame) -> DataFrame:
    """Polled matches at every populated minute, labelled with each side's final goals."""
    clubs = _club_sides(pages)
    rows = _side_rows(P.latest_wide(polls))
    rows = rows.withColumn("elapsed", F.least(F.col("minute") / MATCH_MINUTES, F.lit(1.0)))
    labelled = rows.join(clubs.filter("gf is not null").select("fixture_id", "side", F.col("gf").cast("double").alias("label")), ["fixture_id", "side"])
    return _log_features(_with_form(labelled, clubs, results))


def live_features(results: DataFrame, pages: DataFrame, state: DataFrame) -> DataFrame:
    """Each live match's current totals per side, from the per-match stream state."""
    rows = _side_rows(state).withColumn("elapsed", F.least(F.col("minute") / MATCH_MINUTES, F.lit(1.0)))
    return _log_features(_with_form(rows, _club_sides(pages), results))


def fit_goals_model(training: DataFrame):
    """Poisson regression of final goals on the side's features (Spark ML).

    All minutes of a match share one result, so the penalty on the coefficients falls
    with the number of matches, not of rows.
    """
    from pyspark.ml.regression import GeneralizedLinearRegression

    matches = training.select("fixture_id").distinct().count()
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=_features(), outputCol="features", handleInvalid="skip"),
            GeneralizedLinearRegression(family="poisson", link="log", maxIter=50, regParam=PENALTY_MATCHES / max(matches, 1)),
        ]
    ).fit(training)


def goals_forecast(results: DataFrame, pages: DataFrame, polls: DataFrame, state: DataFrame) -> DataFrame:
    """Expected final goals per side of every live match, given its state so far."""
    # Stored once, as every pass of the fit reads it.
    spark, stored = results.sparkSession, run_dir(results.sparkSession, "goals_training")
    training = goals_training(results, pages, polls).select("fixture_id", "label", *_features())
    training.write.mode("errorifexists").parquet(stored)
    model = fit_goals_model(spark.read.schema(training.schema).parquet(stored))
    live = model.transform(live_features(results, pages, state))
    return live.select(
        "fixture_id",
        F.when(F.col("side") == 0, "home").otherwise("away").alias("side"),
        "team_id",
        "minute",
        F.col("prediction").alias("expected_goals"),
    )


def run_goals_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast final goals for the matches of the statistics stream.

    The per-match state comes from the live state job over the stream.
    """
    from touchline.streaming import live

    state = live.run_live_match_state(spark, root)
    return goals_forecast(
        tables.results(spark, root), tables.catalog_pages(spark, root), tables.polls(spark, root), state
    )

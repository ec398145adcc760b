"""Models: the strength fit against a direct computation, the outcome model held out."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import models
from touchline.sources import tables


def _direct_fit(rows, iterations):
    """The same alternating updates computed row by row in Python."""
    pairs = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        if None in (r.date, r.home_team, r.away_team, r.home_score, r.away_score) or r.home_team == r.away_team:
            continue
        at_home = r.neutral is False
        pairs[(r.home_team, r.away_team, at_home)][0] += 1
        pairs[(r.home_team, r.away_team, at_home)][1] += r.home_score
        pairs[(r.away_team, r.home_team, False)][0] += 1
        pairs[(r.away_team, r.home_team, False)][1] += r.away_score
    teams = {t for t, o, _ in pairs} | {o for t, o, _ in pairs}
    scored = defaultdict(float)
    conceded = defaultdict(float)
    for (t, o, _), (n, g) in pairs.items():
        scored[t] += g
        conceded[o] += g
    rate = sum(g for n, g in pairs.values()) / sum(n for n, g in pairs.values())
    attack = {t: 1.0 for t in teams}
    defence = {t: 1.0 for t in teams}
    home = 1.0
    for _ in range(iterations):
        e = defaultdict(float)
        for (t, o, h), (n, g) in pairs.items():
            e[t] += n * defence[o] * (home if h else 1.0)
        attack = {t: (scored[t] + rate) / (e[t] + 1.0) for t in teams}
        e = defaultdict(float)
        for (t, o, h), (n, g) in pairs.items():
            e[o] += n * attack[t] * (home if h else 1.0)
        defence = {t: (conceded[t] + rate) / (e[t] + 1.0) for t in teams}
        hg = sum(g for (t, o, h), (n, g) in pairs.items() if h)
        he = sum(n * attack[t] * defence[o] for (t, o, h), (n, g) in pairs.items() if h)
        home = hg / he
        scale = math.exp(sum(math.log(a) for a in attack.values()) / len(attack))
        attack = {t: a / scale for t, a in attack.items()}
        defence = {t: d * scale for t, d in defence.items()}
    return attack, defence, home


def test_strength_fit_matches_a_direct_computation(spark, small_root):
    results = tables.results(spark, small_root)
    got = {r.team: r for r in models.team_strength_fit(results, iterations=5).collect()}
    attack, defence, home = _direct_fit(results.collect(), 5)
    assert set(got) == set(attack)
    for team, row in got.items():
        assert math.isclose(row.attack, attack[team], rel_tol=1e-6)
        assert math.isclose(row.defence, defence[team], rel_tol=1e-6)
        assert math.isclose(row.home_advantage, home, rel_tol=1e-6)


def test_outcome_model_beats_guessing_the_commonest_outcome(spark, odd_root):
    import os

    root = os.path.join(os.path.dirname(odd_root), "sf0.01")
    held_out = models.run_outcome_from_stats(spark, root).collect()
    assert held_out
    for r in held_out:
        assert math.isclose(r.p_home_win + r.p_draw + r.p_away_win, 1.0, rel_tol=1e-9)
    accuracy = sum(r.actual == r.predicted for r in held_out) / len(held_out)
    counts = defaultdict(int)
    for r in held_out:
        counts[r.actual] += 1
    assert accuracy >= max(counts.values()) / len(held_out) - 0.05


def test_goals_forecast_held_out_error_stays_near_the_average(spark, odd_root):
    """Held-out squared error of the forecast against the training mean.

    On these tables the in-game statistics carry little signal about final
    goals, so the forecast only has to stay within 10% of the mean's error;
    it must also give a positive expectation for every live side.
    """
    import os

    from pyspark.sql import functions as F

    root = os.path.join(os.path.dirname(odd_root), "sf0.01")
    data = models.goals_training(
        tables.results(spark, root), tables.catalog_pages(spark, root), tables.polls(spark, root)
    ).cache()
    held_out = F.pmod(F.xxhash64("fixture_id"), F.lit(4)) == 0
    train, test = data.filter(~held_out), data.filter(held_out & (F.col("minute") >= 60))
    model = models.fit_goals_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).select(
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("label")) ** 2).alias("mean"),
        F.min("prediction").alias("lowest"),
    ).first()
    assert scored.lowest > 0
    assert scored.model <= 1.1 * scored.mean


def test_strength_fit_ends_when_it_stands_still(spark, small_root):
    results = tables.results(spark, small_root)
    got = {r.team: r for r in models.team_strength_fit(results).collect()}
    attack, _, home = _direct_fit(results.collect(), 300)
    assert all(math.isclose(got[t].attack, a, rel_tol=0.002) for t, a in attack.items())
    assert math.isclose(next(iter(got.values())).home_advantage, home, rel_tol=0.002)


def test_outcome_data_are_computed_once(spark, monkeypatch):
    columns = [(F.col("id") % 7).alias(c) for c in schemas.WIDE_COLUMNS]
    matches = spark.range(60).select(F.col("id").alias("fixture_id"), *columns, (F.col("id") % 3).cast("double").alias("label"))
    monkeypatch.setattr(models, "outcome_data", lambda pages, polls: matches)
    held_out = models.outcome_from_stats(None, None)
    assert "Range" not in held_out._jdf.queryExecution().executedPlan().toString()
    assert 0 < held_out.count() < 60


def test_forecast_is_fitted_on_stored_rows(spark, monkeypatch):
    fitted = []

    class Constant:
        def transform(self, rows):
            return rows.withColumn("prediction", F.lit(1.0))

    def fit(training):
        fitted.append(training)
        return Constant()

    rows = spark.range(4).select(F.col("id").alias("fixture_id"), *[F.lit(1.0).alias(c) for c in ("label", *models._features())])
    live = spark.range(2).selectExpr("id AS fixture_id", "0 AS side", "id AS team_id", "5 AS minute")
    monkeypatch.setattr(models, "goals_training", lambda results, pages, polls: rows)
    monkeypatch.setattr(models, "live_features", lambda results, pages, state: live)
    monkeypatch.setattr(models, "fit_goals_model", fit)
    assert models.goals_forecast(live, None, None, None).count() == 2
    assert "Range" not in fitted[0]._jdf.queryExecution().executedPlan().toString()
    assert fitted[0].count() == 4

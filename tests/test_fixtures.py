"""Histories, results and previews made from fixture lists that are fetched again."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from touchline import schemas
from touchline.operators import catalog as C
from touchline.plans import club_results, fixture_history, models, previews, results_reports

START = dt.datetime(2022, 8, 1)


def listed(fixture, home, away, goals=(None, None), status="NS", day=1, league=1, season=2022):
    """One made-up list element; clubs are numbers."""
    at = dt.datetime(2022, 8, 1, 18, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)
    club = lambda n: {"id": n, "name": None if n is None else f"Club {n}", "winner": None}
    return {
        "fixture": {"id": fixture, "date": at.isoformat(), "timestamp": int(at.timestamp()), "status": {"short": status}},
        "league": {"id": league, "name": f"League {league}", "country": "Corland", "season": season, "round": "1"},
        "teams": {"home": club(home), "away": club(away)},
        "goals": {"home": goals[0], "away": goals[1]},
    }


def page(hour, *elements, path=None):
    row = {"path": path or f"lists/{hour}.json", "modified": START + dt.timedelta(hours=hour), "get": "fixtures", "response": list(elements)}
    return tuple(row.get(c) for c in schemas.CATALOG_PAGE.names)


def frame(spark, *pages):
    return spark.createDataFrame(list(pages), schemas.CATALOG_PAGE)


FETCHES = [
    page(1, listed(1, 1, 2), listed(2, 3, 4)),
    page(2, listed(1, 1, 2), listed(2, 3, 4, day=2)),
    page(3, listed(1, 1, 2, (1, 0), "FT"), listed(2, 3, 4)),
    page(4, listed(1, 1, 2)),
    page(5, listed(1, 1, 2, (2, 0), "AET"), listed(2, 3, 4, (1, 1), "1H")),
    page(5, listed(1, 1, 2, (2, 1), "PEN"), path="lists/z.json"),
    page(6),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4, 5, 6], [4, 2, 5, 0, 6, 3, 1]])
def test_history_takes_files_in_any_order(spark, tmp_path, order):
    for i in order:
        rows = fixture_history.update_history(frame(spark, FETCHES[i]), str(tmp_path)).collect()
    found = sorted((r.id, r.version, r.status, r.home_goals, r.away_goals, r.valid_from, r.valid_to) for r in rows)
    hour = [START + dt.timedelta(hours=h) for h in range(6)]
    assert found == [
        (1, 1, "NS", None, None, hour[1], hour[3]),
        (1, 2, "FT", 1, 0, hour[3], hour[4]),
        (1, 3, "NS", None, None, hour[4], hour[5]),
        (1, 4, "PEN", 2, 1, hour[5], None),
        (2, 1, "NS", None, None, hour[1], hour[2]),
        (2, 2, "NS", None, None, hour[2], hour[3]),
        (2, 3, "NS", None, None, hour[3], hour[5]),
        (2, 4, "1H", 1, 1, hour[5], None),
    ]
    again = fixture_history.update_history(frame(spark, *FETCHES), str(tmp_path))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_history_makes_up_for_a_failed_run(spark, tmp_path):
    fixture_history.update_history(frame(spark, FETCHES[0]), str(tmp_path))
    # The next run stored its listings and then stopped.
    fixture_history.listings(frame(spark, FETCHES[2])).write.parquet(f"{tmp_path}/listings/run=2")
    rows = fixture_history.update_history(frame(spark, *FETCHES[:3]), str(tmp_path)).collect()
    whole = fixture_history.versions(fixture_history.listings(frame(spark, *FETCHES[:3]))).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, whole)) and len(rows) == 5


def test_club_results_feed_the_results_jobs(spark, tmp_path):
    def update(*fetches):
        rows = club_results.update_results(frame(spark, *fetches), str(tmp_path)).collect()
        return {r.id: (r.home_score, r.away_score) for r in rows}

    assert update(FETCHES[2]) == {1: (1, 0)}
    assert update(FETCHES[3]) == {}  # withdrawn by a newer list
    assert update(FETCHES[2]) == {}  # which an older one does not undo
    assert update(*FETCHES) == update(FETCHES[0]) == {1: (2, 1)}
    table = results_reports.run_standings(spark, club_results.results_root(spark, str(tmp_path))).collect()
    assert {(r.tournament, r.season, r.team, r.points) for r in table} == {("League 1", 2022, "Club 1", 3), ("League 1", 2022, "Club 2", 0)}


def test_previews_with_equal_times_and_nulls(spark):
    played = [listed(i, 1, 2 + i % 2, (i % 3, 1), "FT", day=i // 2) for i in range(12)]
    odd = [listed(20, 1, None, (1, 0), "FT", day=1), listed(21, None, None, day=9), listed(22, 2, 1, day=5), listed(23, 1, 2, day=9, league=2)]
    no_time = listed(24, 1, 2, (4, 0), "FT")
    no_time["fixture"]["timestamp"] = None
    rows = {r.id: tuple(r)[5:] for r in previews.fixture_previews(frame(spark, page(1, *played, *odd, no_time))).collect()}
    # Club 2 played fixtures 0, 2, 4, 6 and 8 before; the last of club 1 are 5 to 9.
    assert rows[22] == (5, 7, 5, 7, 5, 2, 2)
    assert rows[21] == rows[24] == (0,) * 7
    assert rows[23] == (0, 0, 0, 0, 6, 2, 2)
    assert rows[0] == rows[1] == (0,) * 7 and len(rows) == 17


def test_title_chances_against_every_outcome(spark):
    played = [listed(1, 1, 2, (1, 0)), listed(2, 3, 1, (1, 1)), listed(3, 2, 3, (2, 0)), listed(4, 4, 3, (0, 2)), listed(5, 4, 2, (3, 2), season=2021)]
    coming = [(2, 1), (3, 2), (4, 1), (1, 3), (4, 2), (1, None)]
    pages = frame(spark, page(1, *played, *[listed(10 + i, *m) for i, m in enumerate(coming)], listed(30, 7, 8, league=2)))
    rows = {(r.league_id, r.season, r.team_id): (r.points, r.remaining, r.title_chance) for r in previews.title_chances(pages).collect()}

    now = {1: 4, 2: 3, 3: 4, 4: 0}
    exact = dict.fromkeys(now, 0.0)
    shares = {(3, 0): 3 / 5, (1, 1): 1 / 5, (0, 3): 1 / 5}
    for ends in itertools.product(shares, repeat=len(coming)):
        chance, table = 1.0, dict(now)
        for (home, away), end in zip(coming, ends):
            chance *= shares[end]
            for club, points in zip((home, away), end):
                if club:
                    table[club] += points
        first = [c for c in table if table[c] == max(table.values())]
        for club in first:
            exact[club] += chance / len(first)
    for club, points in now.items():
        found = rows.pop((1, 2022, club))
        assert found[:2] == (points, sum(club in m for m in coming))
        assert found[2] == pytest.approx(exact[club], abs=0.015)
    assert rows.pop((1, 2021, 4)) == (3, 0, 1.0) and rows.pop((1, 2021, 2)) == (0, 0, 0.0)
    assert {k: v[:2] for k, v in rows.items()} == {(2, 2022, 7): (0, 1), (2, 2022, 8): (0, 1)}
    assert all(v[2] == pytest.approx(0.5, abs=0.015) for v in rows.values())


def test_the_newest_versions_are_the_catalog(spark, small_root):
    from touchline.sources import tables

    pages = tables.catalog_pages(spark, small_root)
    newest = fixture_history.versions(fixture_history.listings(pages)).filter("valid_to is null").select("id", *fixture_history.VALUES)
    assert sorted(map(repr, newest.collect())) == sorted(map(repr, C.current(pages).select("id", *fixture_history.VALUES).collect()))


def test_forecast_form_is_known_at_kick_off(spark):
    results = spark.createDataFrame([(START.date(), "A", "B", 2, 1, "Cup", None, None, True)], schemas.RESULTS)
    rows = spark.createDataFrame([(2, 0), (2, 1), (99, 0)], "fixture_id long, side int")
    early = [listed(1, 1, 3, (4, 0), "FT", day=1), listed(2, 1, 2, day=2)]

    def form(*elements):
        found = models._with_form(rows, models._club_sides(frame(spark, page(1, *elements))), results).collect()
        return {(r.fixture_id, r.side): (r.attack_rate, r.opponent_concedes) for r in found}

    # The average is 1.5 goals a side; fixture 99 is in no list.
    assert form(*early) == {(2, 0): (19 / 11, 1.5), (2, 1): (1.5, 15 / 11), (99, 0): (1.5, 1.5)}
    assert form(*early, listed(3, 2, 1, (9, 9), "FT", day=3), listed(4, 1, 4, (7, 0), "FT", day=2)) == form(*early)

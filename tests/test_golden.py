"""Hand-made cases for the decisions about deltas, windows and decoding."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tests import builders as B
from touchline import schemas
from touchline.operators import messages as M
from touchline.plans import poll_views, result_messages
from touchline.streaming import live, state

EPOCH = 1_600_000_000


def _one_side_series(spark):
    """Total Shots and Ball Possession of the home side across a few polls.

    Minute 1 is empty, 10 failed and 101 past the last minute kept.
    """

    def pair(shots, poss):
        return [B.side(B.TEAM_A, {"Total Shots": shots, "Ball Possession": poss}), B.side(B.TEAM_B, {})]

    rows = [
        B.poll(7, 1, None),
        B.poll(7, 3, pair(None, "40%")),
        B.poll(7, 4, pair("2", "45%")),
        B.poll(7, 9, pair("1", None)),
        B.poll(7, 10, None, failed=True),
        B.poll(7, 11, pair("3", "50%")),
        B.poll(7, 101, pair("9", "9%")),
    ]
    return B.polls_frame(spark, rows)


def _deltas(df):
    rows = df.filter(F.col("side") == 0).orderBy("minute", "stat").collect()
    return [(r.minute, r.stat, r.value, r.delta) for r in rows]


def test_deltas_bridge_empty_polls_and_keep_falls(spark):
    got = _deltas(poll_views.prepare_deltas(_one_side_series(spark)))
    assert got == [
        (3, "Ball Possession", 40, 40),
        (3, "Total Shots", 0, 0),
        (4, "Ball Possession", 45, 5),
        (4, "Total Shots", 2, 2),
        (9, "Ball Possession", 0, -45),
        (9, "Total Shots", 1, -1),
        (11, "Ball Possession", 50, 50),
        (11, "Total Shots", 3, 2),
    ]


def test_deltas_restart_after_failed_poll(spark):
    got = _deltas(poll_views.prepare_deltas_restart(_one_side_series(spark)))
    assert got[-2:] == [(11, "Ball Possession", 50, 50), (11, "Total Shots", 3, 3)]
    assert got[:6] == _deltas(poll_views.prepare_deltas(_one_side_series(spark)))[:6]


def test_repeated_statistic_name_keeps_last_value(spark):
    sides = [
        {"team": B.TEAM_A, "statistics": [{"type": "Fouls", "value": "1"}, {"type": "Fouls", "value": "4"}]},
        B.side(B.TEAM_B, {"Fouls": "2"}),
    ]
    df = B.polls_frame(spark, [B.poll(8, 5, sides)])
    wide = poll_views.wide_stats(df).collect()[0]
    assert (wide.home_fouls, wide.away_fouls) == (4, 2)
    long = poll_views.prepare_deltas(df).filter("side = 0").collect()
    assert [(r.stat, r.value) for r in long] == [("Fouls", 4)]


def _window_messages(spark):
    deltas = [(0, 1), (1, 2), (2, 4), (100, 8), (101, 16)]
    rows = [
        B.message(5, i, EPOCH + s, i + 1, [B.side(B.TEAM_A, {"Fouls": d}), B.side(B.TEAM_B, {})])
        for i, (s, d) in enumerate(deltas)
    ]
    return B.messages_frame(spark, rows)


def test_trailing_window_sums(spark):
    rows = live.kept_wide(_window_messages(spark)).orderBy("offset").collect()
    history = np.array(
        [[r.offset, r.second] + [r[c] for c in schemas.WIDE_COLUMNS] for r in rows], dtype=np.int64
    )
    fouls = schemas.WIDE_COLUMNS.index("home_fouls")
    inclusive = state.window_sums(history, history[:, 0], history[:, 1], 100, True)[:, fouls]
    exclusive = state.window_sums(history, history[:, 0], history[:, 1], 100, False)[:, fouls]
    assert list(inclusive) == [1, 3, 7, 14, 28]
    assert list(exclusive) == [0, 1, 3, 7, 14]


def test_windows_of_the_batch_form(spark):
    df = _window_messages(spark)
    hop = live.hopping_totals(df)
    assert hop.count() == 201
    assert hop.agg(F.sum("home_fouls")).first()[0] == 3100
    tumble = live.tumbling_totals(df).orderBy("window_start").collect()
    assert [r.home_fouls for r in tumble] == [7, 24]
    bins = live.minute_bins(df).orderBy("window_start").collect()
    assert [r.home_fouls for r in bins] == [1, 2, 4, 8, 16]


def test_quarantine_reasons(spark):
    rows = [
        B.message(5, 0, EPOCH, 1, [], raw='{"minute": 3, "stat'),
        B.message(5, 1, EPOCH, 1, [], raw='{"statistics": []}'),
        B.message(5, 2, EPOCH, 1, [], raw='{"minute": 4, "statistics": {}}'),
        B.message(5, 3, EPOCH, 1, [], raw='{"minute": 4, "statistics": []}'),
    ]
    got = live.stat_message_quarantine(B.messages_frame(spark, rows)).orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in got] == [(0, "not_json"), (1, "no_minute"), (2, "no_statistics")]


def test_result_line_round_trip_keeps_commas_quotes_and_accents(spark):
    # Made-up results rows with awkward text.
    rows = [
        (dt.date(2021, 6, 11), "Arden", "Dúna", 1, 4, "UEFA Euro", 'Lund "Old" Town', "Varno, Upper", False),
        (dt.date(2021, 6, 12), " Brill", "Fenn ", None, None, "UEFA Euro", None, "", True),
        (dt.date(2021, 6, 13), "Corvo", "Arden", 0, 0, "UEFA Euro", "Esk", "Esk", None),
    ]
    df = spark.createDataFrame(rows, schemas.RESULTS)
    messages = result_messages.publish_results(df).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value",
        F.current_timestamp().alias("timestamp"),
    )
    back = result_messages.decode_results(messages).drop("partition", "offset")
    expected = [tuple(r) for r in df.collect()]
    expected[1] = expected[1][:7] + (None,) + expected[1][8:]  # an empty text field decodes as null
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


def test_header_and_short_lines_are_set_aside(spark):
    raw = [
        '"date,home_team,away_team,home_score,away_score,tournament,city,country,neutral"',
        '"2021-06-10,Arden,Brill,1,0,UEFA Euro,Lund,Arden"',
        '"2021-06-10,Arden,Brill,one,0,UEFA Euro,Lund,Arden,FALSE"',
        "not json",
        '"2021-06-10,Arden,Brill,1,0,UEFA Euro,Lund,\\"Varno, Upper\\",FALSE"',
    ]
    rows = [("final_results", 0, i, None, v, dt.datetime(2026, 6, 1)) for i, v in enumerate(raw)]
    df = spark.createDataFrame(rows, schemas.MESSAGE)
    reasons = {r.offset: r.reason for r in M.parse_results(df).collect()}
    assert reasons == {0: "header", 1: "field_count", 2: "bad_value", 3: "not_json", 4: None}
    row = result_messages.decode_results(df).collect()[0]
    assert row.country == "Varno, Upper" and row.neutral is False

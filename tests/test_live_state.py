"""Matches leave the state of the live jobs once their messages have stopped."""

from __future__ import annotations

import pytest

from tests.builders import TEAM_A, TEAM_B, message, messages_frame, poll, polls_frame, side
from touchline import schemas
from touchline.plans import poll_views
from touchline.sources import streams
from touchline.streaming import live

SIDES = [side(TEAM_A, {"Fouls": "1"}), side(TEAM_B, {})]


@pytest.mark.parametrize("job", [live.live_match_totals, live.sequence_events, live.late_message_audit], ids=lambda f: f.__name__)
def test_finished_matches_leave_the_state(spark, tmp_path, job):
    source = streams.file_stream(spark, str(tmp_path), schemas.MESSAGE)
    query = job(source, closes_after=60).writeStream.format("memory").queryName(job.__name__).option("checkpointLocation", f"{tmp_path}/../{job.__name__}").start()
    kept = []
    for fixture in range(4):
        rows = [message(fixture, i, 1000 * (fixture + 1) + i, i, SIDES) for i in (0, 1, 3, 2)]
        messages_frame(spark, rows).coalesce(1).write.mode("append").parquet(str(tmp_path))
        query.processAllAvailable()
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    query.stop()
    assert max(kept) <= 2
    rows = spark.table(job.__name__)
    assert rows.count() == (0 if job is live.late_message_audit else 16)


def test_polls_without_statistics_are_published(spark):
    polls = polls_frame(spark, [poll(1, 1, [side(TEAM_A, {}), side(TEAM_B, {})]), poll(1, 2, None), poll(1, 3, [side(TEAM_A, {"Fouls": "2"}), side(TEAM_B, {})])])
    rows = {r.minute: [(s.team.name, [tuple(e) for e in s.statistics]) for s in r.statistics] for r in poll_views.delta_records(polls).collect()}
    assert rows == {1: [("Arden FC", []), ("Brill SC", [])], 2: [], 3: [("Arden FC", [("Fouls", 2)]), ("Brill SC", [])]}

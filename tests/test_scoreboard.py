"""The scoreboard runs until stopped and goes on where it was."""

from __future__ import annotations

from tests.builders import TEAM_A, TEAM_B, message, messages_frame, side
from touchline import schemas
from touchline.sources import streams
from touchline.streaming import scoreboard


def _shots(minute, second, offset, home, away, fixture=1, **options):
    sides = [side(TEAM_A, {"Total Shots": str(home)}), side(TEAM_B, {"Total Shots": str(away), "Ball Possession": "40%"})]
    return message(fixture, offset, second, minute, sides, **options)


def test_runs_until_stopped_and_resumes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scoreboard, "COMPACT_BATCHES", 2)
    catalog = spark.createDataFrame([], schemas.CATALOG_PAGE)
    source, out = tmp_path / "messages", str(tmp_path / "out")
    source.mkdir()

    def land(*rows):
        messages_frame(spark, list(rows)).coalesce(1).write.mode("append").parquet(str(source))

    def board():
        return {r.fixture_id: (r.minute, r.home_shots, r.away_shots, r.away_possession) for r in scoreboard.read_scoreboard(spark, out).collect()}

    def start():
        return scoreboard.live_scoreboard(streams.file_stream(spark, str(source), schemas.MESSAGE), catalog, out)

    query = start()
    land(_shots(1, 10, 0, 2, 1), _shots(1, 10, 1, 2, 1), _shots(2, 11, 2, 0, 3), _shots(1, 10, 0, 5, 5, fixture=2))
    query.processAllAvailable()
    assert query.isActive
    assert board() == {1: (2, 2, 4, 80), 2: (1, 5, 5, 40)}
    # A record sent again, a late one and one that is no JSON, made up for the test.
    land(_shots(2, 11, 3, 0, 3), _shots(4, 9, 4, -1, 0), message(1, 5, 12, 5, [], raw='{"minute": 5'))
    query.processAllAvailable()
    query.stop()
    assert board()[1] == (4, 1, 4, 120)
    query = start()
    for i in range(3):
        land(_shots(5 + i, 20 + i, 6 + i, 1, 0))
        query.processAllAvailable()
    query.stop()
    assert board() == {1: (7, 4, 4, 240), 2: (1, 5, 5, 40)}
    assert [r.offset for r in spark.read.parquet(f"{out}/quarantine").collect()] == [5]
    assert any((tmp_path / "out" / "board_snapshots").glob("upto=*"))


def test_forgets_records_after_their_time(spark, tmp_path, small_root):
    messages = streams.table_stream(spark, small_root, "stat_messages")
    catalog = spark.createDataFrame([], schemas.CATALOG_PAGE)
    scoreboard.live_scoreboard(messages, catalog, str(tmp_path), "1 day", available_now=True).awaitTermination()
    expected = scoreboard.run_live_scoreboard(spark, small_root).drop("round", "home_team", "away_team")
    assert not scoreboard.read_scoreboard(spark, str(tmp_path)).drop("round", "home_team", "away_team").exceptAll(expected).count()

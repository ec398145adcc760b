"""Small hand-made inputs in the shape of the tables.

Every value here is made up for the tests: team names, ids and statistics
do not describe real matches.
"""

from __future__ import annotations

import datetime as dt
import json

from touchline import schemas

TEAM_A = {"id": 11, "name": "Arden FC", "logo": "a.png"}
TEAM_B = {"id": 22, "name": "Brill SC", "logo": "b.png"}


def side(team: dict, values: dict[str, str | None]) -> dict:
    return {"team": team, "statistics": [{"type": k, "value": v} for k, v in values.items()]}


def poll(fixture: int, minute: int, sides: list[dict] | None, *, failed: bool = False, modified: dt.datetime | None = None):
    """One row of the polls table; ``sides`` None or [] gives an empty poll."""
    modified = modified or dt.datetime(2021, 6, 1, 20, 0) + dt.timedelta(minutes=minute)
    errors = '{"requests": "quota used up"}' if failed else "[]"
    response = sides or []
    return (
        f"polls/fixture_{fixture}/match_minute_{minute}.json",
        modified,
        "fixtures/statistics",
        {"fixture": str(fixture)},
        errors,
        len(response),
        {"current": 1, "total": 1},
        response,
    )


def polls_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.POLL)


def message(fixture: int, offset: int, second: int, minute: int, sides: list[dict], *, raw: str | None = None):
    """One row of a statistics stream: value is the JSON record unless ``raw`` is given."""
    value = raw if raw is not None else json.dumps({"minute": minute, "statistics": sides})
    ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)
    return (f"fixture_{fixture}", 0, offset, None, value, ts)


def messages_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.MESSAGE)

"""Fixed schemas of the tables and messages the jobs read.

Reading with a declared schema avoids a sampling pass over the files and
keeps types stable when a file happens to hold only nulls in a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the results master, in file order.
RESULT_COLUMNS = [
    "date",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "tournament",
    "city",
    "country",
    "neutral",
]

RESULTS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.LongType()),
        T.StructField("away_score", T.LongType()),
        T.StructField("tournament", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("neutral", T.BooleanType()),
    ]
)

STAT_ENTRY = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("value", T.StringType())]
)

TEAM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("logo", T.StringType()),
    ]
)

# One side of a statistics response: the team, then its list of statistics.
SIDE_STATS = T.StructType(
    [
        T.StructField("team", TEAM),
        T.StructField("statistics", T.ArrayType(STAT_ENTRY)),
    ]
)

PAGING = T.StructType(
    [T.StructField("current", T.IntegerType()), T.StructField("total", T.IntegerType())]
)

# One statistics poll file: the API envelope around a two-sided response.
POLL = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("get", T.StringType()),
        T.StructField("parameters", T.StructType([T.StructField("fixture", T.StringType())])),
        T.StructField("errors", T.StringType()),
        T.StructField("results", T.IntegerType()),
        T.StructField("paging", PAGING),
        T.StructField("response", T.ArrayType(SIDE_STATS)),
    ]
)

# The envelope of one poll as it is stored in a JSON file (no path or time).
POLL_FILE = T.StructType([f for f in POLL.fields if f.name not in ("path", "modified")])

# One record of a series file and the payload of one statistics message.
MINUTE_RECORD = T.StructType(
    [
        T.StructField("minute", T.IntegerType()),
        T.StructField("statistics", T.ArrayType(SIDE_STATS)),
    ]
)

CATALOG_FIXTURE = T.StructType(
    [
        T.StructField("fixture", T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("referee", T.StringType()),
                T.StructField("timezone", T.StringType()),
                T.StructField("date", T.StringType()),
                T.StructField("timestamp", T.LongType()),
                T.StructField("status", T.StructType(
                    [
                        T.StructField("long", T.StringType()),
                        T.StructField("short", T.StringType()),
                        T.StructField("elapsed", T.IntegerType()),
                    ]
                )),
            ]
        )),
        T.StructField("league", T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("name", T.StringType()),
                T.StructField("country", T.StringType()),
                T.StructField("season", T.IntegerType()),
                T.StructField("round", T.StringType()),
            ]
        )),
        T.StructField("teams", T.StructType(
            [
                T.StructField(side, T.StructType(
                    [
                        T.StructField("id", T.LongType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("winner", T.BooleanType()),
                    ]
                ))
                for side in ("home", "away")
            ]
        )),
        T.StructField("goals", T.StructType(
            [T.StructField("home", T.LongType()), T.StructField("away", T.LongType())]
        )),
    ]
)

# One fetched fixture-list response file.
CATALOG_PAGE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified", T.TimestampType()),
        T.StructField("get", T.StringType()),
        T.StructField("parameters", T.StructType(
            [T.StructField("league", T.StringType()), T.StructField("season", T.StringType())]
        )),
        T.StructField("errors", T.StringType()),
        T.StructField("results", T.IntegerType()),
        T.StructField("paging", PAGING),
        T.StructField("response", T.ArrayType(CATALOG_FIXTURE)),
    ]
)

CATALOG_FILE = T.StructType([f for f in CATALOG_PAGE.fields if f.name not in ("path", "modified")])

# The columns of a message-broker source with key and value as text.
MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The sixteen statistics a side reports, in the order the feed lists them.
STAT_NAMES = [
    "Shots on Goal",
    "Shots off Goal",
    "Total Shots",
    "Blocked Shots",
    "Shots insidebox",
    "Shots outsidebox",
    "Fouls",
    "Corner Kicks",
    "Offsides",
    "Ball Possession",
    "Yellow Cards",
    "Red Cards",
    "Goalkeeper Saves",
    "Total passes",
    "Passes accurate",
    "Passes %",
]

# Statistics reported as percentages such as "52%" rather than counters.
PERCENT_STATS = ["Ball Possession", "Passes %"]


def stat_slug(name: str) -> str:
    """Column-name form of a statistic: lower case, spaces as ``_``, ``%`` as ``pct``."""
    return name.lower().replace("%", "pct").replace(" ", "_")


SIDE_PREFIXES = ["home", "away"]

# The 32 wide columns: every statistic for the home side, then for the away side.
WIDE_COLUMNS = [f"{side}_{stat_slug(n)}" for side in SIDE_PREFIXES for n in STAT_NAMES]

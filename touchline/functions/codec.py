"""Wire format of the finished-results stream.

Each message value is a JSON string literal whose content is one CSV line of
the nine results columns, for example::

    "2021-06-10,Arden,D\\u00fana,1,4,UEFA Euro,Lund,\\"Varno, Upper\\",FALSE"

Fields holding a comma, quote or line break are enclosed in double quotes with
inner quotes doubled, empty fields are nulls and ``neutral`` is TRUE or FALSE.
Encoding and decoding are built-in ``to_csv``/``from_csv``/``to_json``/
``from_json`` expressions, so both stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline import schemas

# The header line of the results CSV files.
RESULTS_HEADER = ",".join(schemas.RESULT_COLUMNS)

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "_bad_line", "mode": "PERMISSIVE"}
_RAW_SCHEMA = ", ".join(f"{c} STRING" for c in schemas.RESULT_COLUMNS) + ", _bad_line STRING"

_INT_PATTERN = r"^[+-]?[0-9]+$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def encode_line(*cols: Column) -> Column:
    """CSV line of the nine results columns, nulls as empty fields."""
    fields = []
    for name, c in zip(schemas.RESULT_COLUMNS, cols):
        if name == "neutral":
            c = F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
        elif name == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        fields.append(c.alias(name))
    return F.to_csv(F.struct(*fields), {**_CSV_OPTIONS, "quoteAll": "false"})


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal."""
    wrapped = F.to_json(F.array(text))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def decode_json_string(value: Column) -> Column:
    """Text of a JSON string literal; null when ``value`` is not one."""
    items = F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")
    is_string = F.ltrim(value).startswith('"')
    return F.when(is_string & (F.size(items) == 1), F.get(items, 0))


def split_line(line: Column) -> Column:
    """Parse one CSV line into a struct of nine text fields plus ``_bad_line``.

    ``_bad_line`` holds the line when it does not have exactly nine fields.
    """
    return F.from_csv(line, _RAW_SCHEMA, _CSV_READ_OPTIONS)


def field_problem(raw: Column) -> Column:
    """True when a non-empty date, score or neutral field is not well formed."""
    bad_date = raw["date"].isNotNull() & (
        ~raw["date"].rlike(_DATE_PATTERN) | raw["date"].try_cast("date").isNull()
    )
    bad_score = F.lit(False)
    for c in ("home_score", "away_score"):
        bad_score = bad_score | (
            raw[c].isNotNull() & (~raw[c].rlike(_INT_PATTERN) | raw[c].try_cast("bigint").isNull())
        )
    bad_neutral = raw["neutral"].isNotNull() & ~raw["neutral"].isin("TRUE", "FALSE")
    return bad_date | bad_score | bad_neutral


def typed_fields(raw: Column) -> list[Column]:
    """The nine results columns, typed as in the master dataset."""
    return [
        raw["date"].try_cast("date").alias("date"),
        raw["home_team"].alias("home_team"),
        raw["away_team"].alias("away_team"),
        raw["home_score"].try_cast("bigint").alias("home_score"),
        raw["away_score"].try_cast("bigint").alias("away_score"),
        raw["tournament"].alias("tournament"),
        raw["city"].alias("city"),
        raw["country"].alias("country"),
        (raw["neutral"] == F.lit("TRUE")).alias("neutral"),
    ]

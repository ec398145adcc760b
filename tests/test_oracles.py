"""Each job with a stored SQL statement returns the statement's rows.

Runs on the smallest scale and on the small odd copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from touchline.jobs import JOBS
from touchline.plans import sql

NAMES = [n for n in sql.names() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_small(spark, small_root, name):
    assert_same_rows(JOBS[name](spark, small_root), small_root, sql.statement(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd_root, name):
    assert_same_rows(JOBS[name](spark, odd_root), odd_root, sql.statement(name))

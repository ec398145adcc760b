"""Properties: decoding a published results message gives the row back."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline import schemas
from touchline.plans import result_messages

# Made-up text with the characters the wire format must survive.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list("ab Zé,\"'ø-\\")), min_size=1, max_size=12),
)
ROWS = st.lists(
    st.tuples(
        st.dates(min_value=dt.date(2021, 6, 11), max_value=dt.date(2026, 12, 31)),
        TEXT,
        TEXT,
        st.one_of(st.none(), st.integers(0, 30)),
        st.one_of(st.none(), st.integers(0, 30)),
        st.just("UEFA Euro"),
        TEXT,
        TEXT,
        st.one_of(st.none(), st.booleans()),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, schemas.RESULTS)
    messages = result_messages.publish_results(df).select(
        "topic",
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        "value",
        F.current_timestamp().alias("timestamp"),
    )
    back = sorted((tuple(r) for r in result_messages.decode_results(messages).drop("partition", "offset").collect()), key=repr)
    assert back == sorted(rows, key=repr)

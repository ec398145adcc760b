"""Per-match state functions for ``applyInPandasWithState``.

Structured Streaming rejects ``lag``, ``row_number`` and other non-time
windows, and a time-window aggregate emits nothing per message. The live
jobs therefore keep, per match, the number of kept messages seen so far and
the history of their deltas, and emit one row per arriving message. Spark
groups the stream by match (one shuffle), hands each group's new rows to the
function as Arrow batches, and checkpoints the state between micro-batches.

Messages of a topic arrive in offset order (a broker guarantees this within
a partition), so a message's arrival number is its rank by offset. A match's
state is a counter and, for the window totals, its history of deltas, both
bounded by the length of a match; ``max_lateness`` trims the history further, and
``closes_after`` ends the state of a match whose messages have stopped.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T

from touchline import schemas

# Ship these functions to executors by value, so executors need no copy of
# the package on their path; they reference only numpy, pandas and values.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows compared at once when summing windows; bounds the working matrix.
CHUNK = 1024

TOTALS_STATE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("history", T.BinaryType())]
)
COUNTER_STATE = T.StructType([T.StructField("seq", T.LongType())])
HIGH_STATE = T.StructType([T.StructField("high", T.TimestampType())])

N_STATS = len(schemas.WIDE_COLUMNS)
# History rows: offset, second, then the 32 deltas.
_WIDTH = 2 + N_STATS


def _until(state, last_second: int, closes_after: int | None) -> None:
    """End the match's state once the stream is ``closes_after`` seconds past its last message."""
    if closes_after is not None:
        state.setTimeoutTimestamp(max((last_second + closes_after) * 1000, state.getCurrentWatermarkMs() + 1))


def _load(blob: bytes | None) -> np.ndarray:
    if not blob:
        return np.empty((0, _WIDTH), dtype=np.int64)
    return np.frombuffer(blob, dtype=np.int64).reshape(-1, _WIDTH)


def window_sums(
    history: np.ndarray,
    offsets: np.ndarray,
    seconds: np.ndarray,
    size: int,
    include_current: bool,
) -> np.ndarray:
    """Sum history deltas in each message's trailing window.

    Inclusive: rows with offset <= o and second in [s - size + 1, s].
    Exclusive: rows with offset < o and second in [s - size, s - 1].
    """
    h_off, h_sec, h_val = history[:, 0], history[:, 1], history[:, 2:]
    out = np.zeros((len(offsets), N_STATS), dtype=np.int64)
    for start in range(0, len(offsets), CHUNK):
        o = offsets[start : start + CHUNK, None]
        s = seconds[start : start + CHUNK, None]
        if include_current:
            mask = (h_off[None, :] <= o) & (h_sec[None, :] >= s - (size - 1)) & (h_sec[None, :] <= s)
        else:
            mask = (h_off[None, :] < o) & (h_sec[None, :] >= s - size) & (h_sec[None, :] <= s - 1)
        out[start : start + CHUNK] = mask.astype(np.int64) @ h_val
    return out


def trailing_totals(size: int, include_current: bool, max_lateness: int | None, closes_after: int | None = None):
    """State function emitting each message's trailing-window totals.

    Rows come out as seq, fixture_id, minute and the 32 totals.

    ``max_lateness`` (seconds) lets the state forget deltas older than the
    newest second minus ``size`` minus that slack; None keeps a match's whole
    history, which is exact for any lateness. ``closes_after`` ends the state of
    a match without messages for so many seconds.
    """
    stat_cols = list(schemas.WIDE_COLUMNS)

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        seq, blob = state.get if state.exists else (0, None)
        history = _load(blob)
        rows = np.column_stack(
            [new["offset"].to_numpy(np.int64), new["second"].to_numpy(np.int64), new[stat_cols].to_numpy(np.int64)]
        )
        history = np.vstack([history, rows])
        sums = window_sums(history, rows[:, 0], rows[:, 1], size, include_current)
        if max_lateness is not None and len(history):
            keep = history[:, 1] >= history[:, 1].max() - size - max_lateness
            history = history[keep]
        n = len(new)
        state.update((seq + n, np.ascontiguousarray(history).tobytes()))
        _until(state, int(new["second"].max()), closes_after)
        out = pd.DataFrame(sums, columns=stat_cols)
        out.insert(0, "minute", new["minute"].to_numpy())
        out.insert(0, "fixture_id", np.int64(key[0]))
        out.insert(0, "seq", np.arange(seq + 1, seq + n + 1, dtype=np.int64))
        yield out

    return fn


def arrival_numbers(closes_after: int | None = None):
    """State function numbering a match's kept messages 1, 2, 3... by offset."""

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        (seq,) = state.get if state.exists else (0,)
        n = len(new)
        state.update((seq + n,))
        _until(state, int(new["second"].max()), closes_after)
        yield pd.DataFrame(
            {
                "fixture_id": np.int64(key[0]),
                "offset": new["offset"].to_numpy(np.int64),
                "seq": np.arange(seq + 1, seq + n + 1, dtype=np.int64),
                "minute": new["minute"].to_numpy(),
            }
        )

    return fn


def late_arrivals(closes_after: int | None = None):
    """State function flagging messages older than an earlier-offset message."""

    def fn(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True).sort_values("offset", kind="stable")
        ts = new["timestamp"].astype("datetime64[us]").to_numpy()
        prior = np.datetime64(state.get[0], "us") if state.exists and state.get[0] is not None else None
        running = np.maximum.accumulate(ts)
        high = np.empty_like(ts)
        high[1:] = running[:-1]
        high[0] = prior if prior is not None else np.datetime64("NaT")
        if prior is not None:
            high = np.maximum(high, prior)
        late = ~np.isnat(high) & (ts < high)
        top = running[-1] if prior is None else max(running[-1], prior)
        state.update((pd.Timestamp(top).to_pydatetime(),))
        _until(state, int(top.astype("datetime64[s]").astype(np.int64)), closes_after)
        yield pd.DataFrame(
            {
                "fixture_id": np.int64(key[0]),
                "offset": new["offset"].to_numpy(np.int64)[late],
                "timestamp": new["timestamp"].to_numpy()[late],
                "behind": (high[late] - ts[late]).astype("timedelta64[us]").astype(np.int64),
            }
        )

    return fn

"""Periodic runs of words, found in tiles whose width doubles with the period.

A run is a stretch that repeats its first ``period`` words at least three times.
Periods are searched by octave. For those from ``width`` to twice ``width``, each
document is cut into tiles that overlap: one around every ``width``-th word, its
boundary. A tile is solved on its own. The Z-functions at its boundary tell how far
the words to the right and to the left recur one period later, which gives a fragment
of each run that passes through. Fragments are then shuffled by document and period,
where those that meet are stitched into whole runs.

The widest tiles span most of their document, so tiles are cut where the text is
read: only fragments and the texts that have some are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import textarrays as ta
from touchline.llm.storage import stored

REPEATS = 3
RUN_WORDS = 24

_RUNS = T.ArrayType(T.StructType().add("start", "long").add("length", "long").add("period", "long"))
_FRAGMENTS = T.ArrayType(T.StructType().add("period", "long").add("begin", "long").add("end", "long"))
_FRAGMENT = pa.struct([("period", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])


def _z(words: ta.Recurrences, at: np.ndarray, period: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """Z-function at the boundaries: how many words from ``at`` on recur ``period`` later.

    ``step`` is 1 to look to the right and -1 to look to the left. Values stop at
    ``limit``; they are found by bisection.
    """
    z = np.zeros_like(at)
    for bit in range(int(limit.max(initial=0)).bit_length() - 1, -1, -1):
        more = np.minimum(1 << bit, limit - z)
        begin = at + z if step > 0 else at - z - more
        z += np.where(words.same(begin, begin + period, more), more, 0)
    return z


def _least_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of each number up to ``limit``."""
    least = np.maximum(np.arange(limit + 1), 1)
    for prime in range(2, int(limit**0.5) + 1):
        if least[prime] == prime:
            multiples = least[prime * prime :: prime]
            np.minimum(multiples, prime, out=multiples)
    return least


def _repeats_a_part(words: ta.Recurrences, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` on are themselves a repeated shorter part."""
    found = np.zeros(len(at), bool)
    least = _least_factors(int(period.max(initial=1)))
    rest = period
    while (rest > 1).any():
        part = np.where(rest > 1, period // least[rest], period)
        found |= (part < period) & words.same(at, at + part, period - part)
        rest = rest // least[rest]
    return found


def _solve(words: ta.Recurrences, firsts: np.ndarray, width: int, narrowest: bool):
    """Fragments of one octave: document, period, and the words from ``begin`` to ``end`` that recur."""
    windows = words.windows(width)
    tiles = -(-len(windows) // width)
    padded = np.zeros((tiles + 1) * width, np.uint64)
    padded[: len(windows)] = windows
    boundary = padded[: tiles * width : width]
    tile, later = np.nonzero(boundary[:, None] == padded[width:].reshape(tiles, width))
    at, period = [tile * width], [later + width]
    for short in range(1, width) if narrowest else ():
        tile = np.flatnonzero(boundary == padded[short : short + tiles * width : width])
        at.append(tile * width)
        period.append(np.full(len(tile), short))
    at, period = np.concatenate(at), np.concatenate(period)
    of = np.searchsorted(firsts, at, side="right") - 1
    inside = at + period + width <= firsts[np.minimum(of + 1, len(firsts) - 1)]
    at, period, of = at[inside], period[inside], of[inside]
    smallest = ~_repeats_a_part(words, at, period)
    at, period, of = at[smallest], period[smallest], of[smallest]
    right = _z(words, at, period, np.minimum(2 * width, firsts[of + 1] - period - at), 1)
    left = _z(words, at, period, np.minimum(width, at - firsts[of]), -1)
    return of, period, at - left - firsts[of], at + right - firsts[of]


def _fragments(run_words: int, with_text: bool):
    narrowest = 1 << (max(run_words // REPEATS, 1).bit_length() - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                starts, ends, firsts = ta.word_spans(data, offsets, ta.NOT_SPACE)
                words = ta.Recurrences(ta.span_hashes(data, starts, ends))
                longest = int(np.diff(firsts).max(initial=0))
                found, width = [(np.zeros(0, np.int64),) * 4], narrowest
                while REPEATS * width <= longest:
                    found.append(_solve(words, firsts, width, width == narrowest))
                    width *= 2
                of, *fields = (np.concatenate(f) for f in zip(*found))
                order = np.argsort(of, kind="stable")
                bounds = np.searchsorted(of[order], np.arange(len(rows) + 1))
                values = pa.StructArray.from_arrays([pa.array(f[order]) for f in fields], fields=list(_FRAGMENT))
                fragments = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
                # A text without fragments is done here; only the others travel on.
                periodic = np.diff(bounds) > 0
                plain = ta.joined_words(data, starts, ends, firsts, ~np.repeat(periodic, np.diff(firsts)))
                kept = pa.array([None if p else _result(t, with_text) for p, t in zip(periodic, plain)], pa.string())
                texts = rows.column("text").take(pa.array(np.arange(len(rows)), mask=~periodic))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), texts, kept, fragments], ["doc_id", "text", "kept", "fragments"])

    return find


def _result(text: bytes, with_text: bool) -> str:
    return text.decode() if with_text else hashlib.sha256(text).hexdigest()


def _collapse(with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                starts, ends, firsts = ta.word_spans(data, offsets, ta.NOT_SPACE)
                row, runs = ta.listed(rows.column("runs"))
                begin = firsts[row] + runs["start"]
                gone = ta.covered(len(starts), begin + runs["period"], begin + runs["length"])
                cut = ta.joined_words(data, starts, ends, firsts, ~gone)
                kept = [t if t is not None else _result(c, with_text) for t, c in zip(rows.column("kept").to_pylist(), cut)]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("runs"), pa.array(kept, pa.string())], ["doc_id", "runs", "kept"])

    return cut


def _stitched(fragments: DataFrame) -> DataFrame:
    """Join the fragments of a row and period that touch or overlap."""
    before = Window.partitionBy("row", "period").orderBy("begin", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("begin") <= reached, 0).otherwise(1)
    stretch = fragments.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    whole = stretch.groupBy("row", "period", "stretch").agg(F.min("begin").alias("start"), F.max("end").alias("end"))
    return whole.select("row", "start", (F.col("end") - F.col("start") + F.col("period")).alias("length"), "period")


def collapse_runs(docs: DataFrame, run_words: int = RUN_WORDS, digest: bool = False) -> DataFrame:
    """Find the periodic runs of every text and keep each run's first period only.

    A run is a stretch of at least ``run_words`` words and three periods, in which
    words one period apart are equal and which no neighbouring word extends; its
    period is the smallest that it has. Returns for every row ``doc_id``, ``runs``
    (start word, length and period in words, by start and then period; empty if none)
    and ``kept``: the text's words without those that a run holds after its first
    period, joined by single spaces, or with ``digest`` their SHA-256. Words are runs
    without ASCII white space.

    Null and empty texts have no runs and keep nothing. Rows are judged alone, also
    those with a null or repeated id. Other columns are ignored. Memory is
    proportional to the longest text.
    """
    found = docs.select("doc_id", "text").mapInArrow(
        _fragments(run_words, not digest),
        docs.select("doc_id").schema.add("text", "string").add("kept", "string").add("fragments", _FRAGMENTS),
    )
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "run-fragments")
    runs = _stitched(found.select("row", F.inline("fragments")))
    runs = runs.where((F.col("length") >= run_words) & (F.col("length") >= REPEATS * F.col("period")))
    listed = runs.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    in_order = F.transform("runs", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    whole = found.drop("fragments").join(listed, "row", "left").withColumn("runs", F.coalesce(in_order, F.array().cast(_RUNS)))
    return whole.select("doc_id", "text", "kept", "runs").mapInArrow(
        _collapse(not digest), docs.select("doc_id").schema.add("runs", _RUNS).add("kept", "string")
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's most often repeated run, with digests of all runs and of what is kept.

    The run is that of the greatest length over period; of equals, that with the
    smallest start, then period. Its columns are null if there is none. Doubles tell
    any two such quotients apart in texts of up to 60 million words.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = collapse_runs(docs, digest=True).withColumn("best", best)
    start, period, length = -F.col("best.start"), -F.col("best.period"), F.col("best.length")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.col("kept").alias("collapsed_sha256"),
    )

"""Benchmark decontamination by winnowed fingerprints.

Winnowing keeps, of every run of consecutive k-grams, the one with the smallest
hash. Any span that a document shares with a benchmark item and that is at least
as long as a window then has a kept k-gram in common, so an equi-join on the kept
ones finds every candidate. Hits are extended to whole windows, whose words must
match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import textarrays as ta
from touchline.llm.storage import stored

WINDOW_WORDS = 13

_WINDOWS = T.ArrayType(T.StructType().add("start", "long").add("span", "long").add("window", "string"))


def _gram_width(span: int) -> int:
    """Words in a k-gram for shared spans of ``span`` words: under half of them."""
    return max(1, min(5, (span + 1) // 2))


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data = ta.lower_ascii(data)
    return data, *ta.word_spans(data, offsets, ta.ALPHANUMERIC)


def winnow(hashes: np.ndarray, firsts: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the k-grams kept for shared spans of ``span`` words.

    ``hashes`` are the word hashes of all documents, ``firsts`` their first words.
    All k-grams that tie for the smallest hash of a window are kept.
    """
    k = _gram_width(span)
    grams = ta.rolling(hashes, k)
    starts, _ = ta.window_starts(firsts, span)
    if not len(starts):
        return starts, grams[:0]
    least = ta.sliding(grams, span - k + 1)
    # A k-gram is kept if it equals the least of any window that holds it.
    highest = np.zeros(len(grams) + span - k, np.uint64)
    highest[starts + span - k] = least[starts]
    kept = np.flatnonzero(ta.sliding(highest, span - k + 1, np.maximum) == grams)
    return kept, grams[kept] ^ np.uint64(span)


def _prints_of_documents(spans: list[int]):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                data, starts, ends, firsts = _words(data, offsets)
                hashes = ta.span_hashes(data, starts, ends)
                for span in spans:
                    at, prints = winnow(hashes, firsts, span)
                    of = np.searchsorted(firsts, at, side="right") - 1
                    columns = [rows.column("doc_id").take(pa.array(of)), prints.view(np.int64), at - firsts[of], np.full(len(at), span)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "print", "position", "span"])

    return find


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int, span: int) -> str:
    return " ".join(data[a:b].tobytes().decode() for a, b in zip(starts[first : first + span], ends[first : first + span]))


def _windows_of_items(span: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                data, starts, ends, firsts = _words(data, offsets)
                hashes, found = ta.span_hashes(data, starts, ends), []
                for item, a, b in zip(rows.column("item_id").to_pylist(), firsts[:-1], firsts[1:]):
                    width = int(min(span, b - a))
                    for at in range(a, b - width + 1) if width else ():
                        _, prints = winnow(hashes[at : at + width], np.array([0, width]), width)
                        words = _joined_words(data, starts, ends, at, width)
                        found.append((item, words, width, int(prints[:1].view(np.int64)[0])))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["item_id", "window", "span", "print"])

    return find


def benchmark_windows(benchmark: DataFrame, span: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of all benchmark items: ``window``, ``span``, ``print``, ``items``.

    A window is ``span`` consecutive words, or the whole of an item with fewer.
    ``items`` lists the ids, as text, of all items that hold it. Items without
    words or without an id have no windows.
    """
    rows = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("string"), "text")
    windows = rows.mapInArrow(_windows_of_items(span), "item_id string, window string, span bigint, print bigint")
    return windows.groupBy("window", "span", "print").agg(F.collect_set("item_id").alias("items"))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows around a document's hits, with the number of its words."""
    for batch in batches:
        for rows, data, offsets in ta.slices(batch, "text"):
            data, starts, ends, firsts = _words(data, offsets)
            windows = []
            for hits, a, b in zip(rows.column("hits"), firsts[:-1], firsts[1:]):
                near = {
                    (at, hit["span"])
                    for hit in hits.as_py() or ()
                    for at in range(
                        max(0, hit["position"] - hit["span"] + _gram_width(hit["span"])), min(hit["position"], b - a - hit["span"]) + 1
                    )
                }
                windows.append([{"start": at, "span": n, "window": _joined_words(data, starts, ends, a + at, n)} for at, n in sorted(near)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("span", pa.int64()), ("window", pa.string())]))
            columns = [rows.column("doc_id"), pa.array(np.diff(firsts)), pa.array(windows, kind)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "windows"])


def _covered(spans: Column) -> Column:
    """Positions that a list of (start, span) covers, overlaps counted once."""
    zero = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("words"))
    return F.aggregate(
        F.sort_array(spans),
        zero,
        lambda done, x: F.struct(
            F.greatest(done["end"], x["start"] + x["span"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), x["start"] + x["span"] - F.greatest(done["end"], x["start"]))).alias("words"),
        ),
        lambda done: done["words"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, span: int = WINDOW_WORDS, least_share: float = 0.05) -> DataFrame:
    """Words of each document that lie in a window it shares with a benchmark item.

    Words are runs of letters and digits, ASCII letters in lower case. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside shared windows), ``items``
    (ids, as sorted text, of the items with shared windows) and ``contaminated``:
    whether any word is hit and hits make up at least ``least_share`` of all.

    Null and empty texts have no words. Rows with the same id are one document in
    the result if their texts have as many words. Other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark, span), "benchmark-windows")
    spans = sorted(r[0] for r in windows.select("span").distinct().collect())  # at most `span` numbers
    texts = docs.select("doc_id", "text")
    prints = texts.mapInArrow(_prints_of_documents(spans), texts.select("doc_id").schema.add("print", "long").add("position", "long").add("span", "long"))
    hits = prints.join(windows.select("print", "span").distinct(), ["print", "span"], "left_semi")
    hits = hits.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("position", "span")).alias("hits"))
    hits = stored(hits, "benchmark-hits")

    # The number of documents with hits grows with the corpus, so it is never broadcast.
    near = texts.join(hits.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "hits")
    found = near.mapInArrow(_extend, texts.select("doc_id").schema.add("n_words", "long").add("windows", _WINDOWS))
    each = found.select("doc_id", "n_words", F.explode_outer("windows").alias("w")).select("doc_id", "n_words", "w.*")
    shared = each.join(windows.select("window", "items"), "window", "left")
    per = shared.groupBy("doc_id", "n_words").agg(
        F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "span"))).alias("spans"), F.collect_set("items").alias("items")
    )
    hit = _covered(F.col("spans"))
    return per.select("doc_id", "n_words", hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(least_share))
    )

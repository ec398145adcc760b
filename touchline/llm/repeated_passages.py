"""Repeated passages by compaction of a de Bruijn graph over words.

Every run of ``window`` consecutive words is an edge of the graph, from the node
of its first words to that of its last. Edges that follow each other in a text
and share their smallest k-gram form a path. Equal paths of many documents
compact into one row, and a path seen in an earlier document is repeated as a
whole, wherever it occurs. Only where paths with the same smallest k-gram
differ does the graph branch; there, and only there, the texts are read again at
the paths' source coordinates and edges are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import textarrays as ta
from touchline.llm.storage import stored

WINDOW_WORDS = 50
GRAM_WORDS = 8

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("edges", pa.int64())]))


def _edges(data: np.ndarray, offsets: np.ndarray, window: int):
    """Word hashes, first words, and for each edge its start, document and smallest k-gram."""
    starts, ends, firsts = ta.word_spans(data, offsets, ta.NOT_SPACE)
    hashes = ta.span_hashes(data, starts, ends)
    at, of = ta.window_starts(firsts, window)
    k = min(GRAM_WORDS, window)
    least = ta.sliding(ta.rolling(hashes, k), window - k + 1)
    return hashes, firsts, at, of, least[at]


def _paths(window: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                hashes, firsts, at, of, least = _edges(data, offsets, window)
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (least[1:] != least[:-1]) | (of[1:] != of[:-1])
                heads = np.flatnonzero(new)
                count = np.diff(np.append(heads, len(at)))
                begin, of = at[heads], of[heads]
                path = ta.run_hashes(hashes, begin, begin + count + window - 1)
                columns = [least[heads].view(np.int64), path.view(np.int64), rows.column("doc_id").take(pa.array(of)), begin - firsts[of], count]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "path", "doc_id", "start", "edges"])

    return find


def _single_edges(window: int):
    """The edges of the listed paths, one row each."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                hashes, firsts, at, of, least = _edges(data, offsets, window)
                if not len(at):
                    continue
                row, spans = ta.listed(rows.column("paths"))
                begin = firsts[row] + spans["start"]
                wanted = ta.covered(len(hashes), begin, begin + spans["edges"])[at]
                at, of, least = at[wanted], of[wanted], least[wanted]
                edge = ta.rolling(hashes, window)[at]
                columns = [least.view(np.int64), edge.view(np.int64), rows.column("doc_id").take(pa.array(of)), at - firsts[of]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "edge", "doc_id", "start"])

    return find


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Edges that also start in a document with a smaller id: ``doc_id``, ``start``, ``edges``.

    A row stands for ``edges`` consecutive windows of ``window`` words from word
    ``start`` on.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    paths = stored(texts.mapInArrow(_paths(window), "gram bigint, path bigint, doc_id bigint, start bigint, edges bigint"), "passage-paths")
    # Equal edges have the same smallest k-gram: one that a single document holds can't repeat.
    shared = paths.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("gram")
    paths = stored(paths.join(shared, "gram", "left_semi"), "passage-shared")

    compact = paths.groupBy("gram", "path", "edges").agg(F.min("doc_id").alias("first_doc"))
    placed = paths.join(compact, ["gram", "path", "edges"])
    whole = placed.where(F.col("doc_id") > F.col("first_doc")).select("doc_id", "start", "edges")

    branching = compact.groupBy("gram").agg(F.count("*").alias("paths")).where("paths > 1").select("gram")
    unsure = placed.where(F.col("doc_id") == F.col("first_doc")).join(branching, "gram", "left_semi")
    unsure = unsure.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "edges")).alias("paths"))
    read = texts.join(unsure, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "paths")
    single = stored(read.mapInArrow(_single_edges(window), "gram bigint, edge bigint, doc_id bigint, start bigint"), "passage-edges")
    least = single.groupBy("gram", "edge").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    later = single.join(least.where("first_doc < last_doc"), ["gram", "edge"]).where(F.col("doc_id") > F.col("first_doc"))
    return whole.unionByName(later.select("doc_id", "start", F.lit(1).cast("bigint").alias("edges")))


def _keep(window: int, with_text: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                starts, ends, firsts = ta.word_spans(data, offsets, ta.NOT_SPACE)
                row, spans = ta.listed(rows.column("spans"))
                begin = firsts[row] + spans["start"]
                removed = ta.covered(len(starts), begin, begin + spans["edges"] + window - 1)
                sums = np.concatenate(([0], np.cumsum(removed)))
                kept = np.flatnonzero(~removed)
                # Each kept word keeps the byte after it, as a space, unless it is the last.
                of = np.searchsorted(firsts, kept, side="right")
                followed = np.zeros(len(kept), bool)
                followed[:-1] = of[1:] == of[:-1]
                spaced = np.append(data, np.uint8(0x20))
                spaced[ends[kept[followed]]] = 0x20
                stays = ta.covered(len(data), starts[kept], ends[kept] + followed)
                bounds = np.concatenate(([0], np.cumsum(stays)))[offsets]
                text = spaced[:-1][stays].tobytes()
                parts = [text[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                if with_text:
                    result = pa.array([p.decode() for p in parts], pa.string())
                else:
                    result = pa.array([hashlib.sha256(p).hexdigest() for p in parts], pa.string())
                columns = [rows.column("doc_id"), pa.array(np.diff(firsts)), pa.array(np.diff(sums[firsts])), result]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return cut


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, digest: bool = False) -> DataFrame:
    """Cut each passage of ``window`` words or more that an earlier document also has.

    A word goes if any window over it also starts in a document with a smaller
    id; windows are judged on the texts as given. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``: the words left, joined by single spaces, or with
    ``digest`` their SHA-256. Words are runs without ASCII white space.

    Null and empty texts have no words. A text without an id is kept whole and
    makes no other lose words. Rows with the same id don't repeat each other.
    Other columns are ignored. Memory is proportional to the longest text.
    """
    spans = repeated_spans(docs, window).groupBy(F.col("doc_id").alias("_id"))
    spans = spans.agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
    texts = docs.select("doc_id", "text").join(spans, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "spans")
    return texts.mapInArrow(_keep(window, not digest), texts.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string"))

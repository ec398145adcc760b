"""Ranked lexical search by dense multiplication of tiles.

The terms of all items form a compact vocabulary. Documents become rows of impacts
over it, items columns of weights, and their product holds every score. It is formed
tile by tile in doubles: a tile has so few terms that no partial sum reaches 2**53,
so partial sums are whole numbers without rounding and add up exactly. Each task
keeps the best documents of every item over all its tiles, with equal scores ordered
by id, and only these are shuffled.

Items are the stated query set. They are taken in blocks of bounded size, each of
which reads all documents once; a few hundred items are one block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.llm import textarrays as ta
from touchline.llm.storage import stored

# Distinct terms, counted for each item, that are sent to the executors at once.
BLOCK_TERMS = 2_000_000
# Documents, terms and items of a tile.
TILE_DOCS, TILE_TERMS, TILE_ITEMS = 1024, 4096, 256
# No impact is above this, so a tile's weights for one item may add up to MOST_WEIGHT.
MOST_IMPACT = 1_000_000
MOST_WEIGHT = 2**53 // MOST_IMPACT


class ItemTile(NamedTuple):
    """Up to ``TILE_ITEMS`` items: their positions, and weights by term and item."""

    items: np.ndarray
    term: np.ndarray
    item: np.ndarray
    weight: np.ndarray


def _places(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``values`` of those that ``ordered`` holds, and their places there."""
    if not len(ordered):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    held = np.flatnonzero(ordered[at] == values)
    return held, at[held]


def _terms(id_column: str, vocabulary=None):
    """Each text's number of terms, with its distinct terms and their counts.

    With a broadcast ``vocabulary`` of sorted hashes, only those terms are listed, by position.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                data = ta.lower_ascii(data)
                starts, ends, firsts = ta.word_spans(data, offsets, ta.ALPHANUMERIC)
                terms = ta.span_hashes(data, starts, ends)
                of = np.repeat(np.arange(len(rows)), np.diff(firsts))
                if vocabulary is None:
                    known, terms = np.unique(terms, return_inverse=True)
                else:
                    known = vocabulary.value
                    held, terms = _places(known, terms)
                    of = of[held]
                pairs, counts = np.unique(of * max(len(known), 1) + terms, return_counts=True)
                of, terms = np.divmod(pairs, max(len(known), 1))
                listed = terms if vocabulary is not None else known[terms].view(np.int64)
                bounds = pa.array(np.searchsorted(of, np.arange(len(rows) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (listed, counts)]
                yield pa.RecordBatch.from_arrays([rows.column(id_column), pa.array(np.diff(firsts)), *lists], [id_column, "n", "terms", "counts"])

    return find


def _term_lists(texts: DataFrame, id_column: str, vocabulary=None) -> DataFrame:
    numbers = T.ArrayType(T.LongType())
    schema = texts.select(id_column).schema.add("n", "long").add("terms", numbers).add("counts", numbers)
    return texts.select(id_column, "text").mapInArrow(_terms(id_column, vocabulary), schema)


def _item_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[ItemTile]:
    tiles = []
    for first in range(0, int(item.max(initial=-1)) + 1, TILE_ITEMS):
        inside = np.flatnonzero((item >= first) & (item < first + TILE_ITEMS) & (weight > 0))
        inside = inside[np.argsort(term[inside], kind="stable")]
        items = np.arange(first, min(first + TILE_ITEMS, int(item.max()) + 1))
        tiles.append(ItemTile(items, term[inside], item[inside] - first, weight[inside]))
    return tiles


def _scores(tile: ItemTile, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int) -> np.ndarray:
    """Whole scores of ``docs`` documents for the tile's items."""
    scores = np.zeros((docs, len(tile.items)), np.int64)
    terms, column = np.unique(tile.term, return_inverse=True)
    most = np.zeros(len(terms), np.int64)
    np.maximum.at(most, column, tile.weight)
    held, at = _places(terms, term)
    doc, impact = doc[held], impact[held]
    # Terms of half the bound or more stand alone; the others fill tiles up to the bound.
    alone = most >= MOST_WEIGHT // 2
    filled = np.cumsum(np.where(alone, 0, most)) // (MOST_WEIGHT // 2)
    group = filled * (len(terms) // TILE_TERMS + 1) + np.arange(len(terms)) // TILE_TERMS
    for g in np.unique(group[~alone]):
        inside = (group == g) & ~alone
        place = np.cumsum(inside) - 1
        impacts = np.zeros((docs, int(inside.sum())))
        weights = np.zeros((impacts.shape[1], len(tile.items)))
        chosen = inside[at]
        impacts[doc[chosen], place[at[chosen]]] = impact[chosen]
        chosen = inside[column]
        weights[place[column[chosen]], tile.item[chosen]] = tile.weight[chosen]
        scores += (impacts @ weights).astype(np.int64)
    for t in np.flatnonzero(alone):
        of, by = at == t, column == t
        scores[np.ix_(doc[of], tile.item[by])] += impact[of][:, None] * tile.weight[by]
    return scores


class _Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.score, self.place = (np.zeros(0, np.int64) for _ in range(3))
        self.ids: pa.Array | None = None

    def add(self, items: np.ndarray, scores: np.ndarray, ids: pa.Array) -> None:
        # Scores equal to the k-th best stay in, so that ids can decide between them.
        doc, column = np.nonzero(scores >= self.least[items])
        if not len(doc):
            return
        item = np.concatenate((self.item, items[column]))
        score = np.concatenate((self.score, scores[doc, column]))
        new = ids.take(pa.array(doc))
        ids = new if self.ids is None else pa.concat_arrays([self.ids, new])
        order = np.lexsort((ids.to_numpy(zero_copy_only=False), -score, item))
        item, score = item[order], score[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.least[item[last]] = score[last]
        top = rank < self.k
        self.item, self.score, self.ids = item[top], score[top], ids.take(pa.array(order[top]))


def _ranked(tiles, item_ids, k: int, documents: int, words: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(item_ids.value), k)
        for batch in batches:
            for first in range(0, len(batch), TILE_DOCS):
                docs = batch.slice(first, TILE_DOCS)
                lengths = docs.column("n").to_numpy()
                doc = np.repeat(np.arange(len(docs)), docs.column("terms").value_lengths().to_numpy())
                term, count = (docs.column(c).flatten().to_numpy() for c in ("terms", "counts"))
                norm = 75 + 25 * lengths * documents // words
                impact = 1000 * MOST_IMPACT * count // (1000 * count + 12 * norm[doc])
                for tile in tiles.value:
                    best.add(tile.items, _scores(tile, doc, term, impact, len(docs)), docs.column("doc_id"))
        if len(best.item):
            yield pa.RecordBatch.from_arrays([pa.array(best.item), item_ids.value.take(pa.array(best.item)), best.ids, pa.array(best.score)], ["item", "item_id", "doc_id", "score"])

    return rank


def _search_block(docs: DataFrame, block: pa.Table, items: DataFrame, k: int) -> DataFrame:
    """Rank all documents for the items of one block, given by item row, term and count."""
    context = docs.sparkSession.sparkContext
    vocabulary, term = np.unique(block.column("term").to_numpy().view(np.uint64), return_inverse=True)
    rows, first, item = np.unique(block.column("row").to_numpy(), return_index=True, return_inverse=True)
    item_ids = block.column("item_id").combine_chunks().take(pa.array(first))
    found = stored(_term_lists(docs, "doc_id", context.broadcast(vocabulary)).where("n > 0"), "search-terms")
    total = found.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    # One row for each term of the block.
    held = found.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency[held.column("term").to_numpy()] = held.column("count").to_numpy()
    worth = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * f + 1))) for f in frequency.tolist()], np.int64)
    tiles = _item_tiles(item, term, worth[term] * block.column("count").to_numpy())
    ranked = _ranked(context.broadcast(tiles), context.broadcast(item_ids), k, total.documents, total.words or 1)
    schema = T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"], docs.schema["doc_id"], T.StructField("score", T.LongType())])
    candidates = found.where(F.size("terms") > 0).mapInArrow(ranked, schema)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` documents that score highest for each item, of those that score above 0.

    Terms are runs of ASCII letters and digits and of non-ASCII characters, with A-Z
    in lower case. With ``N`` documents that have terms and ``L`` terms in them, a
    term in ``df`` documents weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A
    document of ``n`` terms that holds it ``tf`` times gains, for each time the item
    holds it, that weight times ``10**9 tf / (1000 tf + 12 m)`` rounded down, where
    ``m`` is 75 plus ``25 n N / L`` rounded down.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores rank
    by ``doc_id``. Null and empty texts have no terms and are never found. Every row
    of ``items`` is ranked for itself, also one with a null or repeated id; documents
    without an id are left out, and those with the same id stand side by side. Other
    columns are ignored. ``doc_id`` is a number.
    """
    rows = items.select("item_id", "text").withColumn("row", F.monotonically_increasing_id())
    rows = stored(rows, "search-items")
    listed = _term_lists(rows, "row").select("row", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    terms = stored(listed.join(rows.select("row", "item_id"), "row").select("row", "item_id", F.col("t.terms").alias("term"), F.col("t.counts").alias("count")), "search-item-terms")
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    blocks = 1 + terms.count() // block_terms
    found = [_search_block(docs, terms.where(F.pmod(F.hash("row"), F.lit(blocks)) == b).toArrow(), items, k) for b in range(blocks)]
    return reduce(DataFrame.unionByName, found)

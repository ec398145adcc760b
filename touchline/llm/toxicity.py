"""Toxic passages by maximum-scoring segments of token log-odds.

Each word's log-odds between toxic and clean documents are estimated with a
Dirichlet prior drawn from all labelled documents. In a text, words with known
positive odds add to a segment and the others cost a little; one linear scan
finds every maximal segment. The best segment's score is set against what
clean texts of that length reach by chance, which follows an extreme-value
distribution, and that gives the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import textarrays as ta
from touchline.llm.storage import stored

# Weight of the prior, in documents. A word is known as toxic if its log-odds,
# less so many standard errors, are still above the least odds.
PRIOR_DOCUMENTS = 100.0
CERTAINTY = 1.64
LEAST_ODDS = 1.0
# A word that no clean document has counts as if so many had it, however small its
# prior is among many labels: its odds and their error then stay finite.
UNSEEN_DOCUMENTS = 0.5
# Known words that every task holds. The others stay in a table, and texts are joined with it.
HELD_WORDS = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """Known words as sorted hashes with their log-odds, and the null statistics.

    ``rest`` has the known words beyond ``HELD_WORDS`` as ``word`` and ``odds``, or is
    None if there are none.

    ``cost`` is what any other word takes from a segment, ``decay`` is the rate at
    which high scores of clean segments grow rare, and ``prior`` is the share of
    toxic documents.
    """

    words: np.ndarray
    odds: np.ndarray
    cost: float
    decay: float
    prior: float
    rest: DataFrame | None = None


def _hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words as signed integers, their starts and ends, documents' first words."""
    data = ta.lower_ascii(data)
    starts, ends, firsts = ta.word_spans(data, offsets, ta.ALPHANUMERIC)
    return ta.span_hashes(data, starts, ends).view(np.int64), starts, ends, firsts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and uses of each word by label, combined for each slice of text.

    A row with a null word holds the slice's totals.
    """
    for batch in batches:
        for rows, data, offsets in ta.slices(batch, "text", 8 << 20):
            toxic = rows.column("toxic").to_numpy(zero_copy_only=False) == 1
            hashes, _, _, firsts = _hashed_words(data, offsets)
            of = np.repeat(np.arange(len(toxic)), np.diff(firsts))
            order = np.lexsort((of, hashes))
            hashes, of = hashes[order], of[order]
            new_word = np.ones(len(hashes), bool)
            new_word[1:] = hashes[1:] != hashes[:-1]
            new_document = new_word.copy()
            new_document[1:] |= of[1:] != of[:-1]
            at, bad = np.flatnonzero(new_word), toxic[of]
            totals = [toxic.sum(), (~toxic).sum(), bad.sum(), (~bad).sum()]
            columns = [pa.array(np.append(hashes[at], 0), mask=np.append(np.zeros(len(at), bool), True))]
            for counted, total in zip((new_document & bad, new_document & ~bad, bad, ~bad), totals):
                sums = np.add.reduceat(counted.astype(np.int64), at) if len(at) else at
                columns.append(pa.array(np.append(sums, total).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["word", *COUNTS])


COUNTS = ("toxic_docs", "clean_docs", "toxic_uses", "clean_uses")


def fit(labelled: DataFrame, held_words: int = HELD_WORDS) -> ToxicityModel:
    """Estimate the word log-odds from every row of ``labelled``.

    ``labelled`` has ``text`` and ``toxic`` (1 or 0; rows with a null label are
    left out, a null text has no words). All words with surely positive odds are
    known to the model; ``held_words`` only decides where they are kept, the surest
    in memory. Without such words, a text's score is the share of toxic labels,
    divided by one more than its words.
    """
    rows = labelled.where(F.col("toxic").isNotNull()).select("text", "toxic")
    counts = rows.mapInArrow(_count_words, "word bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))
    counts = counts.groupBy("word").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # Words of clean documents alone can't have positive odds.
    counts = stored(counts.where((F.col("toxic_docs") > 0) | F.col("word").isNull()), "toxic-words")
    toxic, clean, toxic_words, clean_words = counts.where("word is null").select(*COUNTS).first() or (0, 0, 0, 0)

    a, b = F.col("toxic_docs"), F.col("clean_docs")
    prior = (a + b) * (PRIOR_DOCUMENTS / max(1, toxic + clean))
    rest = PRIOR_DOCUMENTS + 1
    seen = F.greatest(b + prior, F.lit(UNSEEN_DOCUMENTS))
    odds = F.log((a + prior) / (toxic + rest - a)) - F.log(seen / (clean + rest - b))
    error = F.sqrt(1 / (a + prior) + 1 / seen)
    known = counts.where(F.col("word").isNotNull()).select(
        "word", "toxic_uses", "clean_uses", odds.alias("odds"), (odds - CERTAINTY * error).alias("surely")
    )
    known = known.where(F.col("surely") > LEAST_ODDS)
    # Chance levels need the words' uses by odds only: a few thousand steps, however many words.
    levels = known.groupBy(F.round("odds", 3).alias("odds")).agg(
        F.count("*").alias("words"), F.sum("toxic_uses").alias("toxic_uses"), F.sum("clean_uses").alias("clean_uses")
    ).toPandas().sort_values("odds")
    words = int(levels["words"].sum())
    # Chance that a word is a known one, with half a use added on either side.
    in_toxic = (levels["toxic_uses"].sum() + 0.5) / (toxic_words + 1)
    in_clean = (levels["clean_uses"].sum() + 0.5) / (clean_words + 1)
    cost = max(1e-4, math.log((1 - min(in_clean, 0.4)) / (1 - min(max(in_toxic, in_clean), 0.5))))
    uses = levels["clean_uses"].to_numpy(float) + 0.5 * levels["words"].to_numpy(float) / max(1, words)
    decay = _decay(levels["odds"].to_numpy(float), uses / (clean_words + 1), cost)

    held = known.select("word", "odds", "surely").orderBy(F.col("surely").desc(), "word").limit(held_words).toPandas()
    others = None
    if words > len(held):
        last = held.iloc[-1]
        after = (F.col("surely") < float(last["surely"])) | ((F.col("surely") == float(last["surely"])) & (F.col("word") > int(last["word"])))
        others = stored(known.where(after).select("word", "odds"), "toxic-words-rest")
    held = held.sort_values("word")
    share = (toxic + 0.5) / (toxic + clean + 1)
    return ToxicityModel(held["word"].to_numpy(np.int64), held["odds"].to_numpy(float), cost, decay, share, others)


def _decay(weights: np.ndarray, chances: np.ndarray, cost: float) -> float:
    """Positive root of the moment equation of one clean word's score, by bisection."""
    if not len(weights):
        return 1.0
    others = 1 - chances.sum()
    low, high = 0.0, 1.0
    moment = lambda rate: (chances * np.exp(np.minimum(rate * weights, 600))).sum() + others * math.exp(-rate * cost)
    while moment(high) < 1 and high < 1e3:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if moment(middle) < 1 else (low, middle)
    return max(high, 1e-3)


def maximal_segments(positions: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, as first and last position and score.

    ``positions`` and ``scores`` list the positive items in order; every other
    position scores minus ``cost``. One pass over the positive items: a new item
    joins the nearest earlier segment that starts from a lower running sum, if it
    also ends higher than that one.
    """
    found: list[tuple[float, float, int, int]] = []  # sum before, sum after, first, last
    total, before = 0.0, -1
    for at, score in zip(positions, scores):
        total -= cost * (at - before - 1)
        low, first = total, at
        total += score
        before = at
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j -= 1
            if j < 0 or found[j][1] >= total:
                found.append((low, total, first, at))
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, high - low) for low, high, first, last in found]


def _segments(model: ToxicityModel, rows: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray):
    """For each document: number of words, its maximal segments, starts and ends of its words."""
    hashes, starts, ends, firsts = _hashed_words(data, offsets)
    if len(model.words):
        place = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
        hits = np.flatnonzero(model.words[place] == hashes)
        odds = model.odds[place[hits]]
    else:
        hits, odds = np.zeros(0, np.int64), np.zeros(0)
    cuts = np.searchsorted(hits, firsts)
    for i in range(len(rows)):
        a, b = cuts[i], cuts[i + 1]
        segments = maximal_segments((hits[a:b] - firsts[i]).tolist(), odds[a:b].tolist(), model.cost) if b > a else []
        yield int(firsts[i + 1] - firsts[i]), segments, starts[firsts[i] : firsts[i + 1]], ends[firsts[i] : firsts[i + 1]]


def _expected(model: ToxicityModel, words: int, score: float) -> float:
    """Number of segments of this score or more that a clean text of that length has."""
    return words * math.exp(-model.decay * score)


def _probability(model: ToxicityModel, words: int, segments: list[tuple[int, int, float]]) -> float:
    """Chance that the text is toxic: prior odds against those of its best segment by chance."""
    if not segments:
        return model.prior / (1 + words)
    by_chance = -math.expm1(-_expected(model, words, max(s for _, _, s in segments)))
    return model.prior / (model.prior + (1 - model.prior) * min(1.0, max(by_chance, 1e-12)))


def _with_rest(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, ToxicityModel]:
    """Add ``_rest``, the text's known words that tasks don't hold, and the model without their table."""
    if model.rest is None:
        return docs.withColumn("_rest", F.lit(None).cast("array<struct<word:bigint,odds:double>>")), model

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                hashes, _, _, firsts = _hashed_words(data, offsets)
                pairs = np.unique(np.stack([np.repeat(np.arange(len(rows)), np.diff(firsts)), hashes]), axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("_row").take(pa.array(pairs[0])), pa.array(pairs[1])], ["_row", "_word"])

    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "texts-to-rate")
    words = numbered.select("_row", "text").mapInArrow(others, "_row bigint, _word bigint")
    found = words.join(model.rest, F.col("_word") == F.col("word")).groupBy("_row").agg(F.collect_list(F.struct("word", "odds")).alias("_rest"))
    return numbered.join(found, "_row", "left").drop("_row"), replace(model, rest=None)


def _for_slice(model: ToxicityModel, rows: pa.RecordBatch) -> ToxicityModel:
    """The model with the other known words of these texts."""
    _, rest = ta.listed(rows.column("_rest"))
    if not len(rest["word"]):
        return model
    words, at = np.unique(np.concatenate([model.words, rest["word"]]), return_index=True)
    return replace(model, words=words, odds=np.concatenate([model.odds, rest["odds"]])[at])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` between 0 and 1 to every row, higher for more toxic texts.

    Null and empty texts score the share of toxic labels. Repeated texts score alike.
    A column of ``docs`` named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != "score"]
    texts, model = _with_rest(docs.select(*[F.col(f"`{c}`") for c in kept]), model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                scores = [_probability(model, n, found) for n, found, _, _ in _segments(_for_slice(model, rows), rows, data, offsets)]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("score", "double")
    return texts.mapInArrow(rate, schema)


def passages(docs: DataFrame, model: ToxicityModel, significance: float = 0.05) -> DataFrame:
    """Every significant toxic passage: ``doc_id``, ``passage``, ``score``, ``expected``.

    ``expected`` is how many passages of that score a clean text of the same
    length would have; those with at most ``significance`` are returned.
    """
    texts, model = _with_rest(docs.select("doc_id", "text"), model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in ta.slices(batch, "text"):
                ids, found = rows.column("doc_id").to_pylist(), []
                for doc_id, (n, segments, starts, ends) in zip(ids, _segments(_for_slice(model, rows), rows, data, offsets)):
                    for first, last, value in segments:
                        if (chance := _expected(model, n, value)) <= significance:
                            found.append((doc_id, data[starts[first] : ends[last]].tobytes().decode(), value, chance))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["doc_id", "passage", "score", "expected"])

    return texts.mapInArrow(find, "doc_id bigint, passage string, score double, expected double")

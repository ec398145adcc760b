"""Near-duplicate documents by b-bit MinHash over word shingles.

Texts with equal shingle sets collapse into one representative first. Bands of
minima bring candidates together; the low bits of all minima, packed into a few
integers, give an estimate of each candidate pair's similarity, corrected for
chance collisions; pairs that may be similar enough are confirmed on their full
sets. Within a band, members are first compared with one hub. Only members that
are still in different groups then meet each other, so that a large group of
copies costs as many comparisons as it has members, and as many again for each
document of other groups in its band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import textarrays as ta
from touchline.llm.components import components
from touchline.llm.storage import stored

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.75

# 26 bands of 3 minima miss a pair of similarity 0.75 once in a million.
HASHES, BAND_ROWS, BANDS = 768, 3, 26
LOW_BITS = 4
# A quick look at the first minima spares most pairs the estimate from all of them.
QUICK_HASHES = 256


def _slack(hashes: int) -> float:
    """Four standard errors of an estimate from so many minima, at the least similarity."""
    chance = 2.0**-LOW_BITS
    agree = LEAST_SIMILARITY + (1 - LEAST_SIMILARITY) * chance
    return 4 * (agree * (1 - agree) / hashes) ** 0.5 / (1 - chance)


_RNG = np.random.default_rng(20240229)
_XORS = _RNG.integers(0, 1 << 32, (HASHES, 1), np.uint32)
_FACTORS = _RNG.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
_BAND_SALTS = _RNG.integers(0, 1 << 63, BANDS).astype(np.uint64)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each document."""
    data = ta.lower_ascii(data)
    starts, ends, firsts = ta.word_spans(data, offsets, ta.NOT_SPACE)
    words = ta.span_hashes(data, starts, ends)
    grams = ta.rolling(words, SHINGLE_WORDS)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(grams[a : b - SHINGLE_WORDS + 1])
        elif b > a:  # fewer words than a shingle: the whole text is one
            yield ta.run_hashes(words[a:b], np.array([0]), np.array([b - a]))
        else:
            yield grams[:0]


def _minima(shingles: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 1024):
        values = short[None, at : at + 1024] ^ _XORS
        values *= _FACTORS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = np.arange(0, 64, LOW_BITS, dtype=np.uint64)
    for batch in batches:
        for rows, data, offsets in ta.slices(batch, "text"):
            sizes, sums, mixes, minima, packed = [], [], [], [], []
            for shingles in _shingles(data, offsets):
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                mixes.append(ta.mixed(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64))
                least = _minima(shingles).astype(np.uint64)
                low = ta.mixed(least) & np.uint64((1 << LOW_BITS) - 1)
                packed.append((low.reshape(-1, len(places)) << places).sum(axis=1, dtype=np.uint64))
                minima.append(least[: BANDS * BAND_ROWS].copy())
            packed = np.array(packed, np.uint64).reshape(len(rows), HASHES * LOW_BITS // 64)
            bands = np.array(minima, np.uint64).reshape(len(rows), BANDS, BAND_ROWS)
            keys = ta.mixed(bands[:, :, 0] ^ _BAND_SALTS)
            for i in range(1, BAND_ROWS):
                keys = ta.mixed(keys ^ bands[:, :, i])
            columns = [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(mixes, np.uint64).view(np.int64))]
            for values in (packed, keys):
                columns.append(pa.FixedSizeListArray.from_arrays(pa.array(values.view(np.int64).ravel()), values.shape[1]).cast(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_sum", "set_mix", "low_bits", "bands"])


def _similarity(differ: Column, hashes: int) -> Column:
    chance = 2.0**-LOW_BITS
    return ((1 - differ / hashes) - chance) / (1 - chance)


def _differing(x: Column) -> Column:
    """Number of minima that differ, from the exclusive or of two packed integers."""
    ones = sum(1 << i for i in range(0, 64, LOW_BITS))
    ones -= (ones >> 63) << 64
    for step in (1, 2):  # any differing bit of a value moves into its lowest
        x = x.bitwiseOR(F.shiftrightunsigned(x, step))
    return F.bit_count(x.bitwiseAND(F.lit(ones)))


def estimate(first: Column, second: Column) -> Column:
    """Similarity of two packed signatures, corrected for values that agree by chance."""
    differ = F.aggregate(F.zip_with(first, second, lambda x, y: _differing(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return _similarity(differ, HASHES)


def _near_enough(first: Column, second: Column, least: float) -> Column:
    """Whether two signatures leave room for a similarity of ``least``."""
    quick = sum((_differing(first[i].bitwiseXOR(second[i])) for i in range(QUICK_HASHES * LOW_BITS // 64)), F.lit(0))
    quick = _similarity(quick, QUICK_HASHES) >= least - _slack(QUICK_HASHES)
    return quick & (estimate(first, second) >= least - _slack(HASHES))


def _confirm(least: float):
    percent = round(100 * least)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in batches:
            linked = []
            ids = batch.column("b").to_pylist()
            for i in range(len(batch)):
                if hub != ids[i]:
                    hub, hub_set = ids[i], _shingles_of(batch.column("text_b")[i])
                own = _shingles_of(batch.column("text_a")[i])
                shared = np.isin(own, hub_set, assume_unique=True).sum()
                linked.append(100 * shared >= percent * (len(own) + len(hub_set) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return confirm


def _shingles_of(text: pa.StringScalar) -> np.ndarray:
    data = np.frombuffer(text.as_buffer(), np.uint8)
    return next(_shingles(data, np.array([0, len(data)])))


def _confirmed(pairs: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """Those pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    pairs = stored(pairs, "near-pairs")
    wanted = pairs.select(F.col("a").alias("_id")).union(pairs.select("b")).distinct()
    # The number of wanted ids grows with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), F.col("doc_id") == F.col("_id"), "left_semi")
    texts = stored(texts, "near-texts")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(least), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Group documents whose sets of five-word shingles have Jaccard similarity ``least`` or more.

    Words are runs without ASCII white space, ASCII letters in lower case; a text
    of fewer than five words is a single shingle. Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and
    ``kept`` (whether that is the document itself).

    Null and empty texts have no shingles and link with nothing. Rows without an
    id are left out; ids must be unique. Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    signed = docs.select("doc_id", "text").mapInArrow(
        _signatures, "doc_id bigint, n_shingles bigint, set_sum bigint, set_mix bigint, low_bits array<bigint>, bands array<bigint>"
    )
    signed = stored(signed, "near-signatures")
    same = ["n_shingles", "set_sum", "set_mix"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.any_value("low_bits").alias("low_bits"), F.any_value("bands").alias("bands")
    )
    sets = stored(sets, "near-sets")

    banded = sets.select("id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    banded = stored(banded.join(hubs, "band"), "near-bands")
    low_bits = sets.select(F.col("id").alias("_id"), "low_bits", "bands")
    near_enough = _near_enough(F.col("bits_a"), F.col("bits_b"), least)

    stars = banded.where("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    stars = stars.join(low_bits.select(F.col("_id").alias("a"), F.col("low_bits").alias("bits_a")), "a")
    stars = stars.join(low_bits.select(F.col("_id").alias("b"), F.col("low_bits").alias("bits_b")), "b")
    links = stored(_confirmed(stars.where(near_enough).select("a", "b"), docs, least), "near-links")

    # Members of a band that no hub has brought together meet each other.
    groups = components(links)
    placed = banded.join(groups, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("root", "id").alias("group"))
    sizes = placed.groupBy("band", "group").agg(F.count("*").alias("members"))
    split = sizes.groupBy("band").agg(F.count("*").alias("groups"), F.max_by("group", F.struct("members", "group")).alias("largest"))
    placed = placed.join(split.where("groups > 1"), "band").join(low_bits, F.col("id") == F.col("_id"))
    placed = stored(placed.select("band", "id", "group", "largest", "low_bits", "bands"), "near-split")
    one, other = (placed.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "group", "largest", "low_bits", "bands")]) for side in "ab")
    one, other = one.withColumnsRenamed({"id_a": "a", "low_bits_a": "bits_a"}), other.withColumnsRenamed({"id_b": "b", "low_bits_b": "bits_b"})
    # A pair counts in the first band that it shares.
    shared = F.filter(F.zip_with("bands_a", "bands_b", lambda x, y: F.when(x == y, x)), lambda x: x.isNotNull())
    # The band's largest group stands on one side only, so that it never meets itself.
    apart = ((F.col("group_a") == F.col("largest_a")) | (F.col("group_a") > F.col("group_b"))) & near_enough
    rest = one.join(other.where(F.col("group_b") != F.col("largest_b")), "band").where(apart & (F.get(shared, F.lit(0)) == F.col("band")))
    more = _confirmed(rest.select("a", "b"), docs, least)
    groups = components(links.unionByName(more))

    found = signed.select("doc_id", *same).join(sets.select(*same, "id"), same, "left")
    found = found.join(groups, F.col("id") == F.col("node"), "left")
    root = F.coalesce("root", "id", "doc_id")
    return found.select("doc_id", "n_shingles", root.alias("component_id"), (root == F.col("doc_id")).alias("kept"))

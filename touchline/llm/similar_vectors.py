"""Similar vectors by an exact metric range join.

On unit vectors a cosine of ``least`` or more means a distance of at most
``sqrt(2 - 2 * least)``. Each vector belongs to the cell of its nearest pivot.
By the triangle inequality a vector can only be that near to one of another cell
if that cell's pivot is at most twice the distance further away than its own; it
then visits the cell. Every cell, or block of a large cell, joins alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import components
from touchline.llm.storage import stored

LEAST_COSINE = 0.95

# One pivot for so many vectors, up to a number that fits any task.
CELL_VECTORS = 16_384
MAX_PIVOTS = 1024
# Vectors of a cell that one task compares with the whole cell.
BLOCK_VECTORS = 4096

# Cosines from 32-bit floats this near to the threshold are computed again.
DOUBT = 1e-5


def _units(size: int):
    """Vectors scaled to length 1, as bytes of 64-bit floats; null for those without a direction."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            vectors = np.zeros((len(lengths), size))
            vectors[row, place] = values
            usable = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
            vectors = np.where(usable[:, None], vectors, 1.0)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
            units = [v.tobytes() if ok else None for v, ok in zip(vectors, usable)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary())], ["vec_id", "unit"])

    return scale


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _cells(pivots: np.ndarray, reach: float):
    """The cell of every vector, and the cells it visits."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                rows = batch.slice(at, 2048)
                away = np.sqrt(np.maximum(0, 2 - 2 * _matrix(rows.column("unit")) @ pivots.T))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-6
                row, cell = np.nonzero(near)
                taken = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell), pa.array(cell == home[row])], [*taken.schema.names, "cell", "home"])

    return assign


def _joined(least: float):
    """Join each block's own vectors with all of its cell, which follow them.

    Yields a row (``id``, ``other``, ``near``) per own vector with its number of
    near rows, and rows without a number that connect near vectors.
    """

    def result(ids, others, near):
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(near, pa.int64())], ["id", "other", "near"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, own, short, near, filling = None, [], None, None, None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "block")], axis=1)
            visits = batch.column("visits").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1) | (visits[1:] != visits[:-1])])
            for a, b in zip(cuts, np.r_[cuts[1:], len(batch)]):
                if key != tuple(keys[a]):
                    if near is not None:
                        yield result(ids, [None] * len(ids), near)
                    key, near, filling = tuple(keys[a]), None, []
                if not visits[a]:
                    filling.append(batch.slice(a, b - a))
                    continue
                if near is None:
                    ids = np.concatenate([r.column("id").to_numpy() for r in filling]) if filling else np.zeros(0, np.int64)
                    own = np.concatenate([_matrix(r.column("unit")) for r in filling]) if filling else None
                    short = own.astype(np.float32) if filling else None
                    near, filling = np.zeros(len(ids), np.int64), []
                for at in range(a, b, 1024) if len(ids) else ():
                    rows = batch.slice(at, min(1024, b - at))
                    vectors = _matrix(rows.column("unit"))
                    cosines = short @ vectors.astype(np.float32).T
                    i, j = np.nonzero(cosines >= least - DOUBT)
                    doubt = np.flatnonzero(cosines[i, j] < least + DOUBT)
                    sure = np.ones(len(i), bool)
                    for some in np.array_split(doubt, len(doubt) // 4096 + 1):
                        sure[some] = np.einsum("ij,ij->i", own[i[some]], vectors[j[some]]) >= least
                    i, j = i[sure], j[sure]
                    near += np.bincount(i, rows.column("copies").to_numpy()[j], len(ids)).astype(np.int64)
                    everyone = np.concatenate([ids, rows.column("id").to_numpy()])
                    label, j = _labels(i, j + len(ids), len(everyone)), None
                    told = np.flatnonzero(everyone[label] != everyone)
                    if len(told):
                        yield result(everyone[told], everyone[label[told]], [None] * len(told))
        if near is not None:
            yield result(ids, [None] * len(ids), near)

    return join


def _labels(first: np.ndarray, second: np.ndarray, count: int) -> np.ndarray:
    """Smallest index that each index is connected to."""
    label = np.arange(count)
    while True:
        least = np.minimum(label[first], label[second])
        before = label.copy()
        np.minimum.at(label, first, least)
        np.minimum.at(label, second, least)
        label = label[label]
        if (label == before).all():
            return label


def similar_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link all vectors with a cosine of ``least`` or more, in double precision.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id that links lead to) and ``kept`` (whether
    that is the vector itself). Equal vectors are compared once. The pivots are a
    sample of at most ``MAX_PIVOTS`` vectors; they decide the cost, not the
    result. Vectors that spread evenly in many dimensions visit most cells.

    Vectors that are null, zero or hold a null or non-finite component link with
    nothing; shorter ones count as filled up with zeros. Rows without an id are
    left out; ids must be unique. Other columns are ignored.
    """
    vectors = vectors.where(F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    units = stored(vectors.mapInArrow(_units(max(1, size)), "vec_id bigint, unit binary"), "vector-units")
    distinct = units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = stored(distinct, "vector-distinct")
    count = distinct.count()

    chosen = distinct.orderBy(F.xxhash64("id")).limit(max(1, min(MAX_PIVOTS, -(-count // CELL_VECTORS)))).select("unit").collect()
    pivots = np.array([np.frombuffer(r.unit, np.float64) for r in chosen]).reshape(len(chosen), -1) if chosen else np.ones((1, max(1, size)))
    reach = math.sqrt(max(0.0, 2 - 2 * least))
    placed = distinct.mapInArrow(_cells(pivots, reach), "unit binary, id bigint, copies bigint, cell bigint, home boolean")
    placed = stored(placed, "vector-cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count_if("home") / BLOCK_VECTORS).alias("blocks")).where("blocks > 0")
    dealt = placed.join(F.broadcast(blocks), "cell")  # at most MAX_PIVOTS rows
    own = dealt.where("home").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("visits", F.lit(False))
    every = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).withColumn("visits", F.lit(True))
    columns = ["cell", "block", "visits", "id", "copies", "unit"]
    rows = own.select(*columns).unionByName(every.select(*columns))
    rows = rows.repartition("cell", "block").sortWithinPartitions("cell", "block", "visits")
    joined = stored(rows.mapInArrow(_joined(least), "id bigint, other bigint, near bigint"), "vector-links")

    groups = components(joined.where("other is not null"), "id", "other")
    near = joined.where("near is not null").select(F.col("id").alias("_id"), "near")
    found = units.join(distinct.select("unit", "id"), "unit", "left").join(near, F.col("id") == F.col("_id"), "left")
    found = found.join(groups, F.col("id") == F.col("node"), "left")
    root = F.coalesce("root", "id", "vec_id")
    # A vector is near to itself.
    links = F.coalesce(F.col("near") - 1, F.lit(0)).cast("bigint")
    return found.select("vec_id", links.alias("n_links"), root.alias("component_id"), (root == F.col("vec_id")).alias("kept"))

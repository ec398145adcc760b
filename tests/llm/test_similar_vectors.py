"""Similar vectors against the cosine of every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest

from touchline.llm import similar_vectors as sv
from touchline.sources.tables import read_table


def plain(rows, least=0.95):
    usable = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = sorted(usable)
    if not ids:
        return {i: (0, i, True) for i, _ in rows}
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids]).reshape(len(ids), -1)
    near = units @ units.T >= least
    root = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for k, i in enumerate(ids):
            low = min(root[ids[j]] for j in np.flatnonzero(near[k] | (np.arange(len(ids)) == k)))
            if low < root[i]:
                root[i], changed = low, True
    links = {i: int(near[k].sum()) - 1 for k, i in enumerate(ids)}
    return {i: (links.get(i, 0), root[i], root[i] == i) for i, _ in rows}


def check(spark, rows, kind="float"):
    frame = spark.createDataFrame([(*r, 1) for r in rows], f"vec_id long, embedding array<{kind}>, cell int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in sv.similar_vectors(frame).collect()}
    assert found == plain(rows)


@pytest.mark.parametrize("cell, block", [(16_384, 4096), (40, 7)])
def test_made_up_vectors(spark, monkeypatch, cell, block):
    monkeypatch.setattr(sv, "CELL_VECTORS", cell)
    monkeypatch.setattr(sv, "BLOCK_VECTORS", block)
    rng = np.random.default_rng(3)
    rows = [(1000 - i, [float(np.float32(x)) for x in rng.normal(size=4)]) for i in range(300)]
    rows += [(2000 + i, rows[0][1]) for i in range(30)]
    rows += [(1, None), (2, []), (3, [0.0] * 4), (4, [1.0, None, 0.0, 0.0]), (5, [math.nan, 1.0, 0.0, 0.0]), (6, [math.inf, 1.0, 0.0, 0.0])]
    check(spark, rows)


def test_threshold_in_double_precision(spark):
    # Pairs on either side of the threshold by less than a 32-bit float can tell.
    rows = [(0, [1.0, 0.0])]
    for i, c in enumerate([0.95 + 1e-9, 0.95 - 1e-9], 1):
        rows.append((i, [c, (-1) ** i * math.sqrt(1 - c * c)]))
    check(spark, rows, "double")


def test_empty_table(spark):
    check(spark, [])


def test_whole_table(spark, odd_root):
    check(spark, [(r.vec_id, r.embedding) for r in read_table(spark, odd_root, "embeddings").collect()])

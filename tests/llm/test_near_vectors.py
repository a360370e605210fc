"""Near-duplicate vectors, made up around a few centres, against all pairs."""

from pathlib import Path

import numpy as np
import pytest

from storefold.llm import near_vectors
from storefold.session import work_root

VECTORS = "vec_id long, label string, embedding array<float>, n_links string, kept string"  # the last two clash with result columns


def made_up_vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = []
    for i in range(500):
        spread = rng.choice([0.02, 0.1, 0.4])
        vector = centres[rng.integers(12)] + rng.normal(size=6) * spread
        rows.append((i, "ab"[int(rng.integers(2))], (vector * rng.choice([1e-3, 1, 1e4])).tolist()))
    rows += [(500 + i, "a", rows[3][2]) for i in range(40)]  # copies
    rows += [rows[7], (None, "a", rows[5][2]), (600, None, rows[5][2]), (601, "a", None), (602, "a", []), (603, "a", [0.0] * 6)]
    return rows + [(604, "a", [1.0, None, 0.0, 0.0, 0.0, 0.0]), (605, "a", [float("nan")] * 6), (606, "a", [1.0, float("inf"), 0.0, 0.0, 0.0, 0.0]), (607, "a", [1.0])]


def brute_force(rows):
    unit = []
    for _, label, x in rows:
        good = label is not None and x and None not in x and np.isfinite(x).all() and any(x)
        x = np.array(x, np.float32).astype(float) if good else None
        unit.append(x / np.linalg.norm(x) if good else None)
    near = lambda i, j: rows[i][1] == rows[j][1] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98
    links = [[j for j in range(len(rows)) if j != i and unit[i] is not None and unit[j] is not None and near(i, j)] for i in range(len(rows))]
    out, seen = [None] * len(rows), set()
    for i in range(len(rows)):
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - group
            group |= new
            todo += new
        seen |= group
        first = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        for j in group:
            out[j] = (rows[j][0], len(links[j]), first, rows[j][0] == first)
    return sorted(out, key=str)


@pytest.mark.parametrize(("cell", "block"), [(1000, 2000), (10, 15)])
def test_links_and_components_equal_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", cell)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", block)
    rows = made_up_vectors()
    found = near_vectors.near_vectors(spark.createDataFrame([(*r, "x", "y") for r in rows], VECTORS)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in found), key=str) == brute_force(rows)


def test_no_vectors(spark):
    assert near_vectors.near_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_stored_data_does_not_grow_with_the_number_of_cells(spark, monkeypatch):
    """Vectors without clusters lie near the border of most cells."""
    rng = np.random.default_rng(5)
    vectors = spark.createDataFrame([(i, "a", x.tolist()) for i, x in enumerate(rng.normal(size=(2000, 64)))], VECTORS.split(", n_links")[0])
    stored = lambda: sum(f.stat().st_size for f in Path(work_root(spark)).rglob("*.parquet"))
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 50)
    before = stored()
    assert near_vectors.near_vectors(vectors).where("kept and n_links = 0").count() == 2000
    assert stored() - before < 3 * 2000 * 64 * 4

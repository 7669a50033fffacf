"""Links and groups of vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from panelkit.llm.similar_vectors import similar_vectors


def plain(rows: list[tuple], threshold: float) -> list[tuple]:
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v in rows]
    width = max(len(v) for (_, v), ok in zip(rows, usable) if ok)
    units = np.array([np.pad(v, (0, width - len(v))) if ok else np.zeros(width) for (_, v), ok in zip(rows, usable)], float)
    units /= np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-300)
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    result, seen = [None] * len(rows), set()
    for k in range(len(rows)):
        group, open_ = set(), [k]
        while open_ and k not in seen:
            j = open_.pop()
            if j not in group:
                group.add(j)
                open_ += np.flatnonzero(linked[j]).tolist()
        seen |= group
        name = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        for j in group:
            result[j] = (rows[j][0], int(linked[j].sum()), name, rows[j][0] == name)
    return sorted(map(str, result))


def test_groups_pairs_and_odd_vectors(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(700, 16)).astype(np.float32)
    dense = base[0] + draw.normal(size=(150, 16)) * 0.12
    chain = [np.cos(a) * base[1] / np.linalg.norm(base[1]) + np.sin(a) * base[2] / np.linalg.norm(base[2]) for a in np.arange(0, 2, 0.3)]
    near = base[10:60] * 3 + draw.normal(size=(50, 16)) * 0.2
    vectors = [v.astype(np.float32).tolist() for v in (*base, *dense, *chain, *near, *base[70:90], *[base[99]] * 40)]
    rows = list(enumerate(vectors)) + [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [None, 1.0]), (5004, [float("nan")] * 16),
                                       (5005, [float("inf"), 1.0]), (5006, base[3, :9].tolist()), (None, vectors[4]), (5007, [1e-30] * 16)]
    order = draw.permutation(len(rows))
    data = spark.createDataFrame([(*rows[k], 1) for k in order], "vec_id long, embedding array<float>, node int").repartition(5)
    got = sorted(str(tuple(r)) for r in similar_vectors(data).collect())
    assert got == plain(rows, 0.9)


@pytest.mark.parametrize("vectors", [[], [None, None], [[1.0, 0.0]]])
def test_too_few_vectors(spark, vectors):
    data = spark.createDataFrame([(k, v) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in similar_vectors(data).orderBy("vec_id").collect()] == [(k, 0, k, True) for k in range(len(vectors))]

"""Breaks, clusters, drivers, intervals and estimates against plain computations. All panels are made up."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from panelkit import queries
from panelkit.plans.group_comparison import linear_fits, mean_confidence

YEARS = range(2000, 2022)


def plain_breaks(years: list[int], values: list[float]) -> list[tuple]:
    """The best split by trying every one."""
    n, y = len(years), np.array(values) - np.mean(values)
    t, best = np.array(years, float), None
    if n < 10 or len(set(values)) == 1:
        return []
    for count in range(n // 5):
        for cut in combinations(range(5, n - 4), count):
            edges = (0, *cut, n)
            if min(np.diff(edges)) < 5:
                continue
            lines = [np.polyfit(t[a:b] - 2010, y[a:b], 1) for a, b in zip(edges, edges[1:])]
            error = sum(((np.polyval(p, t[a:b] - 2010) - y[a:b]) ** 2).sum() for p, a, b in zip(lines, edges, edges[1:]))
            score = n * np.log(max(error, 1e-9 * (y * y).sum()) / n) + 3 * count * np.log(n)
            if best is None or score < best[0] - 1e-9:
                best = score, cut, lines
    _, cut, lines = best
    return [(years[at], lines[k][0], lines[k + 1][0], np.polyval(lines[k + 1], years[at] - 2010) - np.polyval(lines[k], years[at] - 2010))
            for k, at in enumerate(cut)]


def test_linear_fits(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(60, 3)) * [1, 1000, 1e-3] + [5, 1e6, 0]
    y = x @ [2, -0.003, 700] + draw.normal(size=60)
    rows = [(*map(float, r), float(v), 3.0, None if k % 5 == 0 else float(v)) for k, (r, v) in enumerate(zip(x, y))]
    data = spark.createDataFrame(rows, "a double, b double, c double, y double, flat double, gaps double").repartition(4)
    fits = linear_fits(data, ["y", "flat", "gaps"], ["a", "b", "c"])
    for name, use in (("y", np.ones(60, bool)), ("gaps", np.arange(60) % 5 > 0)):
        n, coefficients, scaled, r2 = fits[name]
        design = np.column_stack([np.ones(use.sum()), x[use]])
        want, error, *_ = np.linalg.lstsq(design, y[use], rcond=None)
        assert n == use.sum() and np.allclose(coefficients, want, rtol=1e-5)
        assert np.allclose(scaled[1:], want[1:] * x[use].std(axis=0) / y[use].std(), rtol=1e-5)
        assert np.isclose(r2, 1 - error[0] / ((y[use] - y[use].mean()) ** 2).sum())
    assert fits["flat"][2:] == (None, None) and np.allclose(fits["flat"][1], [3, 0, 0, 0])
    assert linear_fits(data.selectExpr("a", "b", "2 * a - b AS c", "y"), ["y"], ["a", "b", "c"])["y"] == (60, None, None, None)
    assert linear_fits(data.limit(3), ["y"], ["a", "b", "c"])["y"] == (3, None, None, None)


@pytest.mark.parametrize("part_values", [100_000, 7])
def test_confidence_of_means(spark, part_values):
    draw = np.random.default_rng(6)
    groups = {"one": [4.0], "same": [2.5] * 6, "two": [1.0, 9.0], "four": [0.0, 1.0, 5.0, 50.0],
              "odd": [*draw.normal(size=40), 5000.0], "many": [*draw.exponential(size=300)]}
    data = spark.createDataFrame([(g, k, float(v)) for g, vs in groups.items() for k, v in enumerate(vs)], "g string, k int, v double")
    for r in mean_confidence(data, ["g"], "v", part_values=part_values).collect():
        values = np.array(groups[r.g])
        assert r.n == len(values) and np.isclose(r["mean"], values.mean())
        if len(values) == 1:
            assert r.ci_low is None and r.ci_high is None
            continue
        means = values[draw.integers(0, len(values), (40_000, len(values)))].mean(axis=1)
        near = 1e-9 * np.abs(values).max()
        assert (means < r.ci_low - near).mean() <= 0.04 and (means <= r.ci_low + near).mean() >= 0.01
        assert (means > r.ci_high + near).mean() <= 0.04 and (means >= r.ci_high - near).mean() >= 0.01

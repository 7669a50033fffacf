"""Leave-one-out gap-filling accuracy against a direct recomputation per held-out cell."""

from __future__ import annotations

import math

import numpy as np

from panelkit.plans.indicators import gap_fill_accuracy
from panelkit.queries import cleaned
from panelkit.vocabulary import DECADE, year_columns

YEARS = list(range(DECADE[0], DECADE[1] + 1))
COLS = year_columns(*DECADE)


def carried(cells: dict[int, float], year: int) -> float:
    earlier = [y for y in cells if y < year]
    if earlier:
        return cells[max(earlier)]
    return cells[min(y for y in cells if y > year)]


def moments(cells: dict[int, float]) -> tuple[float, float]:
    """Centred sums (sxx, sxy) of one series, recomputed from its points."""
    if len(cells) < 2:
        return 0.0, 0.0
    t = np.array(sorted(cells), dtype=float)
    y = np.array([cells[int(v)] for v in t])
    return float(((t - t.mean()) ** 2).sum()), float(((t - t.mean()) * (y - y.mean())).sum())


def brute_force(rows):
    """rows: (indicator_code, [value or None per year]) -> per-indicator summary.

    The pooled slope without a held-out cell is the sum over the other series
    (unchanged) plus the refitted sums of the series that lost the cell.
    """
    by_ind: dict[str, list[dict[int, float]]] = {}
    for code, values in rows:
        cells = {y: v for y, v in zip(YEARS, values) if v is not None}
        if cells:
            by_ind.setdefault(code, []).append(cells)
    out = {}
    for code, series in by_ind.items():
        sums = [moments(c) for c in series]
        tot_xx, tot_xy = sum(a for a, _ in sums), sum(b for _, b in sums)
        ec, em = [], []
        for k, cells in enumerate(series):
            if len(cells) < 2:
                continue
            for year, value in cells.items():
                rest = {y: v for y, v in cells.items() if y != year}
                rxx, rxy = moments(rest)
                sxx, sxy = tot_xx - sums[k][0] + rxx, tot_xy - sums[k][1] + rxy
                b = sxy / sxx if sxx > 1e-9 else 0.0
                t = np.array(sorted(rest), dtype=float)
                level = float(np.mean([rest[int(v)] for v in t]))
                ec.append(carried(rest, year) - value)
                em.append(level + b * (year - t.mean()) - value)
        if ec:
            out[code] = (sum(len(c) >= 2 for c in series), len(ec),
                         float(np.mean(np.abs(ec))), float(np.mean(np.abs(em))),
                         math.sqrt(np.mean(np.square(ec))), math.sqrt(np.mean(np.square(em))),
                         sum(abs(m) < abs(c) * (1 - 1e-9) for c, m in zip(ec, em)))
    return out


def compare(got_rows, want):
    got = {r.indicator_code: r for r in got_rows}
    assert set(got) == set(want)
    for code, w in want.items():
        r = got[code]
        assert (r.n_series, r.n_cells) == w[:2], code
        for a, b in zip((r.carried_mae, r.model_mae, r.carried_rmse, r.model_rmse), w[2:6]):
            assert math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9), (code, a, b)
        assert r.n_model_better == w[6], code


def test_built_series(spark):
    none = [None] * 10
    rows = [
        ("A", "g", "I1", [1.0, 2.0, None, 4.0, None, None, 7.0, None, None, 10.0]),
        ("B", "g", "I1", [None, 5.0, 5.0, None, 5.0, None, None, None, None, None]),
        ("C", "g", "I1", [None, None, None, None, 3.0] + none[:5]),  # one observation: never held out
        ("D", "g", "I1", [2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0]),
        ("A", "g", "I2", [None] * 9 + [8.0]),  # no series with two observations
        ("B", "g", "I3", [1e9, None, 1.1e9, None, None, None, None, None, None, 1.5e9]),
        ("C", "g", "I3", [None, 3e8, 3e8, None, None, None, None, None, None, None]),
    ]
    schema = "country_code string, income_group string, indicator_code string, " + ", ".join(
        f"{c} double" for c in COLS)
    df = spark.createDataFrame([(a, b, c, *v) for a, b, c, v in rows], schema)
    compare(gap_fill_accuracy(df).collect(), brute_force([(c, v) for _, _, c, v in rows]))


def test_odd_panel(spark, odd):
    panel = cleaned(spark, odd)
    rows = [(r.indicator_code, [r[c] for c in COLS]) for r in panel.collect()]
    compare(gap_fill_accuracy(panel).collect(), brute_force(rows))

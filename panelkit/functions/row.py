"""Row-wise functions over the period columns of a wide panel row.

A wide row holds one series: one column per year, in ascending order. Gap
filling, latest values, missing counts, year-on-year changes and straight-line
fits of a single series only need that row, so they are plain Column
expressions: they run inside whole-stage code generation and need no shuffle,
however large the panel.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _names(cols) -> list[str] | None:
    """Quoted SQL names when every input is a column name, else None.

    Expressions over many named columns are built as SQL text and parsed once
    by Spark, instead of one driver-to-JVM call per node.
    """
    cols = list(cols)
    if cols and all(isinstance(c, str) for c in cols):
        return [f"`{c}`" for c in cols]
    return None


def period_of(name: str) -> int:
    """Year encoded in a period column name (``x2015`` -> 2015)."""
    digits = re.sub(r"\D", "", name)
    if not digits:
        raise ValueError(f"column {name!r} names no period")
    return int(digits)


def period_from_name(col) -> Column:
    """Period from a column of period names, as an integer (``'x2015'`` -> 2015)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"\D", "").cast("int")


def row_null_count(cols) -> Column:
    """Number of missing cells among ``cols``."""
    names = _names(cols)
    if names:
        return F.expr(" + ".join(f"CAST({n} IS NULL AS INT)" for n in names))
    return reduce(lambda a, b: a + b, [c.isNull().cast("int") for c in _cols(cols)])


def any_present(cols) -> Column:
    """True where at least one of ``cols`` holds a value."""
    names = _names(cols)
    if names:
        return F.expr(f"coalesce({', '.join(names)}) IS NOT NULL")
    return F.coalesce(*_cols(cols)).isNotNull()


def latest_value(cols) -> Column:
    """Most recent non-missing value among period columns given oldest first."""
    names = _names(cols)
    if names:
        return F.expr(f"coalesce({', '.join(reversed(names))})")
    return F.coalesce(*reversed(_cols(cols)))


def latest_period(cols) -> Column:
    """Period of ``latest_value``: the latest year whose cell is present."""
    names = list(cols)
    cases = " ".join(f"WHEN `{c}` IS NOT NULL THEN {period_of(c)}" for c in reversed(names))
    return F.expr(f"CASE {cases} END")


def fill_down_up(cols) -> list[Column]:
    """Gap-fill one series held in period columns (oldest first).

    A missing cell takes the latest earlier value, else the earliest later one;
    present cells are unchanged and an all-missing row stays missing. Returns
    one Column per input column, in order.
    """
    names = _names(cols)
    if names:
        return [F.expr(f"coalesce({', '.join([n] + names[:i][::-1] + names[i + 1:])})")
                for i, n in enumerate(names)]
    cs = _cols(cols)
    return [F.coalesce(c, *reversed(cs[:i]), *cs[i + 1:]) for i, c in enumerate(cs)]


def fill_down_up_excluding(cols) -> list[Column]:
    """For each period column, the value gap filling would give it if its own
    cell were missing: the latest earlier value, else the earliest later one."""
    names = _names(cols)
    if names:
        return [F.expr(f"coalesce({', '.join(names[:i][::-1] + names[i + 1:])})")
                for i in range(len(names))]
    cs = _cols(cols)
    return [F.coalesce(*reversed(cs[:i]), *cs[i + 1:]) for i in range(len(cs))]


def abs_changes(cols) -> list[Column]:
    """Absolute change of each period from the one before it (one fewer column)."""
    names = _names(cols)
    if names:
        return [F.expr(f"abs({names[i]} - {names[i - 1]})") for i in range(1, len(names))]
    cs = _cols(cols)
    return [F.abs(cs[i] - cs[i - 1]) for i in range(1, len(cs))]


def line_moments(cols) -> dict[str, Column]:
    """Centred moments of value on year over a row's present cells.

    Keys: ``n`` (present cells), ``mean_t``, ``mean_y``, ``sxx`` and ``sxy`` (sums
    of squared / crossed deviations from the means). Centring keeps the sums
    accurate for large values.
    """
    names = list(cols)
    years = [float(period_of(c)) for c in names]
    n = " + ".join(f"CAST(`{c}` IS NOT NULL AS BIGINT)" for c in names)
    sum_t = " + ".join(f"IF(`{c}` IS NULL, 0D, {t}D)" for c, t in zip(names, years))
    sum_y = " + ".join(f"coalesce(`{c}`, 0D)" for c in names)
    mean_t, mean_y = f"(({sum_t}) / ({n}))", f"(({sum_y}) / ({n}))"
    sxy = " + ".join(f"IF(`{c}` IS NULL, 0D, ({t}D - {mean_t}) * (`{c}` - {mean_y}))" for c, t in zip(names, years))
    sxx = " + ".join(f"IF(`{c}` IS NULL, 0D, ({t}D - {mean_t}) * ({t}D - {mean_t}))" for c, t in zip(names, years))
    return {"n": F.expr(n), "mean_t": F.expr(mean_t), "mean_y": F.expr(mean_y),
            "sxx": F.expr(sxx), "sxy": F.expr(sxy)}


def line_fit(cols) -> tuple[Column, Column, Column]:
    """Ordinary least-squares line of value on year over the present cells.

    Returns ``(n_obs, slope, value_at)``, where ``value_at(year)`` is the line's
    value at a year. Slope is NULL with fewer than two present cells.
    """
    m = line_moments(cols)
    slope = F.when((m["n"] >= 2) & (m["sxx"] > 0), m["sxy"] / m["sxx"])
    return m["n"], slope, lambda year: m["mean_y"] + slope * (F.lit(float(year)) - m["mean_t"])


def percent_of(pct, base) -> Column:
    """Apply a percentage to a base amount: ``pct / 100 * base``."""
    pct = F.col(pct) if isinstance(pct, str) else pct
    base = F.col(base) if isinstance(base, str) else base
    return (pct / F.lit(100.0)) * base


def spread_band(mean, sd) -> tuple[Column, Column]:
    """``mean - sd`` and ``mean + sd``; missing where sd is."""
    mean = F.col(mean) if isinstance(mean, str) else mean
    sd = F.col(sd) if isinstance(sd, str) else sd
    return mean - sd, mean + sd

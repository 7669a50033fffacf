"""Column selection, row filters on period cells, and wide-to-long reshaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.row import fill_down_up, period_of, row_null_count


def select_range(df: DataFrame, first: str, last: str, before: list[str] | tuple = ()) -> DataFrame:
    """Keep ``before`` and the columns positioned from ``first`` to ``last`` inclusive."""
    cols = df.columns
    try:
        i, j = cols.index(first), cols.index(last)
    except ValueError as exc:
        raise ValueError(f"range {first}:{last} not in columns {cols}") from exc
    if i > j:
        raise ValueError(f"{first} comes after {last}")
    return df.select(*before, *cols[i:j + 1])


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column; unlike ``withColumnRenamed``, an absent column is an error."""
    if old not in df.columns:
        raise ValueError(f"no column {old!r} to rename; columns are {df.columns}")
    return df.withColumnRenamed(old, new)


def drop_empty_rows(df: DataFrame, cols: list[str], max_missing: int | None = None) -> DataFrame:
    """Keep rows with at most ``max_missing`` missing cells among ``cols``.

    The default keeps every row with at least one present cell, which drops the
    series that are wholly empty.
    """
    if max_missing is None:
        max_missing = len(cols) - 1
    return df.filter(row_null_count(cols) <= F.lit(max_missing))


def focal_group(key: str, group: str, focal: str, label: str) -> Column:
    """The group column with one entity moved to a group of its own.

    A NULL key gives a NULL group, as the comparison with the focal code is unknown.
    """
    return F.when(F.col(key) == F.lit(focal), F.lit(label)).when(
        F.col(key) != F.lit(focal), F.col(group)
    )


def fill_periods(df: DataFrame, period_cols: list[str]) -> DataFrame:
    """Gap-fill each row's series in place over ``period_cols`` (oldest first).

    Row-wise, so every row is its own series and no shuffle is needed.
    """
    filled = fill_down_up(period_cols)
    return df.withColumns({c: f for c, f in zip(period_cols, filled)})


def unpivot_periods(df: DataFrame, ids: list[str], period_cols: list[str],
                    period: str = "year", value: str = "value",
                    observed: str | None = None) -> DataFrame:
    """Wide to long: one row per input row and period column, missing cells kept.

    The period is the integer in the column name (``x2015`` -> 2015), decided
    when the plan is built. ``observed``, if given, names a boolean column that
    is taken per period from the struct built by ``with_observed``.
    """
    structs = []
    for c in period_cols:
        fields = [f"{period_of(c)} AS `{period}`", f"`{c}` AS `{value}`"]
        if observed:
            fields.append(f"`_obs_{c}` AS `{observed}`")
        structs.append(f"struct({', '.join(fields)})")
    return df.selectExpr(*[f"`{i}`" for i in ids], f"inline(array({', '.join(structs)}))")


def with_observed(df: DataFrame, period_cols: list[str]) -> DataFrame:
    """Remember which period cells were present, before they are filled."""
    return df.selectExpr("*", *[f"`{c}` IS NOT NULL AS `_obs_{c}`" for c in period_cols])

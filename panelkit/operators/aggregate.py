"""Group statistics and missing-value shares.

All of these are algebraic aggregates, so Spark computes them in two phases:
partial aggregates per map task, then a merge per key. A key that holds a third
of the rows costs the same as any other, since only one partial row per task
crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.labels import category_position
from panelkit.functions.row import row_null_count, spread_band


def group_mean_sd(df: DataFrame, keys: list[str], value: str, with_n: bool = False) -> DataFrame:
    """Unweighted mean and sample standard deviation per group (sd NULL for one value).

    Missing values are skipped; a group with no value is left out.
    """
    v = F.col(value)
    aggs = [F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd")]
    if with_n:
        aggs.insert(0, F.count(v).alias("n"))
    return df.filter(v.isNotNull()).groupBy(*keys).agg(*aggs)


def with_band(df: DataFrame, mean: str = "mean", sd: str = "sd") -> DataFrame:
    """Add ``lower`` and ``upper`` = mean -/+ one sd."""
    lower, upper = spread_band(mean, sd)
    return df.withColumns({"lower": lower, "upper": upper})


def with_position(df: DataFrame, col: str, order: list[str], name: str = "position") -> DataFrame:
    """Add the 1-based display position of ``col`` in ``order`` (NULL if absent)."""
    return df.withColumn(name, category_position(col, order))


def share_percent(missing: Column, total: Column, divide_first: bool = False) -> Column:
    """Whole percent, truncated: ``floor(100 * missing / total)`` in floating point.

    With ``divide_first`` the quotient is rounded before it is multiplied, as in
    the report's enrollment figure: 29 of 100 then gives 28 instead of 29. NULL
    when total is 0.
    """
    missing, total = missing.cast("double"), total.cast("double")
    if divide_first:
        return F.floor(F.try_divide(missing, total) * F.lit(100.0)).cast("long")
    return F.floor(F.try_divide(F.lit(100.0) * missing, total)).cast("long")


def missing_percent(df: DataFrame, col: str) -> DataFrame:
    """One row: share of missing values in one column, as a truncated whole percent
    (dividing first)."""
    return df.agg(share_percent(F.count_if(F.col(col).isNull()), F.count(F.lit(1)), divide_first=True)
                  .alias("missing_percent"))


def missing_cell_percent(df: DataFrame, cols: list[str], keys: list[str] | None = None,
                         divide_first: bool = False) -> DataFrame:
    """Share of missing cells over ``cols`` of a wide table, overall or per ``keys``.

    With keys, also returns the row, cell and missing counts behind the share.
    """
    nulls = row_null_count(cols)
    if not keys:
        return df.agg(
            share_percent(F.sum(nulls), F.count(F.lit(1)) * F.lit(len(cols)), divide_first).alias("missing_percent")
        )
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_series"), F.sum(nulls).cast("long").alias("n_missing"))
        .withColumn("n_cells", F.col("n_series") * F.lit(len(cols)))
        .withColumn("missing_percent", share_percent(F.col("n_missing"), F.col("n_cells"), divide_first))
    )

"""Window operators over long series: gap filling, year-on-year change, running maxima.

Long input arrives one row per (series, period). The windows are partitioned by
the series key, so each window partition is one series, never a whole
indicator or group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_down_up_long(df: DataFrame, keys: list[str], order: str, value: str,
                      out: str | None = None) -> DataFrame:
    """Within each series, carry the last observation forward, then fill the
    leading gap from the first observation. An empty series stays empty.

    Both frames share one partitioning and sort, so this costs one shuffle. The
    backward step reads the first value of the whole frame instead of a frame
    that runs to the end from each row, which would take quadratic time.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    past = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.last(value, ignorenulls=True).over(past),
                        F.first(value, ignorenulls=True).over(whole))
    return df.withColumn(out or value, filled)


def lag_abs_change(df: DataFrame, keys: list[str], order: str, value: str,
                   out: str = "abs_change") -> DataFrame:
    """Absolute change from the previous row of the same series; NULL on the first."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.abs(F.col(value) - F.lag(value).over(w)))

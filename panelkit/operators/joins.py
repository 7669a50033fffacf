"""Joins of the panel: dimension lookups, indicator pairs, focal markers, fixed
categories, and per-group summaries joined back onto their rows.

No join of two data tables carries a broadcast hint. The economy table grows
with the panel, so its strategy is left to adaptive execution, which broadcasts
a side only after measuring it below ``spark.sql.autoBroadcastJoinThreshold``
and otherwise runs a sort-merge join whose skewed partitions it splits.
Literal category lists, whose size is fixed by the code, are broadcast, and so
is a stored per-group summary once its counted rows are under a fixed bound
(``join_summary``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import ensure_checkpoint_dir

# Most rows a stored per-group summary may have to be copied to every task. A
# summary row holds a few keys and numbers, so this stays within tens of MB.
SUMMARY_BROADCAST_ROWS = 200_000


def join_dimension(facts: DataFrame, dim: DataFrame, key: str | list[str],
                   null_safe: bool = False) -> DataFrame:
    """Inner equi-join of facts to a dimension; unmatched rows on either side drop out.

    SQL equality by default; ``null_safe`` matches missing keys with each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not null_safe:
        return facts.join(dim, keys, "inner")
    d = dim.select(*[F.col(k).alias(f"_dim_{k}") for k in keys],
                   *[c for c in dim.columns if c not in keys])
    cond = None
    for k in keys:
        c = facts[k].eqNullSafe(d[f"_dim_{k}"])
        cond = c if cond is None else cond & c
    return facts.join(d, cond, "inner").drop(*[f"_dim_{k}" for k in keys])


def join_indicators(left: DataFrame, right: DataFrame, keys: list[str],
                    suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner equi-join of two long series on ``keys``; clashing columns get suffixes."""
    clash = (set(left.columns) & set(right.columns)) - set(keys)
    lhs = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    rhs = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return lhs.join(rhs, keys, "inner")


def focal_value(rows: DataFrame, value: str, what: str = "focal value") -> Column:
    """The single value of ``rows`` as a scalar: NULL when there is none, and the
    job fails when there are several."""
    one = rows.agg(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit(f"{what}: more than one row matches")).cast("double"))
        .otherwise(F.max(F.col(value)).cast("double"))
        .alias(value)
    )
    return one.scalar()


def categories(spark: SparkSession, name: str, values: list[str],
               position: str = "position") -> DataFrame:
    """A literal list as a table of (value, 1-based position)."""
    return spark.range(1).select(
        F.posexplode(F.array(*[F.lit(v) for v in values])).alias("_pos", name)
    ).select(F.col(name), (F.col("_pos") + 1).cast("int").alias(position))


def complete_categories(result: DataFrame, key: str, values: list[str],
                        position: str = "position") -> DataFrame:
    """Restrict a result to a fixed category list, keeping an empty slot (NULL
    measures) for a category without rows, and number the categories 1..n."""
    spark = result.sparkSession
    cats = F.broadcast(categories(spark, key, values, position))
    return cats.join(result.drop(position) if position in result.columns else result, key, "left")


def join_summary(rows: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner",
                 max_broadcast_rows: int = SUMMARY_BROADCAST_ROWS) -> DataFrame:
    """Join a per-group summary (one row per key) back onto the rows it summarises.

    The summary is stored once (checkpointed to the shared folder) and its
    rows are counted. Up to ``max_broadcast_rows`` it is broadcast, so the
    large side is never shuffled, whatever its skew: a hot group costs nothing
    extra. Beyond that both sides shuffle on the keys and adaptive execution
    splits skewed partitions.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    stored = summary.checkpoint(eager=True)
    side = F.broadcast(stored) if stored.count() <= max_broadcast_rows else stored
    return rows.join(side, keys, how)

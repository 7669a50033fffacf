"""Distributions: fixed-width histograms, exact and approximate quantiles, box plots.

Exact quantiles are computed without gathering a group into one task. Spark's
``percentile`` merges every distinct value of a group in one place; here a
mergeable sketch (``sketch_quantiles``) first brackets each wanted order
statistic between two values, exact counts below the bracket are taken as
ordinary partial aggregates, and only the few values inside a bracket are
sorted to read off the exact order statistic, as distinct values with their
counts, so a value repeated across a third of a group sorts as one row. A bracket holds about
``2 * margin`` of its group. Groups proven small by a count use Spark's exact
``percentile`` instead. If a bracket ever misses its rank, that target falls
back to its whole group, so the result is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.joins import join_summary
from panelkit.session import ensure_checkpoint_dir

# A value within this many bin widths above a bin's lower edge still belongs to
# the bin below it.
EDGE_TOLERANCE = 1e-8

# Bins are generated in chunks of this many, so a very wide range of empty bins
# is spread over tasks instead of produced by one.
BIN_CHUNK = 65536


def finite(col) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def histogram(df: DataFrame, value: str, width: float) -> DataFrame:
    """Counts per fixed-width bin, every bin from the smallest value's to the largest's.

    Bin ``k`` covers ``((k - 0.5) * width, (k + 0.5) * width]``; the lowest bin
    also holds its left edge, and a value within ``EDGE_TOLERANCE`` widths above
    a lower edge goes to the bin below. Missing and infinite values are left out.
    Columns: ``bin, bin_center, bin_lower, bin_upper, n``.

    Values are counted per bin as a partial aggregate, so a very full bin costs
    one row a task.
    """
    w = float(width)
    if not w > 0:
        raise ValueError("bin width must be positive")
    vals = df.select(F.col(value).cast("double").alias("_v")).filter(finite("_v"))
    raw_bin = F.ceil(F.col("_v") / F.lit(w) - F.lit(0.5) - F.lit(EDGE_TOLERANCE))
    bounds = vals.agg(
        F.floor(F.min("_v") / F.lit(w) + F.lit(0.5)).alias("kmin"),
        F.ceil(F.max("_v") / F.lit(w) - F.lit(0.5) - F.lit(EDGE_TOLERANCE)).alias("kmax"),
    ).select("kmin", F.greatest("kmin", "kmax").alias("kmax")).filter(F.col("kmin").isNotNull())
    # Values on the lowest bin's left edge belong to it, not to the bin below.
    own_bin = F.greatest(raw_bin, bounds.select("kmin").scalar())
    counts = vals.groupBy(own_bin.alias("_rb")).agg(F.count(F.lit(1)).alias("_n"))
    chunk = F.lit(BIN_CHUNK)
    chunks = bounds.select(
        "kmin", "kmax",
        F.explode(F.sequence(F.floor(F.col("kmin") / chunk), F.floor(F.col("kmax") / chunk))).alias("_chunk"),
    ).repartition("_chunk")
    bins = chunks.select("kmin", F.explode(F.sequence(
        F.greatest(F.col("kmin"), F.col("_chunk") * chunk),
        F.least(F.col("kmax"), F.col("_chunk") * chunk + chunk - 1),
    )).alias("bin"))
    joined = bins.join(counts, bins["bin"] == counts["_rb"], "left")
    return joined.select(
        F.col("bin").cast("long").alias("bin"),
        (F.col("bin") * F.lit(w)).alias("bin_center"),
        ((F.col("bin") - F.lit(0.5)) * F.lit(w)).alias("bin_lower"),
        ((F.col("bin") + F.lit(0.5)) * F.lit(w)).alias("bin_upper"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"),
    )


def sketch_quantiles(value: str, probs: list[float], accuracy: int) -> F.Column:
    """Aggregate: an array of values of the group near the ranks ``ceil(p * n)``; NULL for a group without values.

    A KLL sketch, since merging one costs no more however many were merged
    before. (``percentile_approx`` keeps ever more values with each merge, so its
    time grows with the square of the number of tasks.) Ranks are exact in groups
    smaller than the sketch, and otherwise within about ``n / accuracy``, or
    ``n / 9600`` if that is more, with 99% confidence.
    """
    # The rank error of a sketch of size k is 2.296 / k ** 0.9021.
    size = min(65535, math.ceil((2.296 * accuracy) ** (1 / 0.9021)))
    sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), size)
    ranks = F.array(*[F.lit(float(p)) for p in probs])
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, ranks))


def stored_values(df: DataFrame, value: str) -> DataFrame:
    """Rows of ``df`` with a value, checkpointed to ``spark.checkpoint.dir``.

    The quantile and box computations read their values several times; storing
    them once runs the upstream plan a single time and keeps the later plans small.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.filter(F.col(value).isNotNull()).checkpoint(eager=True)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str] | None = None, accuracy: int = 100_000,
                    margin: float = 2e-4, whole_below: int = 100_000, stored: bool = False) -> DataFrame:
    """Quantiles interpolated linearly between order statistics (Hyndman-Fan
    type 7: position ``(n - 1) * p``, 0-based), exact, per group.

    The values are stored first (unless ``stored``) and the largest group is
    counted on them. If no group exceeds ``whole_below`` values, Spark's exact
    ``percentile`` runs in one aggregation, its memory per group bounded by
    that size. Otherwise groups up to that size still use it, and larger groups
    take the bracketed path, which never holds a whole group in one task.
    Returns ``keys``, ``n`` and one column per probability.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    data = df if stored else stored_values(df, value)
    vals = data.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    pct = F.percentile("_v", [float(p) for p in probs]).alias("_q")
    picks = [F.col("_q")[i].alias(nm) for i, nm in enumerate(names)]
    largest = vals.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    if largest <= whole_below:
        return vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), pct).select(*keys, "n", *picks)
    sizes = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    small_keys = sizes.filter(F.col("n") <= whole_below).select(*keys)
    big_keys = sizes.filter(F.col("n") > whole_below).select(*keys)
    small = join_summary(vals, small_keys, keys, "left_semi").groupBy(*keys).agg(pct).select(*keys, *picks)
    big = _bracketed_quantiles(join_summary(vals, big_keys, keys, "left_semi"), keys, probs, names, accuracy, margin)
    return sizes.join(small.unionByName(big), keys, "left")


def _bracketed_quantiles(vals: DataFrame, keys: list[str], probs: list[float], names: list[str],
                         accuracy: int, margin: float) -> DataFrame:
    """Exact type-7 quantiles of large groups of ``vals`` (``keys``, ``_v``)
    from sketch brackets; see the module notes."""
    lo_p = [max(0.0, p - margin) for p in probs]
    hi_p = [min(1.0, p + margin) for p in probs]
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        sketch_quantiles("_v", lo_p + hi_p, accuracy).alias("_ap"),
    ).checkpoint()  # A sketch drawn again may give other brackets.
    k = len(probs)
    # One target per (group, probability): the two order statistics around
    # position (n - 1) * p and the bracket that should hold both.
    structs = ", ".join(
        f"struct({i} AS _i, CAST({float(p)!r} AS DOUBLE) AS _p, _ap[{i}] AS _lo, _ap[{k + i}] AS _hi)"
        for i, p in enumerate(probs))
    targets = stats.selectExpr(*[f"`{c}`" for c in keys], "_n", f"inline(array({structs}))").selectExpr(
        "*", "CAST(_n - 1 AS DOUBLE) * _p AS _h").selectExpr(
        "*", "floor(_h) AS _j").selectExpr("*", "least(_j + 1, _n - 1) AS _j1")
    # Exact counts below and inside each bracket, as partial aggregates.
    counted = (
        join_summary(vals, targets.select(*keys, "_i", "_lo", "_hi"), keys)
        .groupBy(*keys, "_i")
        .agg(F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
             F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"))
    )
    checked = targets.join(counted, keys + ["_i"], "left").withColumn(
        "_ok", (F.col("_below") <= F.col("_j")) & (F.col("_j1") < F.col("_below") + F.col("_inside")),
    ).select(
        *keys, "_i", "_h", "_j", "_j1",
        F.when(F.col("_ok"), F.col("_lo")).alias("_lo"),
        F.when(F.col("_ok"), F.col("_hi")).alias("_hi"),
        F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    # Sort only the bracketed values (the whole group if its bracket missed),
    # first collapsed to (value, count) so that tied values, however many,
    # cross the shuffle as one partial row per task and sort as one row.
    inside = join_summary(vals, checked, keys).filter(
        (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo")))
        & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    ).groupBy(*keys, "_i", "_h", "_j", "_j1", "_below", "_v").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ranks (0-based, within the group) covered by one distinct value: [_from, _to).
    ranked = inside.withColumn("_to", F.col("_below") + F.sum("_c").over(order)).withColumn(
        "_from", F.col("_to") - F.col("_c"))
    holds_j = (F.col("_from") <= F.col("_j")) & (F.col("_j") < F.col("_to"))
    holds_j1 = (F.col("_from") <= F.col("_j1")) & (F.col("_j1") < F.col("_to"))
    picked = ranked.filter(holds_j | holds_j1).groupBy(*keys, "_i").agg(
        F.max("_h").alias("_h"), F.max("_j").alias("_j"),
        F.max(F.when(holds_j, F.col("_v"))).alias("_vj"),
        F.max(F.when(holds_j1, F.col("_v"))).alias("_vj1"),
    ).withColumn("_part", F.col("_h") - F.col("_j")).withColumn(
        # Rounded the way ``percentile`` rounds, so a group's size never shows in its quantiles.
        "_q", F.when(F.col("_vj") == F.col("_vj1"), F.col("_vj")).otherwise(
            (F.col("_j") + 1 - F.col("_h")) * F.col("_vj") + F.col("_part") * F.col("_vj1")))
    return picked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)])


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                     names: list[str], accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch, with the exact count.

    Each result is a value of the group whose rank is within about ``n / accuracy``
    of ``ceil(p * n)`` (see ``sketch_quantiles``); memory per group is bounded by the accuracy, not the group.
    """
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    out = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), sketch_quantiles("_v", probs, accuracy).alias("_q"))
    return out.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def box_fences(quartiles: DataFrame) -> DataFrame:
    """Add Tukey fences: ``q1 - 1.5 * IQR`` and ``q3 + 1.5 * IQR``."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns({
        "lower_fence": F.col("q1") - F.lit(1.5) * iqr,
        "upper_fence": F.col("q3") + F.lit(1.5) * iqr,
    })


def box_quartiles(df: DataFrame, keys: list[str], value: str, stored: bool = False) -> DataFrame:
    """Exact quartiles and fences per group: ``keys, n, q1, median, q3, lower_fence, upper_fence``."""
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], stored=stored)
    return box_fences(q)


def box_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Box-plot statistics per group.

    A value on a fence is inside. The whiskers are ``least(q1, smallest inside
    value)`` and ``greatest(q3, largest inside value)``. Columns: ``keys, n,
    whisker_low, q1, median, q3, whisker_high, n_outliers``.
    """
    data = stored_values(df.select(*keys, value), value)
    q = box_quartiles(data, keys, value, stored=True).checkpoint(eager=True)
    v = F.col(value)
    inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    extremes = (
        join_summary(data, q.select(*keys, "lower_fence", "upper_fence"), keys)
        .groupBy(*keys)
        .agg(F.min(F.when(inside, v)).alias("_min_in"), F.max(F.when(inside, v)).alias("_max_in"),
             F.count_if(~inside).alias("n_outliers"))
    )
    return q.join(extremes, keys, "left").select(
        *keys, "n",
        F.least("q1", "_min_in").alias("whisker_low"),
        "q1", "median", "q3",
        F.greatest("q3", "_max_in").alias("whisker_high"),
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"),
    )


def box_outliers(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The rows of ``df`` strictly outside their group's fences, with the group's
    quartiles and fences attached."""
    data = stored_values(df, value)
    q = box_quartiles(data, keys, value, stored=True).select(*keys, "q1", "q3", "lower_fence", "upper_fence")
    v = F.col(value)
    return join_summary(data, q, keys).filter(
        (v < F.col("lower_fence")) | (v > F.col("upper_fence")))

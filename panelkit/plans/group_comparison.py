"""How sure and how different group figures are: confidence intervals, distances between
distributions, and enrollment explained by several indicators at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.row import latest_value
from panelkit.operators.joins import join_summary
from panelkit.operators.running import running_totals
from panelkit.plans.panel import filled_long
from panelkit.plans.similar_economies import economy_values
from panelkit.session import ensure_checkpoint_dir
from panelkit.vocabulary import (
    CHILD_EMPLOYMENT_CODE, DECADE, ENROLLMENT_CODES, GROUP_ORDER, HIGHEST_SHARE_CODE, RECENT, SPENDING_CODE, year_columns)

#: Draws per group, and values of a group that one task draws from.
DRAWS, PART_VALUES = 4000, 100_000
TREND_KEYS = ["income_group", "indicator_code", "year"]


# -- confidence ----------------------------------------------------------------------

def mean_confidence(rows: DataFrame, keys: list[str], value: str, level: float = 0.95, draws: int = DRAWS,
                    part_values: int = PART_VALUES) -> DataFrame:
    """Mean per group and the interval that holds ``level`` of the means of as many values drawn again from the group.

    A large group is drawn from in parts. How many of a draw's values fall to which part
    follows from the group's name, so every task knows its share of each draw, and the
    sums of the parts make up draws from the whole group.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("value"), F.xxhash64(*rows.columns).alias("_row"))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")).checkpoint()
    parts = (join_summary(rows, sizes, keys).withColumn("part", F.pmod("_row", F.ceil(F.col("n") / part_values)))
             .groupBy(*keys, "part").agg(F.sort_array(F.collect_list("value")).alias("values")).checkpoint())
    shares = parts.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("part", F.size("values").alias("size")))).alias("shares"))

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                name, part, values, shares = (batch.column(c)[row] for c in ("name", "part", "values", "shares"))
                sizes, values = np.array([s["size"] for s in shares.as_py()]), np.array(values.as_py())
                own = [s["part"] for s in shares.as_py()].index(part.as_py())
                counts = np.random.default_rng(crc32(name.as_py().encode())).multinomial(sizes.sum(), sizes / sizes.sum(), draws)[:, own]
                own_draw = np.random.default_rng([crc32(name.as_py().encode()), own])
                sums = [values[own_draw.integers(0, len(values), count)].sum() for count in counts]
                yield pa.RecordBatch.from_pydict({**{k: batch.column(k).take(pa.array(np.full(draws, row))) for k in keys},
                                                  "draw": pa.array(range(draws), pa.int32()), "sum": pa.array(sums, pa.float64())})

    named = parts.join(shares, keys).select(*keys, F.to_json(F.struct(*keys)).alias("name"), "part", "values", "shares")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keys).schema) + ", draw int, sum double"
    drawn = named.mapInArrow(draw, schema).groupBy(*keys, "draw").agg(F.sum("sum").alias("sum"))
    tail = max(1, int(np.ceil(draws * (1 - level) / 2)))
    ends = drawn.groupBy(*keys).agg(F.sort_array(F.collect_list("sum")).alias("sums"))
    end = lambda place: F.when(F.col("n") > 1, F.element_at("sums", place) / F.col("n"))
    return sizes.join(ends, keys).select(*keys, "n", "mean", end(tail).alias("ci_low"), end(-tail).alias("ci_high"))


def enrollment_confidence(panel: DataFrame) -> DataFrame:
    """The flagship enrollment means with their 95% confidence intervals."""
    long = filled_long(panel.where(F.col("indicator_code").isin(ENROLLMENT_CODES)), *RECENT)
    return mean_confidence(long, TREND_KEYS, "value").withColumnRenamed("n", "n_series")


# -- distributions -------------------------------------------------------------------

def group_distribution_distance(panel: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """How far the groups' distributions of each indicator's last filled values lie apart, for each pair of groups.

    ``max_gap`` is the largest difference between the shares of both groups up to a value,
    ``distance`` the area between these shares. Only counts per distinct value are sorted,
    in ranges, so no indicator is held in one task.
    """
    groups = sorted(groups or GROUP_ORDER)
    counts = [f"n{k}" for k in range(len(groups))]
    values = panel.select("indicator_code", "income_group", latest_value(year_columns(*DECADE)).alias("value"))
    tally = values.where(F.col("income_group").isin(groups)).groupBy("indicator_code", "value").agg(
        *(F.count_if(F.col("income_group") == g).alias(c) for g, c in zip(groups, counts)))
    running = running_totals(tally, ["indicator_code"], "value", counts)
    totals = tally.groupBy("indicator_code").agg(*(F.sum(c).alias(f"total_{c}") for c in counts))
    share = lambda k: F.try_divide(F.col(f"run_n{k}"), F.col(f"total_n{k}"))
    pairs = list(combinations(range(len(groups)), 2))
    width = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))
    gaps = join_summary(running, totals, ["indicator_code"]).select(
        "indicator_code", width.alias("_width"), *(f"total_{c}" for c in counts), *(F.abs(share(a) - share(b)).alias(f"gap{a}_{b}") for a, b in pairs))
    measured = gaps.groupBy("indicator_code").agg(
        *(F.max(f"total_{c}").alias(c) for c in counts), *(F.max(f"gap{a}_{b}").alias(f"max{a}_{b}") for a, b in pairs),
        *(F.sum(F.col(f"gap{a}_{b}") * F.col("_width")).alias(f"area{a}_{b}") for a, b in pairs))
    rows = F.inline(F.array(*(F.struct(
        F.lit(groups[a]).alias("group_a"), F.lit(groups[b]).alias("group_b"), F.col(f"n{a}").alias("n_a"), F.col(f"n{b}").alias("n_b"),
        F.col(f"max{a}_{b}").alias("max_gap"), F.col(f"area{a}_{b}").alias("distance")) for a, b in pairs)))
    return measured.select("indicator_code", rows).where("n_a > 0 AND n_b > 0")


# -- several predictors ----------------------------------------------------------------

def linear_fits(rows: DataFrame, outcomes: list[str], predictors: list[str]) -> dict[str, tuple]:
    """Least squares with intercept of each outcome on all predictors, over the rows that have them all.

    Per outcome: the number of rows, the coefficients (intercept first), the coefficients in
    standard deviations, and r squared; None where the rows don't determine them. Means and
    covariances of all fits come from one aggregate over the rows.
    """
    sums = []
    for y in outcomes:
        whole = F.coalesce(*(F.when(F.col(c).isNull(), True) for c in (y, *predictors)), F.lit(False))
        use = lambda c: F.when(~whole, F.col(c))
        names = [y, *predictors]
        sums += [F.count_if(~whole).alias(f"{y}|n"), *(F.avg(use(c)).alias(f"{y}|{c}") for c in names),
                 *(F.covar_samp(use(a), use(b)).alias(f"{y}|{a}|{b}") for k, a in enumerate(names) for b in names[k:])]
    found, fits = rows.agg(*sums).first().asDict(), {}
    for y in outcomes:
        names, n = [y, *predictors], found[f"{y}|n"]
        fits[y] = n, None, None, None
        if n <= len(predictors):
            continue
        shared = np.array([[found.get(f"{y}|{a}|{b}", found.get(f"{y}|{b}|{a}")) for b in names] for a in names], float)
        means, sd = np.array([found[f"{y}|{c}"] for c in names]), np.sqrt(np.diag(shared))
        if not (sd[1:] > 0).all():
            continue
        # Correlations don't depend on units, so one limit tells whether predictors depend on each other.
        alike = shared[1:, 1:] / np.outer(sd[1:], sd[1:])
        if np.linalg.eigvalsh(alike)[0] < 1e-12:
            continue
        scaled = np.linalg.solve(alike, shared[0, 1:] / sd[1:])
        slopes = scaled / sd[1:]
        coefficients = [float(means[0] - slopes @ means[1:]), *map(float, slopes)]
        if sd[0] > 0:
            r2 = float(scaled @ (shared[0, 1:] / sd[1:])) / float(sd[0] ** 2)
            fits[y] = n, coefficients, [None, *map(float, scaled / sd[0])], min(r2, 1.0)
        else:
            fits[y] = n, coefficients, None, None
    return fits


def enrollment_drivers(panel: DataFrame) -> DataFrame:
    """How education spending, child employment and income concentration together relate to enrollment."""
    predictors = {"spending": (SPENDING_CODE, DECADE[0]), "employment": (CHILD_EMPLOYMENT_CODE, RECENT[0]),
                  "concentration": (HIGHEST_SHARE_CODE, DECADE[0])}
    outcomes = dict(zip(("primary", "secondary", "tertiary"), ENROLLMENT_CODES))
    values = economy_values(panel, predictors | {name: (code, RECENT[0]) for name, code in outcomes.items()})
    rows = []
    for name, (n, coefficients, scaled, r2) in linear_fits(values, list(outcomes), list(predictors)).items():
        for k, term in enumerate(("intercept", *(code for code, _ in predictors.values()))):
            rows.append((outcomes[name], term, coefficients and coefficients[k], scaled and scaled[k], n, r2))
    return panel.sparkSession.createDataFrame(
        rows, "indicator_code string, term string, coefficient double, std_coefficient double, n_economies long, r_squared double")

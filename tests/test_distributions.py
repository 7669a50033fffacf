"""Exact quantiles on the bracketed path, approximate summaries within their bounds."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.distribution import approx_quantiles, exact_quantiles
from panelkit.plans import indicators as ind
from panelkit.queries import cleaned
from panelkit.sources.tables import load_facts


def groups_data(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One hot group with most rows and many ties, several small ones.
    rows += [("hot", float(round(rnd.lognormvariate(0, 2), 1))) for _ in range(6000)]
    for g in range(20):
        n = rnd.randint(1, 30)
        rows += [(f"g{g}", rnd.uniform(-5, 5)) for _ in range(n)]
    rows += [("hot", None), ("nulls", None)]
    return rows


@pytest.mark.parametrize("whole_below, margin", [(100_000, 2e-4), (10, 2e-4), (10, 0.0)])
def test_exact_quantiles_match_numpy(spark, whole_below, margin):
    data = groups_data()
    df = spark.createDataFrame(data, "g string, v double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d", "e"],
                                           accuracy=1000, margin=margin, whole_below=whole_below).collect()}
    by = {}
    for g, v in data:
        if v is not None:
            by.setdefault(g, []).append(v)
    assert set(got) == set(by)
    for g, vals in by.items():
        want = np.percentile(np.array(vals), [p * 100 for p in probs], method="linear")
        r = got[g]
        assert r.n == len(vals)
        for name, w in zip("abcde", want):
            assert math.isclose(r[name], w, rel_tol=1e-12, abs_tol=1e-12), (g, name, r[name], w)


def test_approx_box_ranks_within_tolerance(spark, odd):
    panel = cleaned(spark, odd)
    vals = {}
    for r in ind.latest_recent_values(panel).collect():
        vals.setdefault((r.indicator_code, r.income_group), []).append(r.latest_value)
    for r in ind.approx_box_by_group(panel).collect():
        v = sorted(vals[(r.indicator_code, r.income_group)])
        n = len(v)
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_deciles_within_tolerance(spark, odd):
    panel = cleaned(spark, odd)
    vals = {}
    for r in ind.latest_recent_values(panel).collect():
        vals.setdefault(r.indicator_code, []).append(r.latest_value)
    out = ind.approx_indicator_deciles(panel).collect()
    assert len(out) == 9 * len(vals)
    for r in out:
        v = sorted(vals[r.indicator_code])
        target = math.ceil(r.decile / 10 * len(v))
        ranks = [i + 1 for i, x in enumerate(v) if x == r.value]
        assert r.n == len(v) and min(abs(k - target) for k in ranks) <= 0.01 * len(v)


def test_approx_distinct_economies(spark, sf001):
    facts = load_facts(spark, sf001)
    years = [f"x{y}" for y in range(2000, 2022)]
    exact = {r[0]: r[1] for r in facts.filter(F.coalesce(*years).isNotNull()).groupBy("indicator_code")
             .agg(F.countDistinct("country_code")).collect()}
    got = {r.indicator_code: r.n_economies for r in ind.approx_economies_per_indicator(facts).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        if n < 100:
            assert got[code] == n
        else:
            assert abs(got[code] - n) <= 0.05 * n


def test_approx_quantiles_bounded_by_rank(spark):
    df = spark.range(0, 100_000).select(F.lit("a").alias("g"), (F.col("id") * 1.0).alias("v"))
    r = approx_quantiles(df, ["g"], "v", [0.5], ["m"], accuracy=1000).first()
    assert r.n == 100_000 and abs((r.m + 1) - 50_000) <= 1000


def test_sketches_of_many_tasks_merge_in_time(spark):
    # 300 tasks with 1,000 values of each of 20 groups; merging them must not take longer with each one.
    df = spark.range(0, 6_000_000, 1, 300).select((F.col("id") % 20).alias("g"), F.floor(F.col("id") / 20).alias("v"))
    started = time.monotonic()
    got = approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()
    assert time.monotonic() - started < 12
    assert len(got) == 20
    for r in got:
        assert r.n == 300_000
        for p, v in ((0.25, r.a), (0.5, r.b), (0.75, r.c)):
            assert abs(v + 1 - p * r.n) <= 0.01 * r.n


@pytest.mark.parametrize("margin", [2e-4, 0.0])
def test_exact_quantiles_with_one_dominant_value(spark, margin):
    # A third of the rows share one value; the rest are spread around it.
    rnd = random.Random(3)
    data = [("big", 5.0)] * 4000 + [("big", rnd.uniform(0, 10)) for _ in range(8000)]
    data += [("small", v) for v in (1.0, 1.0, 2.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, ["a", "b", "c", "d", "e"],
                                           accuracy=1000, margin=margin, whole_below=10).collect()}
    for g in ("big", "small"):
        vals = np.array([v for k, v in data if k == g])
        want = np.percentile(vals, [p * 100 for p in probs], method="linear")
        for name, w in zip("abcde", want):
            assert math.isclose(got[g][name], w, rel_tol=1e-12, abs_tol=1e-12), (g, name, got[g][name], w)

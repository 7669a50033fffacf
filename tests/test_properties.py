"""Properties: filling keeps observations and is idempotent, unpivot keeps every
cell, and results do not depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from panelkit.operators.reshape import fill_periods, unpivot_periods
from panelkit.plans import education as edu
from panelkit.plans import indicators as ind
from panelkit.plans.panel import clean_panel
from panelkit.queries import cleaned
from panelkit.sources.tables import load_economies, load_facts

DECADE = [f"x{y}" for y in range(2010, 2020)]


def rounded(df, places=9):
    return Counter(tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_fill_keeps_observed_and_is_idempotent(spark, odd):
    panel = cleaned(spark, odd).withColumn("_id", F.monotonically_increasing_id()).cache()
    once = fill_periods(panel, DECADE)
    twice = fill_periods(once, DECADE)
    assert rounded(once) == rounded(twice)
    joined = panel.alias("a").join(once.alias("b"), "_id")
    for c in DECADE:
        assert joined.filter(F.col(f"a.{c}").isNotNull() & (F.col(f"a.{c}") != F.col(f"b.{c}"))).count() == 0
    assert once.filter(F.coalesce(*DECADE).isNull()).count() == 0


def test_unpivot_yields_rows_times_periods(spark, odd):
    panel = cleaned(spark, odd)
    long = unpivot_periods(panel, ["country_code", "indicator_code"], DECADE)
    assert long.count() == panel.count() * len(DECADE)
    assert long.filter(F.col("value").isNotNull()).count() == panel.select(
        sum(F.col(c).isNotNull().cast("int") for c in DECADE).alias("n")).agg(F.sum("n")).first()[0]


def test_results_do_not_depend_on_partitioning(spark, odd):
    facts, econ = load_facts(spark, odd), load_economies(spark, odd)
    one = clean_panel(facts.coalesce(1), econ.coalesce(1))
    many = clean_panel(facts.repartition(13), econ.repartition(5))
    assert rounded(edu.enrollment_trend(one)) == rounded(edu.enrollment_trend(many))
    assert rounded(ind.indicator_box_by_group(one)) == rounded(ind.indicator_box_by_group(many))
    assert rounded(edu.income_share_change_histogram(one)) == rounded(edu.income_share_change_histogram(many))

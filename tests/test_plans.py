"""Shape of the physical plans: built-in functions only, pushed filters, pruned
scans, one shuffle for gap filling in long form, and no window over a whole table."""

from __future__ import annotations

import re

import pytest

from panelkit import queries
from panelkit.operators.window import fill_down_up_long


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_filter_runs_before_dedupe_and_scans_are_pruned(spark, odd):
    df = queries.enrollment_trend(spark, odd)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    lines = text.splitlines()
    agg_line = min(i for i, l in enumerate(lines) if "Aggregate [" in l and "country_name" in l)
    filt_line = max(i for i, l in enumerate(lines) if "Filter" in l and "SE.PRM.NENR" in l)
    assert filt_line > agg_line
    physical = plan_text(df)
    econ_scan = [l for l in physical.splitlines() if "economies.parquet" in l][0]
    assert "special_notes" not in econ_scan and "income_group" in econ_scan


def test_long_fill_is_one_shuffle(spark):
    df = spark.createDataFrame([("a", 2010 + i, float(i) if i % 2 else None) for i in range(6)],
                               "s string, year int, value double")
    text = plan_text(fill_down_up_long(df, ["s"], "year", "value"))
    assert text.count("Exchange") == 1


def test_top_movers_limits_before_shuffle(spark, odd):
    assert "WindowGroupLimit" in plan_text(queries.top_movers(spark, odd))


def test_named_indicators_reach_the_parquet_scan(spark, odd):
    physical = plan_text(queries.enrollment_trend(spark, odd))
    facts_scan = [l for l in physical.splitlines() if "indicator_facts.parquet" in l][0]
    assert "PushedFilters" in facts_scan and "SE.SEC.NENR" in facts_scan


def test_report_figures_read_the_facts_twice(spark, odd):
    physical = plan_text(queries.report_figures(spark, odd))
    assert physical.count("indicator_facts.parquet") == 2

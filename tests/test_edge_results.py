"""Results that are easy to lose: constant series, clean feeds, taken names, restarts, group sizes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelkit.operators.distribution import exact_quantiles
from panelkit.plans.indicators import pearson, unit_slip_candidates
from panelkit.sources.csv import clean_header_table, clean_names, read_headed_csv


def test_correlation_without_variance_is_null(spark):
    rows = [(1, 1.0, 2.0), (1, 1.0, 3.0), (2, 1.0, 2.0), (2, 2.0, 2.0), (3, 5.0, 5.0), (4, 1.0, 2.0), (4, 2.0, 4.0)]
    found = spark.createDataFrame(rows, "g int, x double, y double").groupBy("g").agg(pearson("x", "y").alias("r"))
    assert {r.g: r.r for r in found.collect()} == {1: None, 2: None, 3: None, 4: pytest.approx(1.0)}


def test_unit_slips_stand_out_from_their_own_series(spark):
    def row(code, indicator, values):
        return (code, "High income", indicator, *[values.get(y) for y in range(2010, 2020)])

    large = {y: 5e9 for y in range(2010, 2020)}
    panel = spark.createDataFrame([
        row("A", "pop", large), row("B", "pop", {2010: 3.0, 2011: 4000.0, 2012: 5.0}), row("C", "pop", {2011: 2.0}),
        row("D", "rare", {2013: 7.0, 2014: 7000.0}), row("E", "alone", {2013: 9e9}), row("F", "pop", {2018: 0.0, 2019: 8.0}),
    ], "country_code string, income_group string, indicator_code string, "
       + ", ".join(f"x{y} double" for y in range(2010, 2020)))
    found = unit_slip_candidates(panel).select("country_code", "year", "typical_value", "corrected_value").collect()
    assert sorted(map(tuple, found)) == [("B", 2011, 4.0, 4.0), ("D", 2014, 7.0, 7.0)]


def test_a_series_that_is_wrong_throughout(spark):
    columns = [f"x{y}" for y in range(2010, 2020)]
    rows = [(f"E{k}", "High income", "share", *[30.0 + k + y for y in range(10)]) for k in range(30)]
    rows += [("W", "High income", "share", *[45_000.0] * 10), ("L", "High income", "share", *[99.0] * 10)]
    panel = spark.createDataFrame(rows, "country_code string, income_group string, indicator_code string, "
                                  + ", ".join(f"{c} double" for c in columns))
    found = unit_slip_candidates(panel).collect()
    assert [r.country_code for r in found] == ["W"] * 10 and {r.corrected_value for r in found} == {45.0}


def test_taken_names_get_the_next_free_suffix(spark):
    raw = ["a", "a_2", "a", "A", "2010"]
    expected = ["a", "a_2", "a_3", "a_4", "x2010"]
    assert clean_names(raw) == expected
    table = spark.createDataFrame([("t", i, name) for i, name in enumerate(raw)], "source_table string, position int, raw_name string")
    assert [r.clean_name for r in clean_header_table(table).orderBy("position").collect()] == expected


def test_files_with_columns_in_another_order_are_refused(spark, scratch):
    for name, text in (("1.csv", "Name,Code\nAlpha,A\n" * 1), ("2.csv", "Code,Name\nB,Beta\n")):
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_headed_csv(spark, scratch).collect()


def test_quantiles_are_equal_to_the_bit_whatever_the_group_size(spark):
    values = spark.range(5000).selectExpr("id % 3 g", "pow(sin(id), 3) * 17.3 v")
    whole, bracketed = (sorted(map(tuple, exact_quantiles(values, ["g"], "v", [0.25, 0.5, 0.75], whole_below=n)
                                   .select("g", "n", "q0", "q1", "q2").collect())) for n in (100_000, 10))
    assert whole == bracketed

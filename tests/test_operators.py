"""Edge cases of the single operators and column functions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from panelkit.functions import (
    fill_down_up,
    latest_period,
    latest_value,
    period_from_name,
    row_null_count,
)
from panelkit.operators import (
    box_outliers,
    box_summary,
    complete_categories,
    drop_empty_rows,
    fill_down_up_long,
    focal_group,
    focal_value,
    group_mean_sd,
    histogram,
    join_indicators,
    lag_abs_change,
    missing_percent,
    rename_column,
    select_range,
    unpivot_periods,
)
from panelkit.sources import clean_names

YEARS = [f"x{y}" for y in range(2010, 2020)]


def wide(spark, rows, cols):
    schema = ", ".join(f"{c} double" for c in cols)
    return spark.createDataFrame(rows, schema)


def test_clean_names_snake_case_and_repeats():
    assert clean_names(["Country Code", "2010", "Value", "value"]) == ["country_code", "x2010", "value", "value_2"]
    assert clean_names(["  Income  Group ", "GDP (US$)", "3rd-Quintile"]) == [
        "income_group", "gdp_us", "x3rd_quintile"]


def test_select_range_by_position(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, d int")
    assert select_range(df, "b", "c", before=["d"]).columns == ["d", "b", "c"]
    with pytest.raises(ValueError):
        select_range(df, "c", "b")


def test_rename_absent_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    assert rename_column(df, "a", "b").columns == ["b"]
    with pytest.raises(ValueError):
        rename_column(df, "zz", "b")


def test_drop_empty_rows_keeps_nine_of_ten_missing(spark):
    rows = [tuple([1.0] + [None] * 9), tuple([None] * 10)]
    out = drop_empty_rows(wide(spark, rows, YEARS), YEARS).collect()
    assert len(out) == 1 and out[0]["x2010"] == 1.0


def test_focal_group_null_key_gives_null(spark):
    df = spark.createDataFrame([("BRA", "G"), ("AAA", "G"), (None, "G")], "k string, g string")
    got = [r[0] for r in df.select(focal_group("k", "g", "BRA", "Brazil")).collect()]
    assert got == ["Brazil", "G", None]


def test_unpivot_keeps_missing_cells(spark):
    df = spark.createDataFrame([("A", 1.0, None)], "id string, x2010 double, x2011 double")
    out = unpivot_periods(df, ["id"], ["x2010", "x2011"]).orderBy("year").collect()
    assert [(r.year, r.value) for r in out] == [(2010, 1.0), (2011, None)]


def test_period_from_name(spark):
    df = spark.createDataFrame([("x2015",)], "n string")
    assert df.select(period_from_name("n")).first()[0] == 2015


def test_focal_value_none_one_several(spark):
    base = spark.range(2).select(F.col("id").alias("bin"))
    empty = spark.createDataFrame([], "v double")
    assert [r.f for r in base.withColumn("f", focal_value(empty, "v")).collect()] == [None, None]
    one = spark.createDataFrame([(3.5,)], "v double")
    assert {r.f for r in base.withColumn("f", focal_value(one, "v")).collect()} == {3.5}
    two = spark.createDataFrame([(1.0,), (2.0,)], "v double")
    with pytest.raises(Exception):
        base.withColumn("f", focal_value(two, "v")).collect()


def test_group_mean_sd(spark):
    df = spark.createDataFrame([("a", 2.0), ("a", 4.0), ("a", 6.0), ("b", 5.0), ("b", None)], "g string, v double")
    got = {r.g: (r.mean, r.sd) for r in group_mean_sd(df, ["g"], "v").collect()}
    assert got["a"] == (4.0, 2.0)
    assert got["b"] == (5.0, None)


def test_missing_percent_truncates_after_dividing(spark):
    rows = [(None,)] * 29 + [(1.0,)] * 71
    df = spark.createDataFrame(rows, "v double")
    assert missing_percent(df, "v").first()[0] == 28
    assert missing_percent(spark.createDataFrame([], "v double"), "v").first()[0] is None


def test_histogram_bins_centred_closed_right(spark):
    df = spark.createDataFrame([(77.5,), (80.0,), (82.5,), (82.6,), (95.0,), (None,)], "v double")
    got = [(r.bin_center, r.n) for r in histogram(df, "v", 5.0).orderBy("bin").collect()]
    assert got == [(80.0, 3), (85.0, 1), (90.0, 0), (95.0, 1)]


def test_histogram_counts_sum_to_finite_values(spark):
    vals = [(0.05,), (0.1,), (0.0,), (0.025,), (float("nan"),), (float("inf"),), (0.3,)]
    df = spark.createDataFrame(vals, "v double")
    out = histogram(df, "v", 0.025).collect()
    assert sum(r.n for r in out) == 5
    assert [r.bin for r in sorted(out, key=lambda r: r.bin)] == list(range(0, 13))


def test_histogram_of_nothing_is_empty(spark):
    assert histogram(spark.createDataFrame([], "v double"), "v", 5.0).count() == 0


@pytest.mark.parametrize("values, quartiles, whiskers, outliers", [
    ([1, 2, 3, 4, 5, 40], (2.25, 3.5, 4.75), (1.0, 5.0), [40.0]),
    ([0, 0, 0, 100], (0.0, 0.0, 25.0), (0.0, 25.0), [100.0]),
])
def test_box_summary_and_outliers(spark, values, quartiles, whiskers, outliers):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    r = box_summary(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == quartiles
    assert (r.whisker_low, r.whisker_high) == whiskers
    assert r.n_outliers == len(outliers) and r.n == len(values)
    assert sorted(x.v for x in box_outliers(df, ["g"], "v").collect()) == outliers


def test_fill_row_wise_and_long_agree(spark):
    cols = ["x2010", "x2011", "x2012", "x2013", "x2014"]
    df = wide(spark, [(None, 3.0, None, 7.0, None), (None, None, None, None, None)], cols)
    got = [tuple(r) for r in df.select(*fill_down_up(cols)).collect()]
    assert got == [(3.0, 3.0, 3.0, 7.0, 7.0), (None, None, None, None, None)]
    long = spark.createDataFrame(
        [("a", 2010 + i, v) for i, v in enumerate([None, 3.0, None, 7.0, None])]
        + [("b", 2010, None), ("b", 2011, None)], "s string, year int, value double")
    out = fill_down_up_long(long, ["s"], "year", "value").orderBy("s", "year").collect()
    assert [r.value for r in out] == [3.0, 3.0, 3.0, 7.0, 7.0, None, None]


def test_lag_abs_change(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 2, 12.0), ("a", 3, 9.0)], "s string, t int, v double")
    out = lag_abs_change(df, ["s"], "t", "v").orderBy("t").collect()
    assert [r.abs_change for r in out] == [None, 2.0, 3.0]


def test_latest_value_and_year(spark):
    df = wide(spark, [(1.0, None, 3.0, None, None)], ["x2015", "x2016", "x2017", "x2018", "x2019"])
    r = df.select(latest_value(df.columns).alias("v"), latest_period(df.columns).alias("y")).first()
    assert (r.v, r.y) == (3.0, 2017)


def test_row_null_count(spark):
    df = wide(spark, [(1.0, None, None)], ["a", "b", "c"])
    assert df.select(row_null_count(df.columns)).first()[0] == 2


def test_complete_categories_keeps_blank_slot(spark):
    res = spark.createDataFrame([("a", 1.0)], "k string, m double")
    out = complete_categories(res, "k", ["a", "b"]).orderBy("position").collect()
    assert [(r.k, r.position, r.m) for r in out] == [("a", 1, 1.0), ("b", 2, None)]


def test_join_indicators_suffixes_clashes(spark):
    a = spark.createDataFrame([("A", 2019, 1.0, "g")], "c string, y int, v double, grp string")
    b = spark.createDataFrame([("A", 2019, 2.0, "g")], "c string, y int, v double, grp string")
    out = join_indicators(a, b, ["c", "y"])
    assert out.columns == ["c", "y", "v_x", "grp_x", "v_y", "grp_y"]
    assert math.isclose(out.first().v_y, 2.0)


def test_code_prefilter_keeps_padded_codes(spark, scratch):
    from panelkit.sources.tables import FACTS_SCHEMA, load_facts

    years = [None] * 22
    rows = [
        ("A", "AAA", "n", "SE.SEC.NENR", *years),
        ("B", "BBB", "n", "SE.SEC.NENR  ", *years),
        ("C", "CCC", "n", " SE.SEC.NENR", *years),
        ("D", "DDD", "n", "SE.SEC.NENRX", *years),
        ("E", "EEE", "n", "SE.PRM.NENR", *years),
        ("F", "FFF", "n", "", *years),
    ]
    spark.createDataFrame(rows, FACTS_SCHEMA).write.parquet(f"{scratch}/indicator_facts.parquet")
    got = load_facts(spark, scratch, ["SE.SEC.NENR"]).select("country_code").collect()
    assert sorted(r[0] for r in got) == ["AAA", "BBB", "CCC"]
    whole = load_facts(spark, scratch).filter("indicator_code = 'SE.SEC.NENR'").count()
    assert whole == 3


def test_join_summary_same_rows_broadcast_or_shuffled(spark):
    from panelkit.operators.joins import join_summary

    rows = spark.createDataFrame(
        [("hot", float(i)) for i in range(300)] + [("a", 1.0), ("b", None), (None, 2.0)], "k string, v double")
    summary = rows.groupBy("k").agg(F.avg("v").alias("m"))
    small = join_summary(rows, summary, ["k"])
    large = join_summary(rows, summary, ["k"], max_broadcast_rows=0)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    assert small.count() == 302  # the NULL key matches nothing
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = join_summary(rows, summary, ["k"], max_broadcast_rows=0)._jdf.queryExecution().executedPlan()
        hinted = join_summary(rows, summary, ["k"])._jdf.queryExecution().executedPlan()
        shuffled, hinted = shuffled.toString(), hinted.toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in shuffled

"""The history of cells against merging, and past states against merging only earlier releases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelkit import queries
from panelkit.plans import history


def rows(df, *columns):
    return sorted(map(str, map(tuple, df.select(*columns).collect())))


@pytest.fixture(scope="module")
def revised(spark):
    """A history made up for the test: quiet and revised series, a removed cell, repeated and missing values and keys."""
    code = "SE.PRM.NENR"
    cells = [
        ("AAA", code, 2015, 50.0, None, None, None), ("AAA", code, 2016, 52.0, None, None, None), ("AAA", code, 2016, 54.0, None, None, None),
        ("BBB", code, 2015, 60.0, None, None, "2020-02-10"), ("BBB", code, 2015, 66.0, None, None, "2020-02-10"),
        ("BBB", code, 2015, 61.0, 1, "2020-02-10", "2020-02-20"), ("BBB", code, 2015, 62.0, 2, "2020-02-20", "2020-05-01"),
        ("BBB", code, 2015, None, 3, "2020-05-01", None), ("BBB", code, 2019, 70.0, 4, "2020-04-30T23:59:59", None),
        ("CCC", code, 2017, 80.0, None, None, "2020-03-01"), ("CCC", code, 2017, None, 5, "2020-03-01", "2020-05-02"),
        ("CCC", code, 2017, 81.0, 6, "2020-05-02", None), ("DDD", code, 2017, 90.0, None, None, None),
        (None, code, 2017, 10.0, None, None, None), ("AAA", None, 2017, 10.0, None, None, None), ("AAA", code, None, 10.0, None, None, None)]
    types = "country_code string, indicator_code string, year int, value double, release_id long, valid_from string, valid_to string"
    past = spark.createDataFrame(cells, types).withColumns({c: F.col(c).cast("timestamp") for c in ("valid_from", "valid_to")})
    economies = spark.createDataFrame([("AAA", "High income"), ("BBB", "High income"), ("CCC", "High income"), ("CCC", "High income"),
                                       ("DDD", None), (None, "High income")], "country_code string, income_group string")
    times = [(t,) for t in ("2020-01-05", "2020-02-10", "2020-03-01", "2020-05-01", "2020-06-30", None)]
    releases = spark.createDataFrame(times, "released_at string").select(F.col("released_at").cast("timestamp"))
    return past, economies, releases


def test_quiet_months_do_not_multiply_cells(revised):
    past, _, releases = revised
    cells = history.steady_cells(past, releases.agg(F.collect_set(F.trunc("released_at", "month"))).scalar())
    found = {(r.country_code, r.year, r.since.month, r.until.month, r.value) for r in cells.where("country_code IN ('AAA', 'BBB')").collect()}
    assert found == {("AAA", 2015, 1, 7, 50.0), ("AAA", 2016, 1, 7, 53.0), ("BBB", 2015, 1, 2, 63.0), ("BBB", 2015, 2, 4, 62.0),
                     ("BBB", 2015, 4, 5, 62.0), ("BBB", 2019, 4, 5, 70.0), ("BBB", 2019, 5, 7, 70.0)}

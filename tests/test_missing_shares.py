"""Missing shares on plain numbers: 29 of 100 cells are missing everywhere."""

from __future__ import annotations

import pytest

from panelkit import queries
from panelkit.plans import education as edu
from panelkit.plans import indicators as ind
from panelkit.plans.report import report_figures
from panelkit.vocabulary import CHILD_EMPLOYMENT_CODE, ENROLLMENT_CODES, INCOME_SHARE_CODES, SPENDING_CODE, year_columns


@pytest.fixture(scope="module")
def panel(spark):
    """Ten rows of ten years for one series of each kind, twenty for enrollment, which uses five years."""
    rows = []
    for code, n, first in ((SPENDING_CODE, 10, 0), (CHILD_EMPLOYMENT_CODE, 10, 0), (INCOME_SHARE_CODES[0], 10, 0),
                           (ENROLLMENT_CODES[0], 20, 5)):
        missing = 29
        for _ in range(n):
            cells = [1.0] * 10
            for year in range(first, 10 - (first == 0)):
                if missing:
                    cells[year], missing = None, missing - 1
            rows.append(("AAA", "High income", code, *cells))
    return spark.createDataFrame(rows, "country_code string, income_group string, indicator_code string, "
                                 + ", ".join(f"{c} double" for c in year_columns(2010, 2019)))


def test_single_figures(panel):
    assert edu.enrollment_missing(panel).first()[0] == 28
    for share in (edu.spending_missing, edu.child_employment_missing, edu.income_share_missing):
        assert share(panel).first()[0] == 29


def test_report_figures(panel):
    got = {r.figure: r.value for r in report_figures(panel).collect()}
    assert [got[k] for k in ("enrollment_missing", "spending_missing", "child_employment_missing",
                             "income_share_missing")] == [28, 29, 29, 29]


def test_profiles(spark, panel):
    others = panel.filter(panel.indicator_code == SPENDING_CODE)
    assert [r.missing_percent for r in ind.indicator_missing_profile(others).collect()] == [29]
    assert [r.missing_percent for r in ind.economy_missing_profile(others).collect()] == [29]
    series = spark.createDataFrame([(SPENDING_CODE, "Spending")], "series_code string, topic string")
    assert [r.missing_percent for r in ind.topic_coverage(others, series).collect()] == [29]

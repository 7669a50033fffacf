"""The whole report on a 19-row panel read from raw CSV files, with answers
worked out by hand. All codes and values are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.plans import education as edu
from panelkit.plans.panel import clean_panel
from panelkit.sources import read_headed_csv

FACTS_CSV = """Country Code,Indicator Code,2010,2011,2012,2013,2014,2015,2016,2017,2018,2019
BRA,SE.SEC.NENR,,,,,70,,80,,82,
AAA,SE.SEC.NENR,,,,,,90,91,92,93,94
BBB,SE.SEC.NENR,,,,,,,,,NA,98
CCC,SE.SEC.NENR,60,,,,,,,,,
DDD,SE.SEC.NENR,,,,,,,,,,
EEE,SE.SEC.NENR,,,,,,,,71,,
WLD,SE.SEC.NENR,,,,,,,,,,66
ZZZ,SE.SEC.NENR,,,,,,,,,,50
BRA,SE.XPD.TOTL.GD.ZS,,,,,,,,,6,
AAA,SE.XPD.TOTL.GD.ZS,4,,,,,,,,,5
BBB,SE.XPD.TOTL.GD.ZS,,,3,,,,,,,
BRA,NY.GDP.PCAP.KD,8000,,,,,,,,,8500
AAA,NY.GDP.PCAP.KD,,,,,,40000,,,,
BRA,SL.TLF.0714.ZS,,,,,,2.5,,,,
CCC,SL.TLF.0714.ZS,,10,9,,,,,,,
DDD,SL.TLF.0714.ZS,,,,,,30,,28,,
BRA,SI.DST.05TH.20,,57,,,,56,,,,58
AAA,SI.DST.05TH.20,40,,,,,,,,,
BBB,SI.DST.05TH.20,42,,,,,,43,,,
"""

COUNTRIES_CSV = '''Country Code,Income Group
BRA,Upper middle income
AAA,High income
BBB,High income
CCC,Upper middle income
DDD,Low income
EEE,Upper middle income
WLD,""
'''

FACTS_SCHEMA = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("indicator_code", T.StringType())]
    + [T.StructField(f"x{y}", T.DoubleType()) for y in range(2010, 2020)]
)


@pytest.fixture(scope="module")
def panel(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("raw")
    for name, text in (("facts", FACTS_CSV), ("countries", COUNTRIES_CSV)):
        os.makedirs(root / name)
        (root / name / "part.csv").write_text(text)
    facts = read_headed_csv(spark, str(root / "facts"), schema=FACTS_SCHEMA)
    countries = read_headed_csv(spark, str(root / "countries"))
    return clean_panel(facts, countries).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_clean_panel(panel):
    assert panel.count() == 16
    codes = {(r.country_code, r.indicator_code) for r in panel.collect()}
    assert ("DDD", "SE.SEC.NENR") not in codes
    assert not any(c in ("WLD", "ZZZ") for c, _ in codes)
    assert {r.income_group for r in panel.filter("country_code = 'BRA'").collect()} == {"Brazil"}


def test_missing_shares(panel):
    assert one(edu.enrollment_missing(panel)) == 64
    assert one(edu.spending_missing(panel)) == 86
    assert one(edu.child_employment_missing(panel)) == 83
    assert one(edu.income_share_missing(panel)) == 80


def test_enrollment_trend(panel):
    t = {(r.income_group, r.year): r for r in edu.enrollment_trend(panel).collect()}
    assert len(t) == 15
    assert t[("Brazil", 2015)].mean == 80 and t[("Brazil", 2015)].sd is None
    assert t[("High income", 2019)].mean == 96
    assert t[("High income", 2019)].sd == pytest.approx(2.828427, abs=1e-6)
    assert {r.mean for k, r in t.items() if k[0] == "Upper middle income"} == {71.0}
    assert t[("Brazil", 2015)].position == 1 and t[("Brazil", 2015)].label == "Secondary Education"


def test_secondary_histogram(panel):
    rows = edu.secondary_enrollment_histogram(panel).orderBy("bin").collect()
    assert [(r.bin_center, r.n) for r in rows] == [(70.0, 1), (75.0, 0), (80.0, 1)]
    assert {r.focal_value for r in rows} == {82.0}


def test_spending(panel):
    share = {(r.income_group, r.year): r for r in edu.spending_share_trend(panel).collect()}
    assert len(share) == 20
    assert share[("High income", 2019)].mean == 4
    assert share[("High income", 2019)].sd == pytest.approx(1.414214, abs=1e-6)
    pc = edu.spending_per_capita(panel)
    rows = {(r.country_code, r.year): r.gdp_spent_per_capita for r in pc.collect()}
    assert len(rows) == 20 and not any(c == "BBB" for c, _ in rows)
    assert rows[("BRA", 2019)] == pytest.approx(510) and rows[("AAA", 2019)] == pytest.approx(2000)
    trend = {(r.income_group, r.year): r for r in edu.spending_per_capita_trend(pc).collect()}
    assert len(trend) == 20 and all(r.sd is None for r in trend.values())
    assert trend[("Brazil", 2010)].mean == pytest.approx(480)
    assert trend[("High income", 2010)].mean == pytest.approx(1600)
    hist = edu.spending_per_capita_histogram(pc).orderBy("bin").collect()
    assert [r.bin_center for r in hist] == [600.0 + 200 * i for i in range(8)]
    assert [r.n for r in hist] == [1, 0, 0, 0, 0, 0, 0, 1]
    assert all(r.focal_value == pytest.approx(510) for r in hist)


def test_child_employment_box(panel):
    box = {r.income_group: r for r in edu.child_employment_box(panel).collect()}
    assert len(box) == 5
    assert box["Brazil"].median == 2.5 and box["Low income"].median == 28
    for g in ("High income", "Upper middle income", "Lower middle income"):
        assert box[g].n == 0 and box[g].median is None
    assert edu.child_employment_outliers(panel).count() == 0


def test_income_shares(panel):
    assert one(edu.income_share_max_change(panel)) == 2
    hist = edu.income_share_change_histogram(panel).collect()
    assert len(hist) == 81 and sum(r.n for r in hist) == 18
    counts = {r.bin: r.n for r in hist if r.n}
    assert counts == {0: 15, 20: 1, 40: 1, 80: 1}
    prof = {(r.income_group, r.indicator_code): r for r in edu.income_share_profile(panel).collect()}
    assert len(prof) == 25
    top = "SI.DST.05TH.20"
    assert prof[("Brazil", top)].mean == 58 and prof[("Brazil", top)].label == "Highest 20%"
    assert prof[("High income", top)].mean == 41.5
    assert prof[("High income", top)].sd == pytest.approx(2.121320, abs=1e-6)
    assert prof[("Low income", top)].mean is None and prof[("Brazil", top)].label_position == 1


def test_focal_trend_defaults_equal_flagship(panel, spark, tmp_path_factory):
    from panelkit.plans.education import focal_trend
    root = tmp_path_factory.mktemp("raw2")
    for name, text in (("facts", FACTS_CSV), ("countries", COUNTRIES_CSV)):
        os.makedirs(root / name)
        (root / name / "part.csv").write_text(text)
    facts = read_headed_csv(spark, str(root / "facts"), schema=FACTS_SCHEMA)
    countries = read_headed_csv(spark, str(root / "countries"))
    a = focal_trend(facts, countries, "BRA", "Brazil").collect()
    b = edu.enrollment_trend(panel).drop("label").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    other = focal_trend(facts, countries, "AAA", "Focal").filter(F.col("income_group") == "Focal").collect()
    assert {r.position for r in other} == {1} and len(other) == 5

"""One function per analysis, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the panel's tables as ``<name>.parquet``
(``indicator_facts``, ``economies``, ``indicator_series``,
``observation_releases``). Each function reads what it needs and returns a
lazy DataFrame; jobs whose purpose is to store a table write it below the
session's shared folder (``spark.checkpoint.dir``) and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans import group_comparison, history
from panelkit.plans import education as edu
from panelkit.plans import indicators as ind
from panelkit.plans import quality, report
from panelkit.plans.panel import by_indicator
from panelkit.plans.panel import clean_panel as build_clean_panel
from panelkit.session import ensure_checkpoint_dir, run_dir
from panelkit.sources.tables import FACTS_YEAR_COLUMNS, load_economies, load_facts, load_releases, load_series, read_table
from panelkit.sources.versions import VersionedTable
from panelkit.vocabulary import (
    CHILD_EMPLOYMENT_CODE,
    ENROLLMENT_CODES,
    FOCAL_CODE,
    FOCAL_LABEL,
    GDP_PER_CAPITA_CODE,
    HIGHEST_SHARE_CODE,
    INCOME_SHARE_CODES,
    LOWEST_SHARE_CODE,
    POPULATION_CODE,
    RECENT,
    SECONDARY_ENROLLMENT_CODE,
    SPENDING_CODE,
)

# Series each fixed analysis reads; only these rows leave the facts scan.
PER_CAPITA_CODES = [SPENDING_CODE, GDP_PER_CAPITA_CODE]
PAIR_CODES = [SPENDING_CODE, SECONDARY_ENROLLMENT_CODE]
REPORT_CODES = ENROLLMENT_CODES + [SPENDING_CODE, CHILD_EMPLOYMENT_CODE] + INCOME_SHARE_CODES


def feed_files(data_dir: str) -> tuple[str, str]:
    """The revision feed of ``data_dir`` as a stream source: folder and file glob."""
    return data_dir.rstrip("/"), "observation_releases.parquet"


def cleaned(spark: SparkSession, data_dir: str, indicators: list[str] | None = None) -> DataFrame:
    """The cleaned panel of ``data_dir``, as a lazy plan; with ``indicators``,
    only their series are read from the facts."""
    return build_clean_panel(load_facts(spark, data_dir, indicators), load_economies(spark, data_dir))


def enrollment_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing enrollment cells, 2015-2019, before filling."""
    return edu.enrollment_missing(cleaned(spark, data_dir, ENROLLMENT_CODES))


def enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of gap-filled enrollment per group, level and year."""
    return edu.enrollment_trend(cleaned(spark, data_dir, ENROLLMENT_CODES))


def secondary_enrollment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 secondary enrollment bins, Upper middle income plus the focal economy."""
    return edu.secondary_enrollment_histogram(cleaned(spark, data_dir, [SECONDARY_ENROLLMENT_CODE]))


def spending_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing education-spending cells, 2010-2019."""
    return edu.spending_missing(cleaned(spark, data_dir, [SPENDING_CODE]))


def spending_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of filled education spending (% of GDP) per group and year."""
    return edu.spending_share_trend(cleaned(spark, data_dir, [SPENDING_CODE]))


def spending_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education spending per person per economy and year."""
    return edu.spending_per_capita(cleaned(spark, data_dir, PER_CAPITA_CODES))


def spending_per_capita_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of spending per capita per group and year."""
    return edu.spending_per_capita_trend(edu.spending_per_capita(cleaned(spark, data_dir, PER_CAPITA_CODES)))


def spending_per_capita_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 spending-per-capita bins, High income plus the focal economy."""
    return edu.spending_per_capita_histogram(edu.spending_per_capita(cleaned(spark, data_dir, PER_CAPITA_CODES)))


def child_employment_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing child-employment cells over ten years."""
    return edu.child_employment_missing(cleaned(spark, data_dir, [CHILD_EMPLOYMENT_CODE]))


def child_employment_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of latest child employment, all five groups."""
    return edu.child_employment_box(cleaned(spark, data_dir, [CHILD_EMPLOYMENT_CODE]))


def child_employment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economies beyond their group's child-employment fences."""
    return edu.child_employment_outliers(cleaned(spark, data_dir, [CHILD_EMPLOYMENT_CODE]))


def income_share_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing income-quintile cells, 2010-2019."""
    return edu.income_share_missing(cleaned(spark, data_dir, INCOME_SHARE_CODES))


def income_share_max_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest year-on-year change of a group's mean quintile share."""
    return edu.income_share_max_change(cleaned(spark, data_dir, INCOME_SHARE_CODES))


def income_share_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of group-level year-on-year quintile-share changes."""
    return edu.income_share_change_histogram(cleaned(spark, data_dir, INCOME_SHARE_CODES))


def income_share_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 quintile shares per group, every group and quintile listed."""
    return edu.income_share_profile(cleaned(spark, data_dir, INCOME_SHARE_CODES))


def focal_trend_any_economy(spark: SparkSession, data_dir: str, focal: str = FOCAL_CODE,
                            label: str = FOCAL_LABEL, codes: list[str] | None = None,
                            first: int = RECENT[0], last: int = RECENT[1]) -> DataFrame:
    """The group comparison with any economy split out; defaults give the flagship."""
    codes = codes or ENROLLMENT_CODES
    return edu.focal_trend(load_facts(spark, data_dir, codes), load_economies(spark, data_dir),
                           focal, label, codes, first, last)


def indicator_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell share of every indicator, 2010-2019."""
    return ind.indicator_missing_profile(cleaned(spark, data_dir))


def economy_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell share of every economy, 2010-2019."""
    return ind.economy_missing_profile(cleaned(spark, data_dir))


def topic_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-cell share and series count per catalog topic."""
    return ind.topic_coverage(cleaned(spark, data_dir), load_series(spark, data_dir))


def indicator_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economies reporting each indicator per year, observed and filled."""
    return ind.indicator_coverage_by_year(cleaned(spark, data_dir))


def income_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economies and cleaned series per income group."""
    return ind.income_group_counts(cleaned(spark, data_dir))


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First six rows of the cleaned panel in key order."""
    return ind.panel_preview(cleaned(spark, data_dir))


def series_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observed value and year of every cleaned series."""
    return ind.series_latest_values(cleaned(spark, data_dir))


def series_yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year absolute change of every filled series."""
    return ind.series_yoy_change(cleaned(spark, data_dir))


def series_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line trend of every cleaned series."""
    return ind.series_linear_trend(cleaned(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten largest 2018-2019 changes per indicator."""
    return ind.top_movers(cleaned(spark, data_dir))


def group_trend_all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trend of filled values for every indicator, 2010-2019."""
    return ind.group_trend_all_indicators(cleaned(spark, data_dir))


def group_yoy_change_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of each group's mean, every indicator."""
    return ind.group_yoy_change_all(cleaned(spark, data_dir))


def focal_gap_to_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal economy's distance from each group's mean."""
    return ind.focal_gap_to_groups(cleaned(spark, data_dir))


def focal_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal economy's percentile among Upper middle income peers."""
    return ind.focal_percentile_rank(cleaned(spark, data_dir))


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins of 2019 filled population for all groups, focal value marked."""
    return ind.value_histogram(cleaned(spark, data_dir, [POPULATION_CODE]))


def indicator_box_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot statistics of latest values per indicator and group."""
    return ind.indicator_box_by_group(cleaned(spark, data_dir))


def indicator_outliers_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series outside their group's box-plot fences."""
    return ind.indicator_outliers_by_group(cleaned(spark, data_dir))


def approx_box_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per indicator and group."""
    return ind.approx_box_by_group(cleaned(spark, data_dir))


def approx_indicator_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of latest values per indicator."""
    return ind.approx_indicator_deciles(cleaned(spark, data_dir))


def approx_economies_per_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct economies per indicator in the raw facts."""
    return ind.approx_economies_per_indicator(load_facts(spark, data_dir))


def indicator_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of spending and secondary enrollment per year."""
    return ind.indicator_pair_correlation(cleaned(spark, data_dir, PAIR_CODES))


def spending_enrollment_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of enrollment on spending per year."""
    return ind.spending_enrollment_regression(cleaned(spark, data_dir, PAIR_CODES))


def income_share_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-to-lowest quintile share ratio per group and year."""
    return ind.income_share_ratio(cleaned(spark, data_dir, [HIGHEST_SHARE_CODE, LOWEST_SHARE_CODE]))


def unit_slip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed cells that look like unit slips."""
    return ind.unit_slip_candidates(cleaned(spark, data_dir))


def regression_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells filled from a pooled per-indicator trend model."""
    return ind.regression_gap_fill(cleaned(spark, data_dir))


def gap_fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out error of carried-value and model gap filling per indicator."""
    return ind.gap_fill_accuracy(cleaned(spark, data_dir))


# -- jobs that store tables ---------------------------------------------------------


# -- the revision feed ---------------------------------------------------------------


# -- the report ------------------------------------------------------------------------

def report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five printed figures of the report."""
    return report.report_figures(cleaned(spark, data_dir, REPORT_CODES))


def report_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's printed sentences."""
    return report.report_messages(report.report_figures(cleaned(spark, data_dir, REPORT_CODES)))


# Analyses of the report, each a function of the cleaned panel.
REPORT_ANALYSES = {
    "enrollment_missing": edu.enrollment_missing,
    "enrollment_trend": edu.enrollment_trend,
    "secondary_enrollment_histogram": edu.secondary_enrollment_histogram,
    "spending_missing": edu.spending_missing,
    "spending_share_trend": edu.spending_share_trend,
    "spending_per_capita": edu.spending_per_capita,
    "spending_per_capita_trend": lambda p: edu.spending_per_capita_trend(edu.spending_per_capita(p)),
    "spending_per_capita_histogram": lambda p: edu.spending_per_capita_histogram(edu.spending_per_capita(p)),
    "child_employment_missing": edu.child_employment_missing,
    "child_employment_box": edu.child_employment_box,
    "child_employment_outliers": edu.child_employment_outliers,
    "income_share_missing": edu.income_share_missing,
    "income_share_max_change": edu.income_share_max_change,
    "income_share_change_histogram": edu.income_share_change_histogram,
    "income_share_profile": edu.income_share_profile,
    "panel_preview": ind.panel_preview,
    "report_figures": report.report_figures,
    "report_messages": lambda p: report.report_messages(report.report_figures(p)),
}


def population_weighted_enrollment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment per group, level and year weighted by population."""
    return edu.population_weighted_enrollment_trend(cleaned(spark, data_dir, ENROLLMENT_CODES + [POPULATION_CODE]))


# -- beyond the report -------------------------------------------------------------------


def enrollment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spending, child employment and income concentration together against enrollment."""
    codes = ENROLLMENT_CODES + [SPENDING_CODE, CHILD_EMPLOYMENT_CODE, HIGHEST_SHARE_CODE]
    return group_comparison.enrollment_drivers(cleaned(spark, data_dir, codes))


def enrollment_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship enrollment means with 95% confidence intervals."""
    return group_comparison.enrollment_confidence(cleaned(spark, data_dir, ENROLLMENT_CODES))


def group_distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far apart the income groups' distributions of each indicator lie."""
    return group_comparison.group_distribution_distance(cleaned(spark, data_dir))

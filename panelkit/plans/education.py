"""The education comparison: enrollment, spending, child employment, income shares.

Each function takes the cleaned panel (``plans.panel.clean_panel``) and returns
the table behind one figure or chart of the report. Codes, groups and years
default to the report's and can be changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.labels import category_position, label_codes
from panelkit.functions.row import latest_value, percent_of
from panelkit.operators.aggregate import missing_cell_percent, with_band
from panelkit.operators.distribution import box_outliers, box_summary, histogram, stored_values
from panelkit.operators.joins import complete_categories, focal_value, join_indicators
from panelkit.operators.window import lag_abs_change
from panelkit.plans.panel import filled_long, filled_wide, group_trend
from panelkit.vocabulary import (
    CHILD_EMPLOYMENT_CODE,
    DECADE,
    ENROLLMENT_CODES,
    ENROLLMENT_LABELS,
    FOCAL_LABEL,
    GDP_PER_CAPITA_CODE,
    GROUP_ORDER,
    INCOME_SHARE_CODES,
    INCOME_SHARE_DISPLAY_ORDER,
    INCOME_SHARE_LABELS,
    RECENT,
    SECONDARY_ENROLLMENT_CODE,
    SPENDING_CODE,
    year_columns,
)


def _rows(panel: DataFrame, codes: list[str]) -> DataFrame:
    return panel.filter(F.col("indicator_code").isin(codes))


def cells_missing(panel: DataFrame, codes: list[str], first: int, last: int,
                  divide_first: bool = False) -> DataFrame:
    """One row: truncated percent of missing cells of the codes' cleaned rows in
    ``first..last``, before any filling; NULL without cells."""
    return missing_cell_percent(_rows(panel, codes), year_columns(first, last), divide_first=divide_first)


def enrollment_missing(panel: DataFrame) -> DataFrame:
    """Missing share of the three enrollment series, 2015-2019, dividing first as the report does."""
    return cells_missing(panel, ENROLLMENT_CODES, *RECENT, divide_first=True)


def spending_missing(panel: DataFrame) -> DataFrame:
    """Missing share of education spending (% of GDP), 2010-2019."""
    return cells_missing(panel, [SPENDING_CODE], *DECADE)


def child_employment_missing(panel: DataFrame) -> DataFrame:
    """Missing share of child employment over all ten years."""
    return cells_missing(panel, [CHILD_EMPLOYMENT_CODE], *DECADE)


def income_share_missing(panel: DataFrame) -> DataFrame:
    """Missing share of the five income-quintile series, 2010-2019."""
    return cells_missing(panel, INCOME_SHARE_CODES, *DECADE)


def indicator_trend(panel: DataFrame, codes: list[str], first: int, last: int,
                    order: list[str] | None = None) -> DataFrame:
    """Mean and spread of gap-filled values per (income group, indicator, year).

    Years are cut to ``first..last`` before filling, so an earlier value never
    reaches the span.
    """
    long = filled_long(_rows(panel, codes), first, last)
    return group_trend(long, order=order)


def enrollment_trend(panel: DataFrame, codes: list[str] | None = None,
                     first: int = RECENT[0], last: int = RECENT[1]) -> DataFrame:
    """Flagship: gap-filled enrollment per income group, level and year, 2015-2019."""
    trend = indicator_trend(panel, codes or ENROLLMENT_CODES, first, last)
    return trend.select(
        "income_group", "indicator_code",
        label_codes("indicator_code", ENROLLMENT_LABELS).alias("label"),
        "year", "mean", "sd", "lower", "upper", "position",
    )


def _with_marker(bins: DataFrame, focal: F.Column) -> DataFrame:
    return bins.withColumn("focal_value", focal)


def secondary_enrollment_histogram(panel: DataFrame, year: int = RECENT[1],
                                   groups: tuple[str, ...] = (FOCAL_LABEL, "Upper middle income"),
                                   width: float = 5.0) -> DataFrame:
    """Bins of filled secondary enrollment in one year for the focal economy and
    its peers, with the focal value on every row."""
    long = filled_long(_rows(panel, [SECONDARY_ENROLLMENT_CODE]), *RECENT)
    vals = stored_values(long.filter((F.col("year") == year) & F.col("income_group").isin(list(groups))), "value")
    focal = focal_value(vals.filter(F.col("income_group") == FOCAL_LABEL), "value",
                        "focal secondary enrollment")
    return _with_marker(histogram(vals, "value", width), focal)


def spending_share_trend(panel: DataFrame) -> DataFrame:
    """Gap-filled education spending (% of GDP) per income group and year, 2010-2019."""
    trend = indicator_trend(panel, [SPENDING_CODE], *DECADE)
    return trend.select("income_group", "indicator_code", "year", "mean", "sd", "lower", "upper", "position")


def spending_per_capita(panel: DataFrame, first: int = DECADE[0], last: int = DECADE[1]) -> DataFrame:
    """Spending per person: filled spending share times filled GDP per capita.

    The two series are filled separately, then every spending row is paired with
    every GDP row of the same economy. The pairing is done on the wide rows, one
    join for all ten years, before the years are unpivoted.
    """
    period = year_columns(first, last)
    spend = filled_wide(_rows(panel, [SPENDING_CODE]), first, last)
    gdp = filled_wide(_rows(panel, [GDP_PER_CAPITA_CODE]), first, last)
    pairs = join_indicators(spend.drop("indicator_code"), gdp.select("country_code", *period), ["country_code"], ("_spent", "_gdp"))
    structs = ", ".join(f"struct({int(c[1:])} AS year, {c}_spent AS gdp_percent, {c}_gdp AS gdp_per_capita)" for c in period)
    return pairs.selectExpr("country_code", "income_group", f"inline(array({structs}))").select(
        "country_code", "year", "income_group", "gdp_percent", "gdp_per_capita",
        percent_of("gdp_percent", "gdp_per_capita").alias("gdp_spent_per_capita"),
    )


def spending_per_capita_trend(per_capita: DataFrame) -> DataFrame:
    """Mean and spread of spending per capita per income group and year."""
    trend = group_trend(per_capita, keys=["income_group", "year"], value="gdp_spent_per_capita")
    return trend.select("income_group", "year", "mean", "sd", "lower", "upper", "position")


def spending_per_capita_histogram(per_capita: DataFrame, year: int = DECADE[1],
                                  groups: tuple[str, ...] = (FOCAL_LABEL, "High income"),
                                  width: float = 200.0) -> DataFrame:
    """Bins of spending per capita in one year for the focal economy and the
    High income group, marked with the focal economy's spending per capita."""
    vals = stored_values(per_capita.filter((F.col("year") == year) & F.col("income_group").isin(list(groups))),
                         "gdp_spent_per_capita")
    focal = focal_value(vals.filter(F.col("income_group") == FOCAL_LABEL), "gdp_spent_per_capita",
                        "focal spending per capita")
    return _with_marker(histogram(vals, "gdp_spent_per_capita", width), focal)


def child_employment_values(panel: DataFrame, first: int = RECENT[0], last: int = RECENT[1]) -> DataFrame:
    """Each cleaned child-employment row's latest value in ``first..last``; rows without one dropped."""
    rows = _rows(panel, [CHILD_EMPLOYMENT_CODE])
    return rows.select(
        "country_code", "income_group",
        latest_value(year_columns(first, last)).alias("children_employment"),
    ).filter(F.col("children_employment").isNotNull())


def child_employment_box(panel: DataFrame) -> DataFrame:
    """Box-plot statistics per group of the latest child-employment values; all
    five groups listed, a group without values with n = 0."""
    box = box_summary(child_employment_values(panel), ["income_group"], "children_employment")
    full = complete_categories(box, "income_group", GROUP_ORDER)
    return full.select(
        "income_group", "position",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        "whisker_low", "q1", "median", "q3", "whisker_high", "n_outliers",
    )


def child_employment_outliers(panel: DataFrame) -> DataFrame:
    """Economies whose latest child-employment value lies beyond their group's fences."""
    out = box_outliers(child_employment_values(panel), ["income_group"], "children_employment")
    return out.select("country_code", "income_group", "children_employment", "q1", "q3")


def income_share_group_changes(panel: DataFrame) -> DataFrame:
    """Mean filled quintile share per (group, quintile, year) and its absolute
    change from the previous year present (NULL for the first)."""
    long = filled_long(_rows(panel, INCOME_SHARE_CODES), *DECADE)
    means = long.groupBy("income_group", "indicator_code", "year").agg(F.avg("value").alias("mean"))
    return lag_abs_change(means, ["income_group", "indicator_code"], "year", "mean")


def income_share_max_change(panel: DataFrame) -> DataFrame:
    """One row: the largest year-on-year change of any group's mean quintile share."""
    return income_share_group_changes(panel).agg(F.max("abs_change").alias("max_change"))


def income_share_change_histogram(panel: DataFrame, width: float = 0.025) -> DataFrame:
    """Bins of the group-level year-on-year changes of mean quintile share."""
    return histogram(stored_values(income_share_group_changes(panel), "abs_change"), "abs_change", width)


def income_share_profile(panel: DataFrame, year: int = DECADE[1]) -> DataFrame:
    """Mean and spread of each filled quintile share per group in one year, every
    group and quintile listed (empty pairs with NULL statistics), highest first."""
    long = filled_long(_rows(panel, INCOME_SHARE_CODES), *DECADE).filter(F.col("year") == year)
    stats = with_band(long.groupBy("income_group", "indicator_code").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")))
    grid_rows = [
        F.struct(F.lit(g).alias("income_group"), F.lit(gi + 1).alias("position"),
                 F.lit(c).alias("indicator_code"), F.lit(ci + 1).alias("label_position"))
        for gi, g in enumerate(GROUP_ORDER) for ci, c in enumerate(INCOME_SHARE_DISPLAY_ORDER)
    ]
    spark = panel.sparkSession
    grid = F.broadcast(spark.range(1).select(F.inline(F.array(*grid_rows))))
    return grid.join(stats, ["income_group", "indicator_code"], "left").select(
        "income_group", "position", "indicator_code",
        label_codes("indicator_code", INCOME_SHARE_LABELS).alias("label"),
        "label_position", F.lit(year).alias("year"), "mean", "sd", "lower", "upper",
    )


__all__ = [
    "cells_missing",
    "child_employment_box",
    "child_employment_missing",
    "child_employment_outliers",
    "child_employment_values",
    "enrollment_missing",
    "enrollment_trend",
    "focal_trend",
    "income_share_change_histogram",
    "income_share_group_changes",
    "income_share_max_change",
    "income_share_missing",
    "income_share_profile",
    "population_weighted_enrollment_trend",
    "indicator_trend",
    "secondary_enrollment_histogram",
    "spending_missing",
    "spending_per_capita",
    "spending_per_capita_histogram",
    "spending_per_capita_trend",
    "spending_share_trend",
]


def focal_trend(facts: DataFrame, economies: DataFrame, focal: str, label: str,
                codes: list[str] | None = None, first: int = RECENT[0],
                last: int = RECENT[1]) -> DataFrame:
    """The group comparison with any economy split out as the focal group.

    ``facts`` and ``economies`` are tidied tables. Rows of ``focal`` get group
    ``label``; the listed indicators are filled within ``first..last``.
    Position 1 is the focal group, 2..5 the four income groups.
    """
    from panelkit.plans.panel import clean_panel

    panel = clean_panel(facts, economies, focal=focal, focal_label=label)
    order = [label] + [g for g in GROUP_ORDER if g != FOCAL_LABEL]
    trend = indicator_trend(panel, codes or ENROLLMENT_CODES, first, last, order=order)
    return trend.select("income_group", "indicator_code", "year", "mean", "sd", "lower", "upper", "position")


def population_weighted_enrollment_trend(panel: DataFrame, codes: list[str] | None = None,
                                         first: int = RECENT[0], last: int = RECENT[1]) -> DataFrame:
    """Enrollment per income group, level and year weighted by population.

    Enrollment and population are each gap-filled within ``first..last``; an
    economy's population in a year is the mean of its filled population rows.
    Every enrollment value with a population contributes ``value * population``;
    ``n`` counts them. The join is keyed by economy and year, and the group sums
    are partial aggregates.
    """
    from panelkit.vocabulary import POPULATION_CODE

    enrollment = filled_long(_rows(panel, codes or ENROLLMENT_CODES), first, last)
    population = filled_long(_rows(panel, [POPULATION_CODE]), first, last).groupBy("country_code", "year").agg(
        F.avg("value").alias("_pop"))
    pairs = enrollment.join(population, ["country_code", "year"]).filter(F.col("_pop") > 0)
    out = pairs.groupBy("income_group", "indicator_code", "year").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("value") * F.col("_pop")) / F.sum("_pop")).alias("weighted_mean"),
        F.sum("_pop").alias("population"),
    )
    return out.select(
        "income_group", "indicator_code", label_codes("indicator_code", ENROLLMENT_LABELS).alias("label"),
        "year", "n", "weighted_mean", "population",
        category_position("income_group", GROUP_ORDER).alias("position"))

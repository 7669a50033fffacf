"""The report's printed figures and sentences, and a run of the whole report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.labels import format_value
from panelkit.functions.row import row_null_count
from panelkit.operators.aggregate import share_percent
from panelkit.plans import education as edu
from panelkit.vocabulary import (
    CHILD_EMPLOYMENT_CODE,
    DECADE,
    ENROLLMENT_CODES,
    INCOME_SHARE_CODES,
    RECENT,
    SPENDING_CODE,
    year_columns,
)

# Figure name, what it measures, and whether it is a percentage.
FIGURES = [
    ("enrollment_missing", "The share of missing enrollment values (2015-2019) is ", True),
    ("spending_missing", "The share of missing education spending values (2010-2019) is ", True),
    ("child_employment_missing", "The share of missing child employment values (2010-2019) is ", True),
    ("income_share_missing", "The share of missing income share values (2010-2019) is ", True),
    ("income_share_max_change", "The largest yearly change in a group's mean income share is ", False),
]


# The four missing shares: figure, series, years and whether it divides first, as in the single analyses.
MISSING_FIGURES = [
    ("enrollment_missing", ENROLLMENT_CODES, RECENT, True),
    ("spending_missing", [SPENDING_CODE], DECADE, False),
    ("child_employment_missing", [CHILD_EMPLOYMENT_CODE], DECADE, False),
    ("income_share_missing", INCOME_SHARE_CODES, DECADE, False),
]


def missing_figures(panel: DataFrame) -> DataFrame:
    """The four missing shares in one pass over the panel: ``figure, value``.

    Each share is a pair of conditional sums (its series' cells and missing
    cells), so one partial aggregate per task serves all four; the values equal
    those of ``education.cells_missing`` for the same series and years.
    """
    code = F.col("indicator_code")
    sums = []
    for name, codes, years, _ in MISSING_FIGURES:
        cols = year_columns(*years)
        mine = code.isin(codes)
        sums.append(F.sum(F.when(mine, F.lit(len(cols)))).alias(f"{name}__cells"))
        sums.append(F.sum(F.when(mine, row_null_count(cols))).alias(f"{name}__missing"))
    codes = sorted({c for _, cs, *_ in MISSING_FIGURES for c in cs})
    totals = panel.filter(code.isin(codes)).agg(*sums)
    rows = [
        F.struct(F.lit(name).alias("figure"),
                 share_percent(F.col(f"{name}__missing"), F.col(f"{name}__cells"), divide_first)
                 .cast("double").alias("value"))
        for name, _, _, divide_first in MISSING_FIGURES
    ]
    return totals.select(F.inline(F.array(*rows)))


def report_figures(panel: DataFrame) -> DataFrame:
    """The five printed figures as one table: ``figure, value``."""
    change = edu.income_share_max_change(panel).select(
        F.lit("income_share_max_change").alias("figure"), F.col("max_change").alias("value"))
    return missing_figures(panel).unionByName(change)


def report_messages(figures: DataFrame) -> DataFrame:
    """Each figure as the report prints it: ``figure, number_text, message``.

    Numbers are plain decimals without trailing zeros (at most six decimals);
    the four missing shares carry a ``%`` sign.
    """
    percent = F.col("figure").isin([f for f, _, is_pct in FIGURES if is_pct])
    text = F.when(percent, format_value("value", suffix="%")).otherwise(format_value("value"))
    lead = F.coalesce(*[F.when(F.col("figure") == f, F.lit(words)) for f, words, _ in FIGURES])
    return figures.withColumn("number_text", text).select(
        "figure", "number_text",
        F.concat(lead, F.coalesce(F.col("number_text"), F.lit("not available")), F.lit(".")).alias("message"),
    )

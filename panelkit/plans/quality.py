"""Checks of the facts table against the panel's assumptions, before analysis.

The analyses assume one row per (economy, indicator), economies that are
classified, and numbers rather than NaN. ``validate_facts`` reports every
series that breaks an assumption and ``failing_rows`` keeps the offending rows
apart with their issue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.row import any_present
from panelkit.sources.tables import FACTS_YEAR_COLUMNS
from panelkit.vocabulary import DECADE, year_columns

ISSUES = [
    "repeated_row",
    "conflicting_key",
    "unknown_economy",
    "no_income_group",
    "empty_series",
    "nan_value",
    "padded_code",
]
PAIR = ["country_code", "indicator_code"]


def _rows(facts: DataFrame) -> DataFrame:
    """Raw facts with codes trimmed and the per-row flags."""
    decade = [F.nanvl(F.col(c), F.lit(None).cast("double")) for c in year_columns(*DECADE)]
    return facts.select(
        F.trim("country_code").alias("country_code"),
        F.trim("indicator_code").alias("indicator_code"),
        *[c for c in facts.columns if c not in PAIR],
        (F.col("indicator_code") != F.trim("indicator_code")).alias("_padded"),
        (~any_present(decade)).alias("_empty"),
        F.exists(F.array(*[F.col(c) for c in FACTS_YEAR_COLUMNS]), lambda v: F.isnan(v)).alias("_nan"),
    )


def _economies(economies: DataFrame) -> DataFrame:
    """Economy codes (trimmed) with whether their trimmed group is usable."""
    group = F.nullif(F.trim("income_group"), F.lit(""))
    return economies.select(F.trim("country_code").alias("country_code"),
                            group.isNotNull().alias("_has_group"))


def validate_facts(facts: DataFrame, economies: DataFrame) -> DataFrame:
    """One row per (economy, indicator, issue) that occurs, with the rows affected.

    ``facts`` is the table as delivered (``sources.read_table``), so padding and
    NaN are still visible. Repeats are judged on rows with trimmed codes.
    """
    rows = _rows(facts)
    body = [c for c in rows.columns if c not in ("_padded", "_empty", "_nan")]
    distinct = rows.groupBy(*body).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum(F.col("_padded").cast("long")).alias("_padded"),
        F.max(F.col("_empty").cast("long")).alias("_empty"),
        F.max(F.col("_nan").cast("long")).alias("_nan"),
    )
    pairs = distinct.groupBy(*PAIR).agg(
        F.sum(F.col("_copies") - 1).alias("repeated_row"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") * F.col("_empty")).alias("empty_series"),
        F.sum(F.col("_copies") * F.col("_nan")).alias("nan_value"),
        F.sum("_padded").alias("padded_code"),
    ).join(_economies(economies), "country_code", "left")
    counts = {
        "repeated_row": F.col("repeated_row"),
        "conflicting_key": F.when(F.col("_distinct") > 1, F.col("_distinct")).otherwise(F.lit(0)),
        "unknown_economy": F.when(F.col("_has_group").isNull(), F.col("_rows")).otherwise(F.lit(0)),
        "no_income_group": F.when(F.col("_has_group") == F.lit(False), F.col("_rows")).otherwise(F.lit(0)),
        "empty_series": F.col("empty_series"),
        "nan_value": F.col("nan_value"),
        "padded_code": F.col("padded_code"),
    }
    stacked = pairs.select(*PAIR, F.inline(F.array(*[
        F.struct(F.lit(name).alias("issue"), counts[name].cast("long").alias("n_rows")) for name in ISSUES
    ])))
    return stacked.filter(F.col("n_rows") > 0)


def failing_rows(facts: DataFrame, economies: DataFrame) -> DataFrame:
    """Every distinct row behind an issue, once per issue, with its trimmed codes, all its
    cells and ``n_rows``, how many delivered copies of it have the issue.

    Copies are counted by a grouped aggregate, whose partial aggregation collapses them in
    each task, and stay counts: a row repeated across much of the table is one row here.
    """
    rows = _rows(facts)
    body = [c for c in rows.columns if c not in ("_padded", "_empty", "_nan")]
    distinct = rows.groupBy(*body).agg(
        F.count(F.lit(1)).alias("_copies"), F.count_if("_padded").alias("_padded"),
        F.bool_or("_empty").alias("_empty"), F.bool_or("_nan").alias("_nan"))
    pair_info = distinct.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("_distinct")).join(
        _economies(economies), "country_code", "left")
    flags = [
        ("repeated_row", F.col("_copies") > 1),
        ("conflicting_key", F.col("_distinct") > 1),
        ("unknown_economy", F.col("_has_group").isNull()),
        ("no_income_group", F.col("_has_group") == F.lit(False)),
        ("empty_series", F.col("_empty")),
        ("nan_value", F.col("_nan")),
    ]
    issues = F.array(*(F.struct(F.lit(name).alias("issue"), F.when(cond, F.col("_copies")).otherwise(0).alias("n_rows"))
                       for name, cond in flags), F.struct(F.lit("padded_code").alias("issue"), F.col("_padded").alias("n_rows")))
    return distinct.join(pair_info, PAIR).select(*body, F.inline(issues)).where("n_rows > 0")

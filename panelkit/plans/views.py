"""Plain views of the panel, each built from one building block.

They make single operators runnable on the whole tables: column ranges,
renames, row filters, the long form with periods parsed from column names,
the window-based gap fill of long series, and per-row missing counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.row import period_from_name, row_null_count
from panelkit.operators.aggregate import missing_percent
from panelkit.operators.reshape import drop_empty_rows, focal_group, rename_column, select_range
from panelkit.operators.window import fill_down_up_long
from panelkit.plans.education import child_employment_values
from panelkit.plans.panel import clean_panel, long_panel
from panelkit.sources.tables import load_economies, load_facts
from panelkit.vocabulary import (
    CHILD_EMPLOYMENT_CODE,
    DECADE,
    ENROLLMENT_CODES,
    FOCAL_CODE,
    FOCAL_LABEL,
    RECENT,
    SECONDARY_ENROLLMENT_CODE,
    year_columns,
)

DECADE_COLUMNS = year_columns(*DECADE)


def decade_columns(spark: SparkSession, data_dir: str, indicators: list[str] | None = None) -> DataFrame:
    """The facts' codes and the columns positioned from 2010 to 2019; with
    ``indicators``, only those series are read."""
    return select_range(load_facts(spark, data_dir, indicators), "x2010", "x2019", before=["country_code", "indicator_code"])


def economy_group_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each economy's group under the column name ``group_name``."""
    econ = load_economies(spark, data_dir).select("country_code", "income_group")
    return rename_column(econ, "income_group", "group_name")


def focal_secondary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The focal economy's secondary-enrollment rows of the facts (equality filters)."""
    facts = decade_columns(spark, data_dir, [SECONDARY_ENROLLMENT_CODE])
    return facts.filter(F.col("country_code") == FOCAL_CODE)


def enrollment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts rows of the three enrollment series (a set filter)."""
    return decade_columns(spark, data_dir, ENROLLMENT_CODES)


def non_empty_decade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts rows with at least one value in 2010-2019."""
    return drop_empty_rows(decade_columns(spark, data_dir), DECADE_COLUMNS)


def grouped_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economies with a group; the focal economy in a group of its own."""
    econ = load_economies(spark, data_dir).filter(F.col("income_group").isNotNull())
    return econ.select("country_code", focal_group("country_code", "income_group", FOCAL_CODE, FOCAL_LABEL)
                       .alias("income_group"))


def named_period_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned panel in long form via Spark's ``unpivot``, the year parsed
    from each column's name; missing cells kept."""
    panel = clean_panel(load_facts(spark, data_dir), load_economies(spark, data_dir))
    long = panel.unpivot(["country_code", "income_group", "indicator_code"], DECADE_COLUMNS, "period", "value")
    return long.select("country_code", "income_group", "indicator_code",
                       period_from_name("period").alias("year"), "value")


def window_filled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap filling of long series with windows: each cleaned row, in long form,
    filled from its latest earlier value, else its earliest later one.

    A series is keyed by its economy, indicator and a 96-bit fingerprint of its
    decade values. Rows with identical values may share a window partition,
    which leaves their filled values unchanged.
    """
    panel = clean_panel(load_facts(spark, data_dir), load_economies(spark, data_dir))
    keyed = panel.withColumns({"_fp64": F.xxhash64(*DECADE_COLUMNS), "_fp32": F.hash(*DECADE_COLUMNS)})
    ids = ["country_code", "income_group", "indicator_code", "_fp64", "_fp32"]
    long = keyed.unpivot(ids, DECADE_COLUMNS, "period", "value").withColumn("year", period_from_name("period"))
    filled = fill_down_up_long(long, ["country_code", "indicator_code", "_fp64", "_fp32"], "year", "value")
    return filled.select("country_code", "income_group", "indicator_code", "year", "value")


def row_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells in 2010-2019 of every cleaned row."""
    panel = clean_panel(load_facts(spark, data_dir), load_economies(spark, data_dir))
    return panel.select("country_code", "income_group", "indicator_code",
                        row_null_count(DECADE_COLUMNS).alias("n_missing"))


def latest_child_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned child-employment row's latest 2015-2019 value; rows without one dropped."""
    facts = load_facts(spark, data_dir, [CHILD_EMPLOYMENT_CODE])
    return child_employment_values(clean_panel(facts, load_economies(spark, data_dir)))


def missing_enrollment_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values in the long form of the enrollment series, 2015-2019."""
    panel = clean_panel(load_facts(spark, data_dir, ENROLLMENT_CODES), load_economies(spark, data_dir))
    return missing_percent(long_panel(panel, *RECENT), "value")

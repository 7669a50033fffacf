"""Declared schemas and loaders for the indicator panel's Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet``. Reading with a declared
schema keeps jobs independent of type inference, and the loaders apply the
panel's text and number rules once, at the scan, where Catalyst can still push
filters and column pruning into the Parquet reader:

- text is trimmed of surrounding spaces and an empty string becomes NULL;
- NaN in a measure becomes NULL, so ``isNull`` and ``coalesce`` see it as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.vocabulary import ALL_YEARS, year_columns

FACTS_YEAR_COLUMNS = year_columns(*ALL_YEARS)

FACTS_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in FACTS_YEAR_COLUMNS]
)

ECONOMIES_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("long_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("income_group", T.StringType()),
        T.StructField("lending_category", T.StringType()),
        T.StructField("currency_unit", T.StringType()),
        T.StructField("special_notes", T.StringType()),
        T.StructField("latest_population_census", T.IntegerType()),
        T.StructField("national_accounts_base_year", T.StringType()),
    ]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("indicator_name", T.StringType()),
        T.StructField("short_definition", T.StringType()),
        T.StructField("long_definition", T.StringType()),
        T.StructField("unit_of_measure", T.StringType()),
        T.StructField("periodicity", T.StringType()),
        T.StructField("base_period", T.StringType()),
        T.StructField("aggregation_method", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

# The feed stores publication times as UTC wall-clock values without a zone.
RELEASES_SCHEMA = T.StructType(
    [
        T.StructField("release_id", T.LongType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("action", T.StringType()),
        T.StructField("released_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

SCHEMAS = {
    "indicator_facts": FACTS_SCHEMA,
    "economies": ECONOMIES_SCHEMA,
    "indicator_series": SERIES_SCHEMA,
    "observation_releases": RELEASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the panel with its declared schema, unchanged."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def tidy_text(col: Column) -> Column:
    """Trim surrounding spaces; an empty result is missing."""
    return F.nullif(F.trim(col), F.lit(""))


def nan_to_null(col: Column) -> Column:
    """NaN is missing, like NULL."""
    return F.nanvl(col, F.lit(None).cast("double"))


def tidy(df: DataFrame) -> DataFrame:
    """Apply the text and NaN rules to every string and double column."""
    exprs = []
    for field in df.schema.fields:
        name = f"`{field.name}`"
        if isinstance(field.dataType, T.StringType):
            exprs.append(f"nullif(trim({name}), '') AS {name}")
        elif isinstance(field.dataType, T.DoubleType):
            exprs.append(f"nanvl({name}, CAST(NULL AS DOUBLE)) AS {name}")
        else:
            exprs.append(name)
    return df.selectExpr(*exprs)


def code_prefilter(col: str, codes: list[str]) -> Column:
    """A predicate on the raw, untrimmed ``col`` that keeps every row whose
    trimmed value is one of ``codes`` (and possibly a few more).

    The tidy rule compares trimmed text, which the Parquet reader cannot
    evaluate. This superset uses only equality and prefix tests, which it can:
    an exact code, a code followed by spaces, or any value with a leading
    space. The exact test on the trimmed value still runs after it.
    """
    raw = F.col(col)
    cond = raw.isin(codes) | raw.startswith(" ")
    for code in codes:
        cond = cond | raw.startswith(code + " ")
    return cond


def load_facts(spark: SparkSession, data_dir: str, indicators: list[str] | None = None) -> DataFrame:
    """The wide facts table, one row per delivered (economy, indicator) row, tidied.

    With ``indicators``, only those series are read: the test reaches the
    Parquet scan, so row groups without them are skipped.
    """
    raw = read_table(spark, data_dir, "indicator_facts")
    if indicators:
        raw = raw.filter(code_prefilter("indicator_code", indicators))
        return tidy(raw).filter(F.col("indicator_code").isin(indicators))
    return tidy(raw)


def load_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The economy classification, tidied: ``income_group`` NULL when blank."""
    return tidy(read_table(spark, data_dir, "economies"))


def load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator catalog, tidied."""
    return tidy(read_table(spark, data_dir, "indicator_series"))


def load_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revision feed as delivered (codes untouched), ``released_at`` as a timestamp."""
    df = read_table(spark, data_dir, "observation_releases")
    return df.withColumn("released_at", F.col("released_at").cast(T.TimestampType()))

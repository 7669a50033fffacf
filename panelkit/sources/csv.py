"""Headed CSV files with raw display headers, read into typed, snake_case tables.

The raw facts file carries headers such as ``Country Code`` and ``2010``.
``clean_names`` turns them into ``country_code`` and ``x2010``; ``read_headed_csv``
reads a folder of such files, renames the columns and types them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources.tables import tidy_text


def clean_name(raw: str) -> str:
    """One header in snake_case: lower case, each run of characters other than
    letters and digits replaced by one underscore, no underscore at either end,
    and a leading digit prefixed with ``x``."""
    chars = [ch if ch.isalnum() else " " for ch in raw.lower()]
    name = "_".join("".join(chars).split())
    if name[:1].isdigit():
        name = "x" + name
    return name


def clean_names(raw_names: list[str]) -> list[str]:
    """Clean a table's headers in order; a name already taken gets the next free of ``_2``, ``_3``..."""
    out: list[str] = []
    for raw in raw_names:
        name = free = clean_name(raw)
        number = 1
        while free in out:
            number += 1
            free = f"{name}_{number}"
        out.append(free)
    return out


def clean_header_table(headers: DataFrame, table_col: str = "source_table",
                       position_col: str = "position", raw_col: str = "raw_name",
                       out_col: str = "clean_name") -> DataFrame:
    """The same rule as ``clean_names`` over a table of headers, one row per
    (table, position, raw name), evaluated by Spark.

    Names are given out by position within their table.
    """
    base = F.regexp_replace(F.lower(F.col(raw_col)), r"[^\p{L}\p{N}]+", "_")
    base = F.regexp_replace(base, r"^_+|_+$", "")
    base = F.when(base.rlike("^[0-9]"), F.concat(F.lit("x"), base)).otherwise(base)
    row = F.struct(F.col(position_col).alias("position"), base.alias("base"), F.struct(*headers.columns).alias("row"))
    named = F.expr("""aggregate(rows, cast(array() AS array<string>), (taken, r) -> array_append(taken, element_at(
        filter(transform(sequence(1, size(taken) + 1), i -> if(i = 1, r.base, concat(r.base, '_', i))),
               name -> NOT array_contains(taken, name)), 1)))""")
    return (
        headers.groupBy(table_col).agg(F.array_sort(F.collect_list(row)).alias("rows"))
        .select(F.explode(F.arrays_zip("rows", named.alias("name"))).alias("header"))
        .select("header.rows.row.*", F.col("header.name").alias(out_col))
    )


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    infer_schema: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a folder of headed CSV files, clean the headers and type the columns.

    Quoted fields may hold doubled quotes and line breaks (``multi_line``; turn it
    off for very large files so each file can be split across tasks). ``NA`` and
    empty fields are missing, text is trimmed. Files whose columns come in another
    order than in the first one are refused. ``schema`` names columns by their
    cleaned names; a listed column is cast to its type, and a value that does not
    parse fails the job instead of turning silently into NULL. Without a schema,
    ``infer_schema`` lets Spark guess types; otherwise columns stay text.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("inferSchema", bool(infer_schema and schema is None))
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
    df = raw.toDF(*clean_names(raw.columns))
    types = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    exprs = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            text = tidy_text(col)
            target = types.get(field.name, T.StringType())
            col = text if isinstance(target, T.StringType) else text.cast(target)
        exprs.append(col.alias(field.name))
    out = df.select(*exprs)
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in out.columns]
        if missing:
            raise ValueError(f"CSV at {path} lacks columns {missing}")
        out = out.select(*[f.name for f in schema.fields])
    return out

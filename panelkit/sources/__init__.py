"""Table loaders (declared schemas, tidy text) and the headed-CSV reader."""

from panelkit.sources.csv import clean_header_table, clean_name, clean_names, read_headed_csv
from panelkit.sources.tables import (
    ECONOMIES_SCHEMA,
    FACTS_SCHEMA,
    RELEASES_SCHEMA,
    SERIES_SCHEMA,
    load_economies,
    load_facts,
    load_releases,
    load_series,
    read_table,
    table_path,
    tidy,
)

__all__ = [
    "ECONOMIES_SCHEMA",
    "FACTS_SCHEMA",
    "RELEASES_SCHEMA",
    "SERIES_SCHEMA",
    "clean_header_table",
    "clean_name",
    "clean_names",
    "load_economies",
    "load_facts",
    "load_releases",
    "load_series",
    "read_headed_csv",
    "read_table",
    "table_path",
    "tidy",
]

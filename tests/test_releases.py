"""Merging releases: batch boundaries, replays, order, streams and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from panelkit.sources.tables import  load_releases
from panelkit.sources.versions import VersionedTable


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def split_feed(spark, data_dir, folder, parts=4, copies=True):
    """The feed cut into ``parts`` delivery files in release-id order; with
    ``copies`` every file also repeats the last rows of the file before it."""
    feed = load_releases(spark, data_dir).orderBy("release_id").collect()
    size = len(feed) // parts + 1
    schema = load_releases(spark, data_dir).schema
    for i in range(parts):
        chunk = feed[i * size:(i + 1) * size]
        if copies and i > 0:
            chunk = feed[i * size - 5:i * size] + chunk
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(os.path.join(folder, f"delivery_{i}"))
    return [os.path.join(folder, f"delivery_{i}") for i in range(parts)]


def size_of(folder):
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_a_broken_replacement_loses_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", spark.range(0).schema)
    assert table.read().count() == 0
    for n in (1, 2, 3):
        table.replace(table.read().union(spark.range(n)))
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("lost"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="lost"):
        table.replace(broken)
    assert VersionedTable(spark, f"{scratch}/t").read().count() == 6
    table.replace(spark.range(2))
    assert table.read().count() == 2

"""Every analysis over empty tables: no failure, and no rows but fixed ones."""

from __future__ import annotations

import pytest

from panelkit import queries
from panelkit.sources.tables import SCHEMAS

#: Results that list fixed rows whatever the data.
FIXED = {"enrollment_drivers": 12, "report_figures": 5, "spending_missing": 1, "income_share_profile": 25}


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", [*FIXED])
def test_empty_tables(spark, nothing, name):
    assert getattr(queries, name)(spark, nothing).count() == FIXED.get(name, 0)

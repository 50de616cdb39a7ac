"""Each job against its reference SQL, on the smallest data folder and the odd one."""

from __future__ import annotations

import os

import pytest

from changeviews.plans import oracles, shop
from tests.conftest import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("name", sorted(oracles.ORACLES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/change_feed.parquet"):
        pytest.skip("no change feed in this folder")
    df = getattr(shop, name)(spark, data_dir)
    assert_same_rows([tuple(r) for r in df.collect()], duckdb_rows(data_dir, oracles.ORACLES[name]))

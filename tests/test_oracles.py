"""Queries against independent DuckDB statements of their results."""

from __future__ import annotations

import os

import duckdb
import pytest

from areaweave.plans import jobs
from areaweave.plans.oracles import ORACLES
from areaweave.sources.tables import RAW_TABLES
from tests.compare import assert_same_rows


def _duckdb(folder: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = getattr(jobs, name)(spark, folder)
    cur = _duckdb(folder).execute(ORACLES[name])
    names = [d[0] for d in cur.description]
    assert names == got.columns
    assert_same_rows(got.collect(), cur.fetchall())

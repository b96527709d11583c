"""Boundary queries against the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import os

import pytest

from faultline.queries import counties
from tests.oracle import assert_same, duck

CASES = [
    (counties.resolve_county_columns, counties.RESOLVED_COLUMNS_SQL),
    (counties.build_county_keys, counties.MAIN_FILE_KEYS_SQL),
    (counties.boundary_key_gate, counties.KEY_GATE_SQL),
    (counties.reproject_boundaries, counties.REPROJECTED_SQL),
    (counties.load_county_boundaries, counties.LOADED_MAIN_FILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, "sf0.001")
    assert_same(query(spark, d), duck(sql, d))

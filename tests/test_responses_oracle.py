"""Saved-response queries against SQL run by DuckDB (JSON compared as values)."""

from __future__ import annotations

import json
import os

import pytest

from faultline.queries import responses
from tests.oracle import assert_same, duck, odd_dir


def _dirs(data_root):
    odd = odd_dir(data_root)
    return [os.path.join(data_root, "sf0.01")] + ([odd] if odd else [])


@pytest.mark.parametrize("query,sql", [
    (responses.feed_response_audit, responses.RESPONSE_AUDIT_SQL),
    (responses.feed_request_slices, responses.REQUEST_SLICES_SQL),
], ids=["feed_response_audit", "feed_request_slices"])
def test_query_matches_sql(spark, data_root, query, sql):
    for d in _dirs(data_root):
        assert_same(query(spark, d), duck(sql, d))


def test_documents_match_sql(spark, data_root):
    for d in _dirs(data_root):
        got = {(r.response_id, r.position): None if r.feature is None else json.loads(r.feature)
               for r in responses.explode_feed_documents(spark, d).collect()}
        want = duck(responses.FEED_DOCUMENTS_SQL, d)
        theirs = {(r[0], r[1]): None if r[2] is None else json.loads(r[2]) for r in want.rows}
        assert got == theirs

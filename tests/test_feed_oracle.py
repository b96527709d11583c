"""Feed queries against the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import json
import os

import pytest

from faultline.queries import feed
from tests.oracle import assert_same, duck, odd_dir

CASES = [
    (feed.parse_feed_features, feed.PARSED_FEED_FEATURES_SQL),
    (feed.feed_rejects, feed.FEED_REJECT_REASONS_SQL),
    (feed.feed_window_filter, feed.FEED_WINDOW_DEFAULT_SQL),
    (feed.ingest_counts, feed.INGEST_COUNTS_PER_FETCH_SQL),
    (feed.batch_last_write_wins, feed.LAST_ROW_PER_FETCH_SQL),
    (feed.quality_unique, feed.REPEATED_IDS_PER_FETCH_SQL),
    (feed.feed_window_violations, feed.WINDOW_VIOLATIONS_SQL),
    (feed.late_arrivals, feed.LATE_ARRIVALS_SQL),
    (feed.quake_revision_history, feed.REVISION_HISTORY_SQL),
    (feed.events_in_time_range, feed.EVENTS_LAST_14_DAYS_SQL),
    (feed.feed_newest_cap, feed.NEWEST_EVENTS_SQL),
]


def _dirs(data_root):
    odd = odd_dir(data_root)
    return [os.path.join(data_root, "sf0.001")] + ([odd] if odd else [])


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, query, sql):
    for d in _dirs(data_root):
        assert_same(query(spark, d), duck(sql, d))


def test_keyed_events_match_sql(spark, data_root):
    for d in _dirs(data_root):
        got = feed.ingest_quake_feed(spark, d)
        want = duck(feed.KEYED_EVENTS_SQL, d)
        assert_same(got.drop("raw"), want.drop(["raw"]))
        # raw is compared as a JSON value; null and absent members count alike.
        def strip(v):
            if isinstance(v, dict):
                return {k: strip(x) for k, x in v.items() if x is not None}
            if isinstance(v, list):
                return [strip(x) for x in v]
            return v
        mine = {r.quake_id: strip(json.loads(r.raw)) for r in got.select("quake_id", "raw").collect()}
        theirs = {q: strip(json.loads(r)) for q, r in zip(want.column("quake_id"), want.column("raw"))}
        assert mine == theirs


@pytest.mark.parametrize("query,sql", [
    (feed.quake_upsert, feed.QUAKE_UPSERT_SQL),
    (feed.bronze_write_gate, feed.BRONZE_GATE_SQL),
    (feed.advance_checkpoint, feed.ADVANCED_CHECKPOINT_SQL),
    (feed.resume_ingest_from_checkpoint, feed.KEYED_EVENTS_SQL),
], ids=["quake_upsert", "bronze_write_gate", "advance_checkpoint", "resume_ingest_from_checkpoint"])
def test_jobs_match_sql(spark, data_root, query, sql):
    for d in _dirs(data_root):
        got, want = query(spark, d), duck(sql, d)
        if "raw" in got.columns:
            got, want = got.drop("raw"), want.drop(["raw"])
        assert_same(got, want)

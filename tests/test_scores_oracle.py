"""County assignment, counts and scores against a brute-force SQL statement of them."""

from __future__ import annotations

import os

import pytest

from faultline.queries import counties, scores
from tests.oracle import assert_same, duck

CASES = [
    (scores.events_by_county, scores.EVENTS_BY_COUNTY_SQL),
    (scores.unassigned_events, scores.UNASSIGNED_EVENTS_SQL),
    (scores.multi_county_events, scores.MULTI_COUNTY_EVENTS_SQL),
    (counties.county_centroids, scores.COUNTY_CENTROIDS_SQL),
    (scores.quakes_14d_by_county, scores.QUAKES_14D_SQL),
    (scores.risk_score_by_county, scores.RISK_SCORE_SQL),
    (scores.top_risk_counties, scores.TOP_RISK_COUNTIES_SQL),
    (scores.score_distribution, scores.SCORE_DISTRIBUTION_SQL),
    (scores.state_quake_summary, scores.STATE_SUMMARY_SQL),
    (scores.county_daily_counts, scores.COUNTY_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, d), duck(sql, d))


@pytest.mark.parametrize("query,sql", [
    (scores.quality_not_null, scores.NOT_NULL_REPORT_SQL),
    (scores.risk_score_backfill_daily, scores.BACKFILL_DAILY_SQL),
    (scores.risk_score_changes, scores.SCORE_CHANGES_SQL),
], ids=["quality_not_null", "risk_score_backfill_daily", "risk_score_changes"])
def test_reports_match_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, d), duck(sql, d))

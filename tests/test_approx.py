"""Approximate reports against exact brute-force values."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from faultline.queries import feed, scores
from faultline.operators import scoring
from tests.oracle import duck

VALID = feed.VALID_ROWS_SQL


def test_distinct_events_within_two_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    got = {r.net: (r.rows, r.approx_events) for r in feed.approx_distinct_events_by_net(spark, d).collect()}
    exact = duck(f"SELECT properties.net, count(*), count(DISTINCT id) FROM quake_feed WHERE {VALID} "
                 "GROUP BY 1", d).rows
    assert len(got) == len(exact)
    for net, rows, distinct in exact:
        assert got[net][0] == rows
        assert abs(got[net][1] - distinct) <= 0.02 * distinct, (net, got[net], distinct)


def test_quantile_ranks_within_one_percent(spark):
    rows = [(f"e{i}", "01" if i % 3 else "02", float((i * 37) % 1000) / 100) for i in range(3000)]
    rows += [(f"s{i}", "03", float(i)) for i in range(50)] + [("n", "03", None), ("x", "03", float("nan"))]
    df = spark.createDataFrame(rows, "quake_id string, state_fips string, mag double")
    got = {r.state_fips: r for r in scoring.magnitude_quantiles(df).collect()}
    by_state = {}
    for _, s, m in rows:
        if m is not None and not math.isnan(m):
            by_state.setdefault(s, []).append(m)
    for s, mags in by_state.items():
        mags.sort()
        n = len(mags)
        assert got[s].events == n
        for q, value in ((0.5, got[s].p50), (0.9, got[s].p90), (0.99, got[s].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, m in enumerate(mags) if m == value]
            assert ranks, (s, q, value)
            slack = 0 if n <= 100 else 0.01 * n
            assert min(abs(r - target) for r in ranks) <= slack, (s, q, value, target)


def test_magnitude_quantiles_on_assigned_events(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = scores.magnitude_quantiles_by_state(spark, d)
    assert got.columns == ["state_fips", "events", "p50", "p90", "p99"]
    counts = duck(scores._with_events(
        "SELECT cs.state_fips, count(*) FROM contained k JOIN ev e USING (quake_id) "
        "JOIN cs USING (county_fips) WHERE e.mag IS NOT NULL AND NOT isnan(e.mag) GROUP BY 1"), d)
    assert {r.state_fips: r.events for r in got.collect()} == dict(counts.rows)
    assert got.filter(F.col("p50") > F.col("p99")).count() == 0

"""Trailing-window counts, score buckets and texts, and the daily roll-ups."""

from __future__ import annotations

import datetime as dt

from faultline.operators import scoring
from tests.rows import ts

AS_OF = ts("2024-01-31T00:00:00")


def _counties(spark, n):
    return spark.createDataFrame([(f"{i:05d}", f"C{i}", "01", 0.0, 0.0) for i in range(n)],
                                 "county_fips string, county_name string, state_fips string, "
                                 "centroid_lat double, centroid_lon double")


def _events(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", ts(t) if isinstance(t, str) else t, m, c) for i, (t, m, c) in enumerate(rows)],
        "quake_id string, time_utc timestamp, mag double, county_fips string")


def test_window_bounds_and_magnitudes(spark):
    cut = AS_OF - dt.timedelta(days=14)
    rows = [(cut, 3.0, "00000"),                                        # at the cutoff: counted
            ("2024-01-20T00:00:00", 2.5, "00000"),                     # exactly 2.5: counted
            ("2024-02-05T00:00:00", 3.0, "00000"),                     # after as_of: counted
            (cut - dt.timedelta(milliseconds=1), 3.0, "00000"),        # a millisecond early
            ("2024-01-20T00:00:00", 2.49, "00000"),
            ("2024-01-20T00:00:00", None, "00000"),
            ("2024-01-20T00:00:00", float("nan"), "00001")]            # NaN counts
    counts = scoring.recent_counts(_counties(spark, 3), _events(spark, rows), AS_OF)
    got = {r.county_fips: r.quakes_14d for r in counts.collect()}
    assert got == {"00000": 3, "00001": 1, "00002": 0}


def test_score_buckets_and_texts(spark):
    ns = [0, 1, 2, 3, 5, 6, 10, 11]
    counts = spark.createDataFrame([(f"{i:05d}", "n", "01", 0.0, 0.0, n) for i, n in enumerate(ns)],
                                   "county_fips string, county_name string, state_fips string, "
                                   "centroid_lat double, centroid_lon double, quakes_14d bigint")
    got = {r.quakes_14d: (r.risk_score, r.drivers) for r in scoring.score(counts).collect()}
    assert [got[n][0] for n in ns] == [0, 20, 20, 40, 40, 60, 60, 80]
    assert got[0][1] == "No earthquakes (M>=2.5) detected in last 14 days"
    assert got[1][1] == "1 earthquake (M>=2.5) detected in last 14 days"
    assert got[11][1] == "11 earthquakes (M>=2.5) detected in last 14 days"


def test_backfill_matches_one_run_per_day(spark):
    rows = [("2024-01-03T05:00:00", 3.0, "00000"), ("2024-01-10T23:59:59", 2.6, "00000"),
            ("2024-01-18T00:00:00", 4.0, "00001"), ("2024-01-25T12:00:00", float("nan"), "00001"),
            ("2024-01-26T00:00:00", 1.0, "00001")]
    counties, events = _counties(spark, 3), _events(spark, rows)
    first, last = dt.date(2024, 1, 10), dt.date(2024, 2, 2)
    got = {(r.county_fips, r.day): (r.quakes_14d, r.risk_score)
           for r in scoring.backfill_daily(counties, events, first, last).collect()}
    day = first
    while day <= last:
        as_of = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
        once = scoring.score(scoring.recent_counts(counties, events, as_of)).collect()
        for r in once:
            assert got[(r.county_fips, day)] == (r.quakes_14d, r.risk_score), (day, r.county_fips)
        day += dt.timedelta(days=1)
    assert len(got) == 3 * ((last - first).days + 1)


def test_score_changes_and_rollups(spark):
    rows = [("2024-01-20T00:00:00", 3.0, "00000")] * 3 + [("2024-01-05T00:00:00", 3.0, "00001")]
    counties, events = _counties(spark, 2), _events(spark, rows)
    changes = scoring.score_changes(counties, events, ts("2024-01-19T00:00:00"), AS_OF).collect()
    assert [(r.county_fips, r.old_score, r.new_score) for r in changes] == [("00001", 20, 0)]
    risk = scoring.score(scoring.recent_counts(counties, events, AS_OF))
    summary = scoring.state_summary(risk).first()
    assert (summary.counties, summary.quakes_14d, summary.max_score, summary.top_county) == \
        (2, 3, 40, "00000")
    dist = {r.risk_score: (r.counties, r.quakes) for r in scoring.score_distribution(risk).collect()}
    assert dist == {40: (1, 3), 0: (1, 0)}

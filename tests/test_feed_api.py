"""Fetching the feed: planned slices, full slices in halves, failures."""

from __future__ import annotations

import json

import pytest

from faultline.plans import fetch, ingest
from faultline.sources import feed_api
from faultline.sources.warehouse import Warehouse
from tests.feed_transport import hourly
from tests.rows import ts


def _read(spark, transport, **options):
    feed_api.register(spark)
    return (spark.read.format("quake_feed_api").option("start", "2024-01-01T00:00:00Z").option("end", "2024-01-04T12:00:00Z")
            .option("transport", f"tests.feed_transport:{transport}").options(**options).load())


def test_full_slices_are_halved_until_all_events_came(spark, scratch_dir):
    fetched = _read(spark, "hourly", limit=10)
    rows = fetched.collect()
    assert len(rows) > 8 and max(len(json.loads(r.body)["features"]) for r in rows) < 10
    saved = feed_api.as_saved_responses(fetched, ts("2024-01-05T00:00:00"))
    assert ingest.ingest_responses(Warehouse(spark, scratch_dir), saved).count() == 84
    whole = _read(spark, "hourly").collect()
    assert sorted((r.slice_no, r.starttime, r.endtime) for r in whole)[-1] == (3, "2024-01-04T00:00:00Z", "2024-01-04T12:00:00Z")


def test_a_failed_request_fails_the_read(spark):
    with pytest.raises(Exception, match="503"):
        _read(spark, "failing").collect()


def test_recorded_runs(spark, scratch_dir):
    def exchange(run, start, end, planned=True, status=200, limit=10):
        body = hourly({"starttime": start, "endtime": end, "limit": limit})[1] if status == 200 else "busy"
        return (run, planned, start, end, 0.0, limit, status, body)
    day, noon, six, next_day = "2024-01-01T00:00:00Z", "2024-01-01T12:00:00Z", "2024-01-01T06:00:00Z", "2024-01-02T00:00:00Z"
    eighteen = "2024-01-01T18:00:00Z"
    rows = []
    for run, last in ((1, 200), (2, 503)):
        rows += [exchange(run, day, next_day), exchange(run, day, noon, False), exchange(run, noon, next_day, False), exchange(run, day, six, False),
                 exchange(run, six, noon, False), exchange(run, noon, eighteen, False), exchange(run, eighteen, next_day, False, last)]
    rows += [exchange(3, day, next_day), exchange(4, day, six)]  # the halves of run 3 aren't recorded
    exchanges = spark.createDataFrame(rows, "run_id long, planned boolean, starttime string, endtime string, min_magnitude double, "
                                            "row_limit int, status_code int, body string")
    wh = Warehouse(spark, scratch_dir)
    got = {r.run_id: r["count"] for r in fetch.fetch_runs(wh, exchanges).groupBy("run_id").count().collect()}
    assert got == {1: 24, 4: 6}
    failed = fetch.failed_requests(wh.read_log(*fetch.REQUESTS, fetch.StructType.fromDDL(fetch.OUTCOME))).collect()
    assert sorted((r.run_id, r.status_code or 0) for r in failed) == [(2, 503), (3, 0), (3, 0)]


def test_full_response_for_a_millisecond_fails(spark, scratch_dir):
    """Made-up exchange: two events in one millisecond, of which the feed returns one."""
    start, end = "2024-01-01T00:00:00.000Z", "2024-01-01T00:00:00.001Z"
    body = hourly({"starttime": "2024-01-01T00:00:00Z", "endtime": "2024-01-02T00:00:00Z", "limit": 1})[1]
    exchanges = spark.createDataFrame([(7, True, start, end, 0.0, 1, 200, body)],
                                      "run_id long, planned boolean, starttime string, endtime string, min_magnitude double, "
                                      "row_limit int, status_code int, body string")
    with pytest.raises(ValueError, match="run 7 has a full response"):
        fetch.fetch_runs(Warehouse(spark, scratch_dir), exchanges)

"""Latest response for each stretch of time, and withdrawn events: against SQL and brute force."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from faultline.operators.time_slots import latest_cover
from faultline.operators.withdrawn import withdrawn_events
from faultline.plans import ingest, refresh, retract
from faultline.queries import responses, scores
from tests.oracle import assert_same, duck, odd_dir
from tests.rows import landed, point, props, ts

START = ts("2025-01-01T00:00:00")
WINDOWS = "response_id bigint, requested_at timestamp, window_start timestamp, window_end timestamp"


@pytest.mark.parametrize("query,sql", [(responses.feed_coverage, responses.FEED_COVERAGE_SQL),
                                       (scores.retract_withdrawn_events, scores.WITHDRAWN_EVENTS_SQL)], ids=["coverage", "withdrawn"])
def test_query_matches_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, d), duck(sql, d))


def test_coverage_of_odd_tables(spark, data_root):
    if odd_dir(data_root):
        assert_same(responses.feed_coverage(spark, odd_dir(data_root)), duck(responses.FEED_COVERAGE_SQL, odd_dir(data_root)))


def moment(rng, days=200):
    """Some moments fall on whole days, so that windows meet, repeat and tie."""
    return START + (dt.timedelta(days=rng.randrange(days)) if rng.random() < 0.4 else dt.timedelta(microseconds=rng.randrange(days * 86400 * 10**6)))


def test_latest_cover(spark):
    """Made-up windows, also before 1970, empty and reversed; a fifth of them cover nothing."""
    rng = random.Random(5)
    rows = [(i, START + dt.timedelta(days=rng.randrange(9)), t, t + (moment(rng, 9) - START) * rng.choice([1, 1, 2, 9, -1]))
            for i, t in ((i, moment(rng)) for i in range(60))]
    rows += [(60, START, ts("1960-01-01T00:00:00"), ts("1960-01-01T00:00:01")), (61, START, START, START)]
    usable = [r for r in rows if r[0] % 5]
    df = spark.createDataFrame(rows, WINDOWS)
    got = sorted((r.start_time, r.end_time, r.response_id) for r in latest_cover(df.filter("response_id % 5 > 0"), df).collect())
    cuts = sorted({t for r in rows if r[2] < r[3] for t in r[2:]})
    want = []
    for t, end in zip(cuts, cuts[1:]):
        best = max(((r[1], r[0]) for r in usable if r[2] <= t < r[3]), default=(None, None))[1]
        if want and want[-1][2] == best:
            want[-1][1] = end
        else:
            want.append([t, end, best])
    assert got == [(s.replace(tzinfo=None), e.replace(tzinfo=None), i) for s, e, i in want] and len(got) > 20
    assert latest_cover(df.limit(0), df.limit(0)).collect() == []


def test_withdrawn_events(spark):
    """Made-up fetches of one window each; an event is withdrawn by the first later one around its time."""
    rng = random.Random(6)
    fetches = [(START + dt.timedelta(hours=rng.randrange(90)), moment(rng, 9), moment(rng, 9)) for _ in range(80)]
    events = [(f"e{i}", moment(rng, 9), 1.0, rng.choice(fetches)) for i in range(300)]
    feed = spark.createDataFrame([(e[0], {"net": None, "code": None}, *e[3]) for e in events if e[0] != "e7"]
                                 + [(None, {"net": "e", "code": "7"}, *events[7][3]), (None, None, *fetches[0])]
                                 + [("other", None, *f) for f in fetches],
                                 "id string, properties struct<net:string,code:string>, fetched_at timestamp, window_start timestamp, window_end timestamp")
    stored = spark.createDataFrame([e[:3] for e in events] + [("never landed", START, 1.0)], "quake_id string, time_utc timestamp, mag double")
    got = {r.quake_id: r.missed_at for r in withdrawn_events(stored, feed).collect()}
    missed = {e[0]: min((f[0] for f in fetches if f[0] > e[3][0] and f[1] <= e[1] < f[2]), default=None) for e in events}
    assert got == {k: v.replace(tzinfo=None) for k, v in missed.items() if v} and 20 < len(got) < 300


def test_scores_forget_withdrawn_events(spark, small_dir):
    """The made-up event "gone" is missing from the second fetch; a repeated run, or one after a stop, changes nothing."""
    li = scores.load_inputs(spark, small_dir, "retract-test")
    millis = int(ts("2024-01-10T00:00:00").timestamp() * 1000)
    inside = li.counties.orderBy("county_fips").first()
    where = point([inside.centroid_lon, inside.centroid_lat, 1.0])
    feed = landed(spark, [(1, "2024-01-11T00:00:00", 0, "gone", props(time=millis), where), (1, "2024-01-11T00:00:00", 1, "kept", props(time=millis), where),
                          (2, "2024-01-12T00:00:00", 0, "kept", props(time=millis), where)])
    ingest.replace_events(li.wh, li.wh.read(*ingest.BRONZE).limit(0))
    ingest.ingest_landed(li.wh, feed)
    as_of = ts("2024-01-12T00:00:00")
    before = refresh.refresh_scores(li.wh, as_of).selectExpr("sum(quakes_14d)").first()[0]
    for _ in range(2):
        assert [r.quake_id for r in retract.retract_withdrawn(li.wh, feed, as_of).collect()] == ["gone"]
        assert [r.quake_id for r in li.wh.read(*ingest.BRONZE).collect()] == ["kept"]
        after = li.wh.read(*refresh.GOLD_RISK).selectExpr("sum(quakes_14d)").first()[0]
        assert before == 2 * after > 0

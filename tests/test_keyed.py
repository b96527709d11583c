"""The keyed event table: last write wins, whole-payload upsert, audit times."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from faultline.operators import feed_parse, keyed
from faultline.plans import ingest
from faultline.sources.warehouse import PublishRejected, Warehouse
from tests.rows import landed, point, props, ts

T1, T2 = "2024-01-20T00:00:00", "2024-01-21T00:00:00"


def _batch1(spark):
    return landed(spark, [(1, T1, 0, "a", props(mag=3.0), point([1.0, 1.0])),
                          (1, T1, 1, "b", props(mag=4.0), point([1.0, 1.0])),
                          (1, T1, 2, "c", props(mag=5.0), point([1.0, 1.0]))])


def _batch2(spark):
    return landed(spark, [(2, T2, 0, "a", props(mag=None), point([1.0, 1.0])),
                          (2, T2, 1, "b", props(mag=4.0), point([1.0, 1.0])),
                          (2, T2, 2, "d", props(mag=2.0), point([1.0, 1.0])),
                          (2, T2, 3, "d", props(mag=1.0), point([1.0, 1.0]))])


EXPECTED = {"a": (None, T1, T2), "b": (4.0, T1, T2), "c": (5.0, T1, T1), "d": (1.0, T2, T2)}


def _as_dict(df):
    return {r.quake_id: (r.mag, r.ingested_at, r.updated_at) for r in df.collect()}


def _expected():
    return {k: (m, ts(a).replace(tzinfo=None), ts(b).replace(tzinfo=None))
            for k, (m, a, b) in EXPECTED.items()}


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_two_batch_upsert(spark, scratch_dir, broadcast_rows):
    wh = Warehouse(spark, scratch_dir)
    ingest.ingest_landed(wh, _batch1(spark), batch="1")
    batch2 = _batch2(spark)
    reduced = keyed.reduce_batch(feed_parse.parse_with_arrival(batch2))
    merged = keyed.merge(wh.read(*ingest.BRONZE), reduced, batch_rows=3,
                         broadcast_rows=broadcast_rows)
    assert _as_dict(merged) == _expected()
    counts = feed_parse.ingest_counts(batch2).first()
    assert counts.upserted == 4


def test_replay_equals_sequential_and_is_idempotent(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    both = _batch1(spark).unionByName(_batch2(spark))
    one_shot = _as_dict(ingest.ingest_landed(wh, both))
    assert one_shot == _expected()
    again = _as_dict(ingest.ingest_landed(wh, _batch1(spark), batch="late-replay"))
    assert again == _expected()


def test_failed_gate_keeps_previous_version(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    ingest.ingest_landed(wh, _batch1(spark), batch="1")
    bad = wh.read(*ingest.BRONZE).withColumn("quake_id", F.lit("same"))
    with pytest.raises(PublishRejected):
        wh.publish(bad, *ingest.BRONZE, gate=ingest._gate)
    assert sorted(_as_dict(wh.read(*ingest.BRONZE))) == ["a", "b", "c"]


def test_add_audit_columns(spark):
    df = spark.createDataFrame([("a", 1.0)], "quake_id string, mag double")
    out = keyed.add_audit_columns(df, F.lit(ts(T1)))
    row = out.first()
    assert row.ingested_at == row.updated_at == ts(T1).replace(tzinfo=None)
    assert keyed.add_audit_columns(out, F.lit(ts(T2))).first() == row


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_a_batch_applied_at_an_earlier_clock(spark, scratch_dir, broadcast_rows):
    wh = Warehouse(spark, scratch_dir)
    ingest.ingest_landed(wh, _batch1(spark))
    reduced = keyed.reduce_batch(feed_parse.parse_with_arrival(_batch2(spark)).withColumn("clock", F.lit(ts("2024-01-02T00:00:00"))))
    merged = _as_dict(keyed.merge(wh.read(*ingest.BRONZE), reduced, 3, broadcast_rows))
    early, first = ts("2024-01-02T00:00:00").replace(tzinfo=None), ts(T1).replace(tzinfo=None)
    assert merged["a"] == (None, first, early) and merged["c"] == (5.0, first, first) and merged["d"] == (1.0, early, early)


def test_logs_of_all_runs_are_kept_and_a_retry_adds_nothing(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    bad = landed(spark, [(1, T1, 3, None, props(), point([1.0, 1.0]))])
    for batch in (_batch1(spark).unionByName(bad), _batch2(spark), _batch2(spark)):
        ingest.ingest_landed(wh, batch)
    assert sorted(r.fetch_id for r in ingest.read_counts(wh).collect()) == [1, 2]
    assert [r.reason for r in ingest.read_rejects(wh).collect()] == ["missing_id"]


def test_watermark_in_a_repeated_hour(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        feed = landed(spark, [(1, "2024-11-03T06:30:00", 0, "a", props(), point([1.0, 1.0]))])
        feed = feed.withColumn("fetched_at", F.timestamp_micros(F.lit(1730615400000000)))
        assert spark.range(1).select(F.unix_micros(ingest.loaded_watermark(feed))).first()[0] == 1730615400000000
    finally:
        monkeypatch.undo()
        time.tzset()

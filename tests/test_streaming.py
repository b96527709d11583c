"""Streaming ingest ends in the same keyed table as a batch replay, across restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from faultline.operators import keyed
from faultline.plans import ingest
from faultline.sources.feed import read_landed_feed
from faultline.sources.warehouse import Warehouse
from faultline.streaming.feed_stream import read_landed_stream, run_feed_stream, stream_feed_ingest
from tests.oracle import spark_rows


def _land(feed, folder, fetch_ids):
    for fid in fetch_ids:
        feed.filter(F.col("fetch_id") == fid).write.parquet(os.path.join(folder, f"fetch-{fid}"))


def test_stream_restart_and_replay(spark, small_dir, scratch_dir):
    feed = read_landed_feed(spark, os.path.join(small_dir, "quake_feed.parquet"))
    fetches = [r.fetch_id for r in feed.select("fetch_id").distinct().orderBy("fetch_id").collect()]
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    half = len(fetches) // 2
    _land(feed, landing, fetches[:half])
    source = read_landed_stream(spark, landing, "*.parquet", files_per_trigger=3)
    run_feed_stream(spark, wh, source, checkpoint)
    # Stop, land the rest plus a replay of an early fetch, and restart from the checkpoint.
    _land(feed, landing, fetches[half:])
    feed.filter(F.col("fetch_id") == fetches[0]).write.parquet(os.path.join(landing, "replayed"))
    run_feed_stream(spark, wh, read_landed_stream(spark, landing, "*.parquet", 3), checkpoint)
    streamed = keyed.event_view(wh.read(*ingest.BRONZE))
    batch = keyed.event_view(ingest.ingest_landed(Warehouse(spark, os.path.join(scratch_dir, "b")), feed))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_reads_a_table_of_part_files(spark, small_dir, scratch_dir):
    feed = read_landed_feed(spark, os.path.join(small_dir, "quake_feed.parquet"))
    feed.repartition(3).write.parquet(f"{scratch_dir}/quake_feed.parquet")
    assert spark_rows(stream_feed_ingest(spark, scratch_dir)) == spark_rows(stream_feed_ingest(spark, small_dir))

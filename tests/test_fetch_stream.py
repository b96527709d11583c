"""Fetch runs as a stream: the same table for any split, after a stop, and as from the runs one by one."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from faultline.operators import keyed
from faultline.plans import fetch, ingest
from faultline.queries.common import feed_exchanges
from faultline.sources.warehouse import Warehouse
from faultline.streaming import fetch_stream


def _events(df):
    return sorted(tuple(json.dumps(json.loads(v), sort_keys=True) if k == "raw" else v for k, v in r.asDict().items()) for r in df.collect())


def test_runs_in_any_split(spark, small_dir, scratch_dir, monkeypatch):
    exchanges = feed_exchanges(spark, small_dir)
    runs = exchanges.filter("planned").groupBy("run_id").agg(F.max("endtime").alias("clock")).orderBy("clock", "run_id").collect()
    clocks = {r.run_id: r.clock for r in runs}
    # One by one, in the order of the runs: what the last one says of an event stays.
    want = {}
    for r in sorted(fetch.fetch_runs(Warehouse(spark, f"{scratch_dir}/direct"), exchanges).collect(), key=lambda r: (clocks[r.run_id], r.run_id)):
        first = want.get(r.quake_id, (None, clocks[r.run_id]))[1]
        want[r.quake_id] = (r[2:], first, clocks[r.run_id])

    # Late runs first; the halves that a run asked for come after its plan.
    order = [r.run_id for r in runs][::-1]
    for part, rows in enumerate([exchanges.filter(F.col("run_id").isin(order[:3]) & F.col("planned")),
                                 exchanges.filter(F.col("run_id").isin(order[:3]) & ~F.col("planned")),
                                 exchanges.filter(~F.col("run_id").isin(order[:3]))]):
        rows.coalesce(1).write.parquet(f"{scratch_dir}/landed/{part}")

    def stream(wh, parts):
        source = (spark.readStream.schema(exchanges.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1)
                  .parquet(f"{scratch_dir}/landed/{parts}"))
        fetch_stream.run_fetch_stream(wh, source, f"{wh.root}/_checkpoint")
    wh = Warehouse(spark, f"{scratch_dir}/streamed")
    with monkeypatch.context() as broken:  # a stop after the first upsert, before anything is noted of it
        broken.setattr(fetch_stream, "_advance", lambda wh: 1 / 0)
        with pytest.raises(Exception, match="division"):
            stream(wh, "*")
    stream(wh, "*")
    stream(wh, "*")
    got = keyed.event_view(wh.read(*ingest.BRONZE))
    text = {r.quake_id: (tuple(r[1:7]), r.a, r.u) for r in got.select(
        "*", F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("a"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("u")).collect()}
    assert text == want and want

    whole = fetch_stream.ingest_fetch_runs(spark, small_dir)
    assert _events(whole) == _events(got)
    failed = {r.run_id for r in fetch_stream.failed_runs(wh).collect()}
    good = {r.run_id for r in fetch_stream._ended(wh).filter("clock IS NOT NULL").collect()}
    assert failed and good and not failed & good and failed | good == set(clocks)
    assert wh.read(*ingest.STATE).select(F.date_format("last_success_ts", "yyyy-MM-dd'T'HH:mm:ss")).first()[0] == max(clocks[r] for r in good)[:19]

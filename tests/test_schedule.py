"""Daily runs and streams over a few made-up events, one of which moves to another county."""

from __future__ import annotations

from pyspark.sql import functions as F

from faultline.operators import spatial
from faultline.plans import boundaries, ingest, refresh
from faultline.plans.schedule import history, run_schedule
from faultline.sources.warehouse import Warehouse
from faultline.streaming.county_counts import run_county_counts_stream
from faultline.streaming.feed_stream import read_landed_stream, stream_checkpoint
from tests.rows import landed, point, props, shapes, square, ts

DAYS = ["2024-01-20T06:00:00", "2024-01-20T18:00:00", "2024-01-22T06:00:00"]


def _counties(spark):
    return shapes(spark, [(i, "c.zip", None, {"STATEFP": "1", "COUNTYFP": str(i), "NAME": f"N{i}"}, "Polygon",
                           [[square(10.0 * i - 10, 0.0, 10.0 * i, 10.0)]]) for i in (1, 2, 3)])


def _feed(spark):
    at = int(ts("2024-01-19T00:00:00").timestamp() * 1000)
    return landed(spark, [(1, DAYS[0], 0, "a", props(mag=3.0, time=at), point([5.0, 5.0])),
                          (1, DAYS[0], 1, "b", props(mag=3.0, time=at), point([5.0, 6.0])),
                          (2, DAYS[1], 0, "c", props(mag=2.0, time=at), point([15.0, 6.0])),
                          (3, DAYS[2], 0, "a", props(mag=3.5, time=at), point([15.0, 5.0]))])


FIRST_DAY = {"01001": 2, "01002": 0, "01003": 0}
LAST_DAY = {"01001": 1, "01002": 1, "01003": 0}


def test_each_run_keeps_what_it_published(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    feed = _feed(spark)
    run_schedule(wh, _counties(spark), feed.filter("fetch_id < 3"), "c.zip")  # stopped after the first day
    for _ in range(2):  # resumed, then repeated
        rows = run_schedule(wh, _counties(spark), feed, "c.zip").collect()
        got = {(str(r.run_day), r.county_fips): r.quakes_14d for r in rows}
        assert len(rows) == 6 and got == {("2024-01-20", k): n for k, n in FIRST_DAY.items()} | {
            ("2024-01-22", k): n for k, n in LAST_DAY.items()}
    clocks = {r.as_of for r in history(wh).select("as_of").distinct().collect()}
    assert clocks == {ts(DAYS[1]).replace(tzinfo=None), ts(DAYS[2]).replace(tzinfo=None)}
    assert wh.read(*ingest.STATE).first().last_success_ts == ts(DAYS[2]).replace(tzinfo=None)


def test_streamed_counts_follow_an_event_that_moves(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    boundaries.load_county_boundaries(wh, _counties(spark), "c.zip")
    checkpoint = stream_checkpoint(spark, wh, "counts")
    assert checkpoint == stream_checkpoint(spark, Warehouse(spark, wh.root), "counts")
    for fetches, want in (("fetch_id = 1", FIRST_DAY), ("fetch_id > 1", LAST_DAY)):  # the second run is a restart
        _feed(spark).filter(fetches).repartition("fetch_id").write.mode("append").parquet(f"{scratch_dir}/landing")
        source = read_landed_stream(spark, f"{scratch_dir}/landing")
        counts = run_county_counts_stream(spark, wh, source, checkpoint, ts(DAYS[2]))
        assert {r.county_fips: r.quakes_14d for r in counts.collect()} == want


def test_shuffled_and_broadcast_cells_agree(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    boundaries.load_county_boundaries(wh, _counties(spark), "c.zip")
    events = spark.range(400).select(F.concat(F.lit("e"), "id").alias("quake_id"), F.lit(ts(DAYS[0])).cast("timestamp").alias("time_utc"),
                                     F.lit(3.0).alias("mag"), F.lit(1.0).alias("depth_km"), F.lit("x").alias("place"),
                                     (F.col("id") % 40 - 5.0).alias("lon"), (F.col("id") / 40 + 0.5).alias("lat"))
    cells = boundaries.county_cells(wh)
    both = [sorted(map(tuple, refresh.events_by_county(events, cells, spatial.DEFAULT_CELL_DEGREES, b).collect())) for b in (True, False)]
    assert both[0] == both[1] and both[0]


def test_a_run_writes_only_the_payloads_of_its_day(spark, scratch_dir):
    """Also after a whole table was stored; readers get the same rows as from one ingest of everything."""
    feed = _feed(spark)
    feed = feed.union(feed.filter("fetch_id = 3"))  # a repeated line
    for name, first in (("new", None), ("stored", feed.filter("fetch_id = 1"))):
        wh = Warehouse(spark, f"{scratch_dir}/{name}", catalog=name == "stored")
        if first is not None:
            ingest.ingest_landed(wh, first)
        run_schedule(wh, _counties(spark), feed, "c.zip")
        log = wh.read_log(*ingest.DELIVERIES, ingest.DELIVERED).groupBy("batch").count()
        assert sorted(r["count"] for r in log.collect()) == ([2, 3] if first is None else [2, 2, 3])
        assert "raw" not in wh.read(*ingest.BRONZE, wide=False).columns
        whole = Warehouse(spark, f"{scratch_dir}/{name}-whole")
        want = ingest.ingest_landed(whole, feed)
        assert wh.read(*ingest.BRONZE).schema == want.schema
        assert sorted(wh.read(*ingest.BRONZE).collect()) == sorted(want.collect())
        if first is not None:
            assert sorted(spark.table("bronze.usgs_earthquakes").collect()) == sorted(want.collect())
    keys = wh.read(*ingest.BRONZE).select("quake_id")
    assert "Join" not in keys._jdf.queryExecution().optimizedPlan().toString()

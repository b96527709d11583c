"""Incremental silver refresh: a revision that moves an event retracts its old county."""

from __future__ import annotations

from faultline.plans import boundaries as plan
from faultline.plans import ingest, refresh
from faultline.sources.warehouse import Warehouse
from tests.rows import landed, point, props, shapes, square


def test_moved_event_leaves_old_county(spark, scratch_dir):
    files = shapes(spark, [
        (1, "c.zip", None, {"STATEFP": "01", "COUNTYFP": "001", "NAME": "West"}, "Polygon",
         [[square(0.0, 0.0, 1.0, 1.0)]]),
        (2, "c.zip", None, {"STATEFP": "01", "COUNTYFP": "003", "NAME": "East"}, "Polygon",
         [[square(1.0, 0.0, 2.0, 1.0)]])])
    wh = Warehouse(spark, scratch_dir)
    plan.load_county_boundaries(wh, files, "c.zip")
    first = landed(spark, [(1, "2024-01-20T00:00:00", 0, "ev", props(), point([0.5, 0.5])),
                           (1, "2024-01-20T00:00:00", 1, "still", props(), point([0.2, 0.2]))])
    before = ingest.ingest_landed(wh, first, batch="1")
    refresh.publish_silver(wh, refresh.events_by_county(before, plan.county_cells(wh)))
    revised = landed(spark, [(2, "2024-01-21T00:00:00", 0, "ev", props(mag=3.1), point([1.5, 0.5]))])
    ingest.ingest_landed(wh, revised, batch="2")
    silver = refresh.refresh_silver_incremental(wh, revised.selectExpr("id AS quake_id"))
    got = sorted((r.quake_id, r.county_name, r.mag) for r in silver.collect())
    assert got == [("ev", "East", 3.1), ("still", "West", 2.5)]

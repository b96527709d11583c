"""Column resolution, keys, reprojection and the key gate of boundary loads."""

from __future__ import annotations

import math

import pytest

from faultline.operators import boundaries as ops
from faultline.plans import boundaries as plan
from faultline.sources.warehouse import PublishRejected, Warehouse
from tests.rows import shapes, square

SQ = [[square(0.0, 0.0, 1.0, 1.0)]]


def _keys(spark, rows):
    df = shapes(spark, rows)
    resolved = ops.resolve_columns(df)
    return {r.shape_id: (r.state_fips, r.county_fips, r.county_name)
            for r in ops.build_keys(df, resolved).collect()}


def test_keys_pad_but_never_truncate(spark):
    rows = [(1, "a.zip", None, {"STATEFP": "6", "COUNTYFP": "37", "NAME": "X", "NAMELSAD": "X Co"},
             "Polygon", SQ),
            (2, "a.zip", None, {"STATEFP": "6", "COUNTYFP": "1234", "NAME": "Y"}, "Polygon", SQ),
            (3, "b.geojson", None, {"statefp20": "17", "CountyFp20": "031", "name": "Cook"},
             "Polygon", SQ),
            (4, "a.zip", None, {"STATEFP": None, "COUNTYFP": "1", "NAME": "Z"}, "Polygon", SQ)]
    got = _keys(spark, rows)
    assert got[1] == ("06", "06037", "X")
    assert got[2] == ("06", "061234", "Y")
    assert got[3] == ("17", "17031", "Cook")
    assert got[4][1] is None


def test_resolution_reports_found_columns(spark):
    df = shapes(spark, [(1, "t.zip", None, {"STATEFP": "04", "TRACTCE": "9", "NAME": "1"},
                         "Polygon", SQ)])
    r = ops.resolve_columns(df).first()
    assert not r.ok and r.found == "NAME,STATEFP,TRACTCE" and r.county_col is None
    with pytest.raises(ops.MissingBoundaryColumns, match="TRACTCE"):
        ops.require_resolved(ops.resolve_columns(df))


def test_reprojection(spark):
    x, y = -13358338.895192828, 4865942.279503176   # made-up point in web mercator
    df = shapes(spark, [(1, "e.shp", "EPSG:3857", {"a": "1"}, "Polygon", [[[[x, y], [x, y]]]]),
                        (2, "m.zip", "EPSG:4269", {"a": "1"}, "Polygon", SQ),
                        (3, "w.geojson", None, {"a": "1"}, None, None)])
    got = {r.shape_id: r.coordinates for r in ops.reproject(df).collect()}
    lon, lat = got[1][0][0][0]
    assert lon == pytest.approx(math.degrees(x / 6378137.0))
    assert lat == pytest.approx(math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2))
    assert got[2] == SQ and got[3] is None
    bad = shapes(spark, [(1, "x.zip", "EPSG:2263", {"a": "1"}, "Polygon", SQ)])
    with pytest.raises(Exception, match="EPSG:2263"):
        ops.reproject(bad).collect()


def test_key_gate_and_failed_load_keeps_table(spark, scratch_dir):
    good = [(1, "good.zip", None, {"STATEFP": "01", "COUNTYFP": "001", "NAME": "A"}, "Polygon", SQ),
            (2, "good.zip", None, {"STATEFP": "01", "COUNTYFP": "003", "NAME": "B"}, "Polygon", SQ)]
    dup = [(3, "dup.zip", None, {"STATEFP": "01", "COUNTYFP": "5", "NAME": "C"}, "Polygon", SQ),
           (4, "dup.zip", None, {"STATEFP": "01", "COUNTYFP": "005", "NAME": "D"}, "Polygon", SQ)]
    df = shapes(spark, good + dup)
    resolved = ops.resolve_columns(df)
    gate = {r.source_file: r.asDict() for r in ops.key_gate(ops.build_keys(df, resolved), resolved).collect()}
    assert gate["good.zip"]["passes"] and gate["good.zip"]["rows"] == 2
    assert not gate["dup.zip"]["passes"] and gate["dup.zip"]["repeated_keys"] == 1
    wh = Warehouse(spark, scratch_dir)
    plan.load_county_boundaries(wh, df, "good.zip")
    with pytest.raises(PublishRejected):
        plan.load_county_boundaries(wh, df, "dup.zip")
    assert sorted(r.county_fips for r in wh.read(*plan.COUNTIES).collect()) == ["01001", "01003"]


def test_each_boundary_file_loads_or_is_refused(spark, small_dir, scratch_dir):
    from faultline.queries.common import county_shapes

    shapes = county_shapes(spark, small_dir)
    wh = Warehouse(spark, scratch_dir)
    main = plan.load_county_boundaries(wh, shapes, "counties_main.zip")
    assert main.count() == shapes.filter("source_file = 'counties_main.zip'").count()
    west = plan.load_county_boundaries(wh, shapes, "counties_west.geojson")
    assert west.filter("repaired").count() > 0
    assert west.filter("length(county_fips) = 6").count() >= 1      # a four-digit county code
    east = plan.load_county_boundaries(wh, shapes, "counties_east.shp").collect()
    lons = [v[0] for r in east if r.geom for p in r.geom for ring in p for v in ring]
    assert lons and all(-180 <= x <= 180 for x in lons)            # metres brought to degrees
    with pytest.raises(PublishRejected):
        plan.load_county_boundaries(wh, shapes, "counties_2010.zip")
    with pytest.raises(ops.MissingBoundaryColumns, match="TRACTCE"):
        plan.load_county_boundaries(wh, shapes, "tracts_misc.zip")
    assert wh.read(*plan.COUNTIES).count() == len(east)

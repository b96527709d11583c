"""County files from their bytes: decoding, refusal and loading into the county table."""

from __future__ import annotations

import io
import json
import struct
import zipfile

import pytest

from faultline.operators.boundaries import MissingBoundaryFile
from faultline.plans import boundaries as plan
from faultline.queries.common import boundary_files
from faultline.sources.shapefile import boundary_records
from faultline.sources.warehouse import Warehouse
from tests.rows import square

FILES = "path string, content binary"


def clockwise(x0, y0, x1, y1):
    return square(x0, y0, x1, y1)[::-1]


def shp(shapes, shape_type=5):
    """A .shp file; each shape is a list of rings or None. Z shapes get one zero for each vertex."""
    records = b""
    for no, rings in enumerate(shapes, start=1):
        body = struct.pack("<i", 0)
        if rings is not None:
            starts = [sum(len(r) for r in rings[:k]) for k in range(len(rings))]
            points = [c for r in rings for v in r for c in v]
            body = struct.pack("<i4d2i", shape_type, 0, 0, 0, 0, len(rings), len(points) // 2)
            body += struct.pack(f"<{len(starts)}i", *starts) + struct.pack(f"<{len(points)}d", *points)
            body += struct.pack(f"<{2 + len(points) // 2}d", *[0.0] * (2 + len(points) // 2)) if shape_type == 15 else b""
        records += struct.pack(">2i", no, len(body) // 2) + body
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(records)) // 2) + struct.pack("<2i8d", 1000, shape_type, *[0.0] * 8) + records


def dbf(rows, deleted=()):
    """A .dbf file with ten-byte text fields."""
    names = list(rows[0])
    head = struct.pack("<4BIHH20x", 3, 25, 1, 1, len(rows), 33 + 32 * len(names), 1 + 10 * len(names))
    head += b"".join(n.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([10, 0]) + bytes(14) for n in names) + b"\r"
    return head + b"".join((b"*" if i in deleted else b" ") + b"".join(str(r[n]).encode("latin-1").ljust(10) for n in names)
                           for i, r in enumerate(rows)) + b"\x1a"


def zipped(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in members.items():
            z.writestr(f"In/COUNTIES.{name}", data)
            z.writestr(f"__MACOSX/In/._COUNTIES.{name}", b"made on a Mac")
    return out.getvalue()


ROWS = [{"STATEFP": "1", "COUNTYFP": k, "NAME": f"Ñ{k}"} for k in (1, 2, 3)]
SHAPES = [[clockwise(0, 0, 9, 9), clockwise(20, 0, 29, 9), square(21, 1, 22, 2), square(1, 1, 2, 2)], None, [clockwise(0, 0, 1, 1)]]
GEOJSON = json.dumps({"features": [{"properties": {"statefp": 6, "countyfp": 37, "name": "X"},
                                    "geometry": {"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]}}]}).encode()


def test_decoding(spark):
    files = spark.createDataFrame([
        ("a/c.shp", shp(SHAPES)), ("a/c.dbf", dbf(ROWS, deleted=[2])), ("a/c.prj", b'GEOGCS["GCS_North_American_1983"]'),
        ("b.zip", zipped(SHP=shp(SHAPES, 15), DBF=dbf(ROWS))), ("c/c.shp", shp(SHAPES)), ("d.zip", zipped(SHP=shp(SHAPES))[:-30]),
        ("e/c.shp", shp(SHAPES)[:-8]), ("f.geojson", GEOJSON), ("g.geojson", GEOJSON[:-5]), ("h.shp", shp(SHAPES, 3))], FILES)
    got = {(r.path, r.record_no): r for r in boundary_records(files).collect()}
    assert {p for p, n in got if n is None} == {"d.zip", "e/c.shp", "g.geojson", "h.shp"}
    assert {n for p, n in got if p == "a/c.shp"} == {0, 1} and got["a/c.shp", 0].crs == "EPSG:4269"
    for path in ("a/c.shp", "b.zip", "c/c.shp"):  # each hole joins the shell around it
        assert [[ring[0] for ring in part] for part in got[path, 0].coordinates] == [[[0, 0], [1, 1]], [[20, 0], [21, 1]]]
        assert got[path, 1].coordinates is None
    assert got["b.zip", 2].attributes == {"STATEFP": "1", "COUNTYFP": "3", "NAME": "Ñ3"} and got["c/c.shp", 0].attributes == {}
    assert got["f.geojson", 0].attributes == {"statefp": "6", "countyfp": "37", "name": "X"}


def test_each_kind_of_file_replaces_the_county_table(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    files = spark.createDataFrame([("a.zip", zipped(SHP=shp(SHAPES), DBF=dbf(ROWS))), ("b.shp", shp(SHAPES)), ("b.dbf", dbf(ROWS[::-1])),
                                   ("c.geojson", GEOJSON)], FILES)
    shapes = plan.as_shapes(plan.decode_files(wh, files))
    for name, keys in (("a.zip", ["01001", "01002", "01003"]), ("b.shp", ["01001", "01002", "01003"]), ("c.geojson", ["06037"])):
        loaded = plan.load_county_boundaries(wh, shapes, name)
        assert sorted(r.county_fips for r in loaded.collect()) == keys
        assert plan.county_centroids(wh).count() == len(keys)
    with pytest.raises(MissingBoundaryFile):
        plan.load_county_boundaries(wh, shapes, "mistyped.zip")
    assert wh.read(*plan.COUNTIES).count() == 1


def test_deliveries_load_on_their_own(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    files = boundary_files(spark, small_dir)
    loaded = plan.load_boundary_files(wh, files)
    deliveries = {r.path for r in files.collect() if r.path.endswith((".zip", ".shp", ".geojson"))}
    good = {r.path for r in loaded.select("path").distinct().collect()}
    bad = {r.path: r.reason for r in plan.read_failures(wh).collect()}
    assert good | set(bad) == deliveries and not good & set(bad)
    assert any("found [" in r for r in bad.values()) and any("repeated" in r for r in bad.values())
    assert loaded.groupBy("path", "county_fips").count().filter("count > 1 OR county_fips IS NULL").count() == 0

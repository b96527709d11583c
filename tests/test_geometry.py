"""Containment, centroids and the grid join, against hand values and JTS."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from faultline.functions.geometry import centroid
from faultline.operators import spatial
from tests.rows import square

SQUARE = [[square(0, 0, 4, 4)]]
HOLED = [[square(0, 0, 4, 4), square(1, 1, 2, 2)]]
U_SHAPE = [[[[0, 0], [6, 0], [6, 6], [4, 6], [4, 2], [2, 2], [2, 6], [0, 6], [0, 0]]]]
TWO_PARTS = [[square(0, 0, 1, 1)], [square(3, 0, 5, 2)]]
DATELINE = [[square(178, 51, 179, 52)], [square(-179, 51, -178, 52)]]

SHAPES = {
    "square": (SQUARE, [(3, 3)], [(0, 2), (4, 1), (0, 0)], (2.0, 2.0)),
    "holed": (HOLED, [(3, 3)], [(1.5, 1.5), (1, 1.5), (1, 2)], (61 / 30, 61 / 30)),
    "u": (U_SHAPE, [(1, 2), (4, 1)], [(3, 3)], (3.0, 19 / 7)),
    "parts": (TWO_PARTS, [(4, 1)], [(2, 0.5)], (3.3, 0.9)),
}


def _counties(spark, shapes: dict):
    rows = [(f"{i:05d}", name, "01", [[[list(map(float, v)) for v in ring] for ring in part]
                                      for part in geom])
            for i, (name, geom) in enumerate(shapes.items())]
    return spark.createDataFrame(rows, "county_fips string, county_name string, state_fips string, "
                                       "geom array<array<array<array<double>>>>")


def _assign(spark, counties, points, cell):
    events = spark.createDataFrame([(f"p{i}", float(x), float(y)) for i, (x, y) in enumerate(points)],
                                   "quake_id string, lon double, lat double")
    cells = spatial.county_cells(counties, cell)
    return spatial.locate(events, cells, cell, keep_unmatched=True)


@pytest.mark.parametrize("cell", [0.25, 1.0, 3.0])
def test_hand_shapes(spark, cell):
    for name, (geom, inside, outside, _) in SHAPES.items():
        counties = _counties(spark, {name: geom})
        got = {r.quake_id: (len(r.counties), r.on_boundary)
               for r in _assign(spark, counties, inside + outside, cell).collect()}
        for i in range(len(inside)):
            assert got[f"p{i}"][0] == 1, (name, inside[i])
        for j in range(len(outside)):
            assert got[f"p{len(inside) + j}"][0] == 0, (name, outside[j])


def test_boundary_flags(spark):
    counties = _counties(spark, {"holed": HOLED})
    got = {r.quake_id: r.on_boundary for r in
           _assign(spark, counties, [(0, 2), (1, 1.5), (1.5, 1.5), (9, 9)], 0.5).collect()}
    assert got == {"p0": True, "p1": True, "p2": False, "p3": False}


def test_centroids(spark):
    shapes = {**{k: v[0] for k, v in SHAPES.items()}, "dateline": DATELINE,
              "flat": [[[[0, 0], [1, 1], [2, 2], [0, 0]]]]}
    df = _counties(spark, shapes).select("county_name", centroid(F.col("geom")).alias("c"))
    got = {r.county_name: r.c for r in df.collect()}
    for name, (_, _, _, (x, y)) in SHAPES.items():
        assert got[name].x == pytest.approx(x, abs=1e-9) and got[name].y == pytest.approx(y, abs=1e-9)
    assert got["dateline"].x == pytest.approx(0.0, abs=1e-9) and got["dateline"].y == pytest.approx(51.5)
    assert got["flat"] is None


def _random_polygon(rng, cx, cy, n):
    """A star-shaped polygon (simple) around (cx, cy), vertices on a 1/64 grid."""
    import math
    pts = []
    for k in range(n):
        a = 2 * math.pi * k / n
        r = rng.uniform(0.3, 1.5)
        pts.append([round((cx + r * math.cos(a)) * 64) / 64, round((cy + r * math.sin(a)) * 64) / 64])
    return pts + [pts[0]]


def test_grid_join_matches_jts(spark):
    """Random star polygons with holes and random points, some on vertices;
    strict containment must equal JTS's ``contains`` at several cell sizes."""
    rng = random.Random(7)
    shapes = {}
    for i in range(12):
        cx, cy = rng.uniform(-3, 3), rng.uniform(-3, 3)
        outer = _random_polygon(rng, cx, cy, rng.randint(5, 14))
        hole = [[cx - 0.1, cy - 0.1], [cx + 0.1, cy - 0.1], [cx + 0.1, cy + 0.1],
                [cx - 0.1, cy + 0.1], [cx - 0.1, cy - 0.1]]
        shapes[f"s{i}"] = [[outer, hole]] if i % 3 == 0 else [[outer]]
    points = [(round(rng.uniform(-5, 5) * 64) / 64, round(rng.uniform(-5, 5) * 64) / 64)
              for _ in range(400)]
    points += [tuple(v) for g in shapes.values() for v in g[0][0][:2]]
    jvm = spark.sparkContext._jvm
    jts = jvm.org.locationtech.jts.geom
    factory = jts.GeometryFactory()

    def ring(coords):
        arr = spark.sparkContext._gateway.new_array(jts.Coordinate, len(coords))
        for k, (x, y) in enumerate(coords):
            arr[k] = jts.Coordinate(float(x), float(y))
        return factory.createLinearRing(arr)

    polys = {}
    for name, geom in shapes.items():
        part = geom[0]
        holes = spark.sparkContext._gateway.new_array(jts.LinearRing, len(part) - 1)
        for k, h in enumerate(part[1:]):
            holes[k] = ring(h)
        polys[name] = factory.createPolygon(ring(part[0]), holes)
    counties = _counties(spark, shapes)
    names = {f"{i:05d}": n for i, n in enumerate(shapes)}
    for cell in (0.1, 0.5, 2.0):
        got = {r.quake_id: sorted(names[c.county_fips] for c in r.counties)
               for r in _assign(spark, counties, points, cell).collect()}
        for i, (x, y) in enumerate(points):
            p = factory.createPoint(jts.Coordinate(float(x), float(y)))
            want = sorted(n for n, poly in polys.items() if poly.contains(p))
            assert got[f"p{i}"] == want, (cell, x, y)

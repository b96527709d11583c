"""Planar geometry as Spark column expressions over nested coordinate arrays.

Polygons are ``array<array<array<array<double>>>>`` ([part][ring][vertex][x, y]);
ring 0 of a part is its shell and later rings are holes. These expressions use
Spark's higher-order functions (``transform``, ``filter``, ``exists``,
``aggregate``), so they run in the JVM next to the data with no Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions import projections

# Sphere radius of the web-mercator projection (EPSG:3857), in metres.
MERCATOR_RADIUS = 6378137.0

# Coordinate systems read as longitude/latitude degrees without change; NAD83
# (EPSG:4269) differs from WGS84 by about a metre, below the data's precision.
DEGREE_CRS = ("EPSG:4326", "EPSG:4269")
MERCATOR_CRS = "EPSG:3857"


def point(lon: Column, lat: Column) -> Column:
    """A WGS84 point as struct<x: double, y: double>; x is longitude."""
    return F.struct(lon.cast("double").alias("x"), lat.cast("double").alias("y"))


# -- reprojection --------------------------------------------------------------
def mercator_to_degrees(vertex: Column) -> Column:
    """Inverse spherical mercator of one [x, y] vertex, in degrees."""
    x = vertex[0] / F.lit(MERCATOR_RADIUS)
    y = vertex[1] / F.lit(MERCATOR_RADIUS)
    return F.array(F.degrees(x), F.degrees(F.lit(2.0) * F.atan(F.exp(y)) - F.lit(math.pi / 2)))


def map_vertices(coords: Column, fn) -> Column:
    """Apply ``fn`` to every [x, y] vertex, keeping nesting, order and count."""
    return F.transform(coords, lambda part: F.transform(
        part, lambda ring: F.transform(ring, fn)))


def to_wgs84(coords: Column, crs: Column) -> Column:
    """Bring coordinates to longitude/latitude degrees according to ``crs``.

    NULL, EPSG:4326 and EPSG:4269 keep their values; EPSG:3857 and the
    projections that a ``.prj`` text describes are inverted; any other CRS
    fails the job with an error naming it.
    """
    return (F.when(crs.isNull() | crs.isin(*DEGREE_CRS), coords)
            .when(crs == F.lit(MERCATOR_CRS), map_vertices(coords, mercator_to_degrees))
            .when(projections.supported(crs), projections.to_degrees(coords, crs))
            .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "), crs))))


def known_crs(crs: Column) -> Column:
    """Whether :func:`to_wgs84` can bring coordinates of this system to degrees."""
    return crs.isNull() | crs.isin(*DEGREE_CRS, MERCATOR_CRS) | projections.supported(crs)


# -- edges -----------------------------------------------------------------------
def ring_edges(ring: Column) -> Column:
    """Edges of a ring as array<struct<x1, y1, x2, y2>>, wrapping from last to first.

    A ring that repeats its first vertex gets one zero-length closing edge,
    which no test below counts; an unclosed ring gets its closing edge.
    """
    n = F.size(ring)
    edges = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i][0].alias("x1"), ring[i][1].alias("y1"),
            ring[F.pmod(i + 1, n)][0].alias("x2"), ring[F.pmod(i + 1, n)][1].alias("y2")))
    return F.when(n > 0, edges).otherwise(F.array().cast(
        "array<struct<x1:double,y1:double,x2:double,y2:double>>"))


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """The point lies on the closed segment (exact double arithmetic)."""
    cross = (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])
    return ((cross == 0)
            & (px >= F.least(e["x1"], e["x2"])) & (px <= F.greatest(e["x1"], e["x2"]))
            & (py >= F.least(e["y1"], e["y2"])) & (py <= F.greatest(e["y1"], e["y2"])))


def crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """The edge crosses the horizontal ray from the point towards +x.

    Half-open in y (an edge counts when exactly one end lies above the point)
    and decided by the sign of a cross product, without division.
    """
    straddles = (e["y1"] > py) != (e["y2"] > py)
    cross = (e["x1"] - px) * (e["y2"] - e["y1"]) - (e["y1"] - py) * (e["x2"] - e["x1"])
    return straddles & (F.when(e["y2"] > e["y1"], cross > 0).otherwise(cross < 0))


# -- area and centroid -------------------------------------------------------------
def _ring_contribution(ring: Column, is_hole: Column) -> Column:
    """(area, moment x, moment y) of one ring; a shell adds its absolute area, a hole subtracts.

    Shoelace sums are taken relative to the ring's first vertex to limit
    cancellation, then shifted back. ``aggregate``'s finish step sees the
    sums once, so no part of the expression is evaluated twice.
    """
    n = F.size(ring)
    x0, y0 = ring[0][0], ring[0][1]
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, i):
        j = F.pmod(i + 1, n)
        xi, yi = ring[i][0] - x0, ring[i][1] - y0
        xj, yj = ring[j][0] - x0, ring[j][1] - y0
        c = xi * yj - xj * yi
        return F.struct((acc["a"] + c).alias("a"), (acc["mx"] + (xi + xj) * c).alias("mx"),
                        (acc["my"] + (yi + yj) * c).alias("my"))

    def finish(acc):
        area = acc["a"] / 2.0
        # |area| * centroid, signed for shell or hole: the moment about the origin
        # is area * centroid = sum/6 + area * first vertex.
        sign = F.signum(area) * F.when(is_hole, F.lit(-1.0)).otherwise(F.lit(1.0))
        return F.struct((F.abs(area) * F.when(is_hole, F.lit(-1.0)).otherwise(F.lit(1.0))).alias("a"),
                        (sign * (acc["mx"] / 6.0 + area * x0)).alias("mx"),
                        (sign * (acc["my"] / 6.0 + area * y0)).alias("my"))

    return F.when(n > 0, F.aggregate(F.sequence(F.lit(0), n - 1), zero, step, finish)).otherwise(zero)


def centroid(geom: Column) -> Column:
    """Area-weighted planar centroid (struct<x, y>) of all parts; NULL for zero area.

    Computed in degrees with no wrap-around handling, so a county split by
    longitude 180 averages its parts' planar values.
    """
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc, c):
        return F.struct((acc["a"] + c["a"]).alias("a"), (acc["mx"] + c["mx"]).alias("mx"),
                        (acc["my"] + c["my"]).alias("my"))

    def finish(t):
        return F.when(t["a"] != 0, F.struct((t["mx"] / t["a"]).alias("x"),
                                            (t["my"] / t["a"]).alias("y")))

    per_ring = F.flatten(F.transform(
        F.coalesce(geom, F.array().cast("array<array<array<array<double>>>>")),
        lambda part: F.transform(part, lambda ring, j: _ring_contribution(ring, j > 0))))
    return F.aggregate(per_ring, zero, add, finish)

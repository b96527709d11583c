"""Distance join: which events are within some kilometres of which county.

Only county borders near an event matter. Every border edge is copied into the grid cells from which it can be
in reach, and an event meets the edges of its own cell. How far a cell reaches east and west depends on its
latitude. An event near the end of the longitudes is also tried one turn further on.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.geometry import ring_edges
from faultline.operators import spatial

KM_PER_DEGREE = 111.195
# Keeps borders that are in reach but for rounding.
_MARGIN = 1e-9
_EDGE_ROW_BYTES = 96


def _degrees_east(radius_km: float, narrowest: Column) -> Column:
    """How many degrees of longitude a distance spans where ``narrowest`` is the cosine of the latitude."""
    return F.least(F.lit(360.0), F.when(narrowest > 0, F.lit(radius_km / KM_PER_DEGREE) / narrowest).otherwise(360.0)) + _MARGIN


def border_cells(counties: DataFrame, radius_km: float, cell: float) -> DataFrame:
    """``county_fips`` and one border edge (``x1``, ``y1``, ``x2``, ``y2``) for each cell from which it may be in reach."""
    edges = counties.select("county_fips", F.explode(F.flatten("geom")).alias("ring")).select(
        "county_fips", F.explode(ring_edges(F.col("ring"))).alias("e")).select("county_fips", "e.*")
    north = radius_km / KM_PER_DEGREE + _MARGIN
    rows = edges.withColumn("cy", F.explode(F.sequence(
        F.floor((F.least("y1", "y2") - north) / cell), F.floor((F.greatest("y1", "y2") + north) / cell))))
    low, high = F.col("cy") * cell, (F.col("cy") + 1) * cell
    beyond_pole = (F.greatest(F.abs(low), F.abs(high)) >= 90)
    narrowest = F.when(beyond_pole, 0.0).otherwise(F.least(F.cos(F.radians(low)), F.cos(F.radians(high))))
    east = _degrees_east(radius_km, narrowest)
    return rows.withColumn("cx", F.explode(F.sequence(
        F.floor((F.least("x1", "x2") - east) / cell), F.floor((F.greatest("x1", "x2") + east) / cell))))


def _turns(events: DataFrame, west: float, east: float, radius_km: float) -> DataFrame:
    """The events, also shifted by 360 degrees either way where that brings them near ``west`` to ``east``."""
    reach = _degrees_east(radius_km, F.abs(F.cos(F.radians("lat"))))
    turned = events.withColumn("turn", F.explode(F.array(*(F.lit(t) for t in (-360.0, 0.0, 360.0)))))
    return turned.withColumn("lon", F.col("lon") + F.col("turn")).drop("turn").filter(
        (F.col("lon") >= west - reach) & (F.col("lon") <= east + reach))


def distance_km(lon: Column, lat: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Least distance from a point to an edge on the plane that touches the point."""
    narrow = F.cos(F.radians(lat))
    ax, ay = (x1 - lon) * narrow, y1 - lat
    dx, dy = (x2 - x1) * narrow, y2 - y1
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / length))).otherwise(0.0)
    return KM_PER_DEGREE * F.sqrt((ax + along * dx) ** 2 + (ay + along * dy) ** 2)


def near_counties(events: DataFrame, counties: DataFrame, cells: DataFrame, radius_km: float = 50.0,
                  broadcast_cells: bool | None = None) -> DataFrame:
    """``quake_id``, ``county_fips`` and ``km`` for each event and county at most ``radius_km`` apart.

    The distance is 0 inside a county. ``cells`` is the index that point-in-polygon joins use. Events need
    ``quake_id``, ``lon`` and ``lat``; those without a place are near nothing.
    """
    xs = F.flatten(F.flatten(F.transform("geom", lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: v[0])))))
    west, east = counties.select(F.array_min(xs).alias("w"), F.array_max(xs).alias("e")).agg(F.min("w"), F.max("e")).first()
    if west is None:
        return events.select("quake_id", F.lit("").alias("county_fips"), F.lit(0.0).alias("km")).limit(0)
    turned = _turns(events.select("quake_id", "lon", "lat"), west, east, radius_km)
    inside = spatial.assign(turned, cells, broadcast_cells=broadcast_cells).select("quake_id", "county_fips", F.lit(0.0).alias("km"))
    size = max(spatial.DEFAULT_CELL_DEGREES, math.ceil(8 * radius_km / KM_PER_DEGREE) / 8)
    borders = border_cells(counties, radius_km, size)
    if borders.count() * _EDGE_ROW_BYTES <= spatial.DEFAULT_BROADCAST_BYTES:
        borders = F.broadcast(borders)
    placed = turned.withColumn("cx", F.floor(F.col("lon") / size)).withColumn("cy", F.floor(F.col("lat") / size))
    km = distance_km(*(F.col(c) for c in ("lon", "lat", "x1", "y1", "x2", "y2")))
    beside = placed.join(borders, ["cx", "cy"]).select("quake_id", "county_fips", km.alias("km")).filter(F.col("km") <= radius_km)
    return inside.union(beside).groupBy("quake_id", "county_fips").agg(F.min("km").alias("km"))


def count_near(near: DataFrame, counties: DataFrame) -> DataFrame:
    """Every county with ``quakes_near``, its number of events in reach, and ``nearest_km``, the least distance."""
    found = near.groupBy("county_fips").agg(F.count("*").alias("n"), F.min("km").alias("nearest_km"))
    return counties.select("county_fips").join(found, "county_fips", "left").select(
        "county_fips", F.coalesce("n", F.lit(0)).alias("quakes_near"), "nearest_km")

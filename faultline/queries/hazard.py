"""Named queries on what events mean for places: quakes near a county, aftershocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import aftershocks, nearby, scoring
from faultline.plans import boundaries as boundary_plan
from faultline.plans import ingest
from faultline.queries.common import landed_feed, run_warehouse
from faultline.queries.feed import KEYED_EVENTS_SQL
from faultline.queries.scores import _with_events, load_inputs


def nearby_quakes_by_county(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None,
                            radius_km: float = 50.0) -> DataFrame:
    """Every county's significant events of the last 14 days within ``radius_km``, and the nearest of them.

    Quakes off the coast and in neighbouring counties shake a county too, though the count by county leaves
    them out.
    """
    li = load_inputs(spark, data_dir, "nearby", as_of)
    recent = li.events.filter((F.col("time_utc") >= scoring.cutoff(li.as_of)) & scoring.significant())
    near = nearby.near_counties(recent, li.counties, boundary_plan.county_cells(li.wh), radius_km,
                                boundary_plan.cells_broadcastable(li.wh))
    return nearby.count_near(near, li.counties)


def link_aftershocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the stronger earlier one that explains it, so that a sequence isn't counted as many quakes."""
    wh = run_warehouse(spark, "aftershocks")
    events = ingest.ingest_landed(wh, landed_feed(spark, data_dir))

    def stored(df: DataFrame, name: str) -> DataFrame:
        wh.publish(df, "silver", name)
        return wh.read("silver", name)
    return aftershocks.link(events, stored)


# Every event against every county border, a turn further on as well.
NEARBY_QUAKES_SQL = _with_events("""
SELECT c.county_fips, count(n.quake_id)::BIGINT AS quakes_near, min(n.km) AS nearest_km
FROM cs c LEFT JOIN near n USING (county_fips) GROUP BY c.county_fips""", """,
recent AS (SELECT quake_id, lon, lat, cos(radians(lat)) AS k FROM ev
           WHERE mag >= 2.5 AND time_utc >= (SELECT CAST(max(fetched_at) AS TIMESTAMP) - INTERVAL 14 DAY FROM quake_feed)),
beside AS (
  SELECT r.quake_id, e.county_fips, (e.x1 + t.turn - r.lon) * k AS ax, e.y1 - r.lat AS ay,
         (e.x2 - e.x1) * k AS dx, e.y2 - e.y1 AS dy
  FROM recent r, (VALUES (-360), (0), (360)) t(turn), edges e
  WHERE least(e.y1, e.y2) < r.lat + 1 AND greatest(e.y1, e.y2) > r.lat - 1),
along AS (SELECT *, CASE WHEN dx * dx + dy * dy > 0
                         THEN greatest(0, least(1, -(ax * dx + ay * dy) / (dx * dx + dy * dy))) ELSE 0 END AS s FROM beside),
near AS (
  SELECT quake_id, county_fips, min(km) AS km FROM (
    SELECT quake_id, county_fips, 111.195 * sqrt((ax + s * dx) ** 2 + (ay + s * dy) ** 2) AS km FROM along
    UNION ALL SELECT quake_id, county_fips, 0 FROM contained JOIN recent USING (quake_id))
  WHERE km <= 50 GROUP BY ALL)""")

# Every event against every stronger and earlier one.
AFTERSHOCKS_SQL = f"""
WITH ev AS (SELECT quake_id, time_utc, mag, lon, lat FROM ({KEYED_EVENTS_SQL}) WHERE mag IS NOT NULL AND NOT isnan(mag)),
mains AS (SELECT *, 10 ** (0.1238 * mag + 0.983) AS km,
                 10 ** (CASE WHEN mag >= 6.5 THEN 0.032 * mag + 2.7389 ELSE 0.5409 * mag - 0.547 END) * 86400e6 AS micros FROM ev),
pairs AS (
  SELECT a.quake_id, b.quake_id AS main_id, b.mag, b.time_utc, b.km,
         sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2 AS part
  FROM ev a JOIN mains b ON b.mag > a.mag AND a.time_utc > b.time_utc AND epoch_us(a.time_utc) - epoch_us(b.time_utc) <= b.micros),
best AS (SELECT quake_id, arg_min(main_id, (-mag, time_utc, main_id)) AS main_id FROM pairs
         WHERE 2 * 6371 * asin(sqrt(least(part, 1))) <= km GROUP BY quake_id)
SELECT quake_id, main_id, main_id IS NOT NULL AS is_aftershock FROM ev LEFT JOIN best USING (quake_id)"""

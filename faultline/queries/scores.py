"""Named queries that join events to counties: assignment, counts, scores, reports.

Each builds a fresh warehouse, loads the counties of the main boundary file,
replays the landed feed into the keyed event table and works from there.
The run clock (``as_of``) defaults to the time the last fetch landed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import keyed, scoring, spatial
from faultline.plans import boundaries as boundary_plan
from faultline.plans import ingest, refresh
from faultline.queries.common import county_shapes, feed_clock, fetch_span, landed_feed, run_warehouse
from faultline.queries.counties import MAIN_FILE
from faultline.sources.warehouse import Warehouse


@dataclass
class Loaded:
    wh: Warehouse
    counties: DataFrame
    events: DataFrame
    as_of: dt.datetime


def load_inputs(spark: SparkSession, data_dir: str, purpose: str,
                as_of: dt.datetime | None = None) -> Loaded:
    """Fresh warehouse with the main file's counties and the replayed feed."""
    wh = run_warehouse(spark, purpose)
    feed = landed_feed(spark, data_dir)
    counties = boundary_plan.load_county_boundaries(wh, county_shapes(spark, data_dir), MAIN_FILE)
    events = ingest.ingest_landed(wh, feed)
    return Loaded(wh, counties, events, as_of or feed_clock(feed))


def events_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (event, containing county) pair; writes the date-partitioned silver table."""
    li = load_inputs(spark, data_dir, "silver")
    silver = refresh.publish_silver(li.wh, refresh.assign_with_warehouse(li.wh, li.events))
    return silver.drop("event_date")


def _located(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    li = load_inputs(spark, data_dir, purpose)
    cells = boundary_plan.county_cells(li.wh)
    return spatial.locate(li.events.select("quake_id", "time_utc", "mag", "lon", "lat"), cells,
                          keep_unmatched=True,
                          broadcast_cells=boundary_plan.cells_broadcastable(li.wh))


def unassigned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events no county contains, flagged when they lie on a county border."""
    located = _located(spark, data_dir, "unassigned")
    return (located.filter(F.size("counties") == 0)
            .select("quake_id", "time_utc", "mag", "lon", "lat", "on_boundary"))


def multi_county_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events inside two or more county polygons, with the county keys."""
    located = _located(spark, data_dir, "multi")
    fips = F.array_sort(F.transform("counties", lambda c: c["county_fips"]))
    return (located.filter(F.size("counties") >= 2)
            .select("quake_id", F.size("counties").cast("int").alias("n_counties"),
                    F.array_join(fips, ",").alias("counties")))


def _risk(spark: SparkSession, data_dir: str, purpose: str,
          as_of: dt.datetime | None = None) -> DataFrame:
    li = load_inputs(spark, data_dir, purpose, as_of)
    return refresh.refresh_scores(li.wh, li.as_of)


def quakes_14d_by_county(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """Every county's number of significant events in the 14 days before ``as_of``."""
    li = load_inputs(spark, data_dir, "counts", as_of)
    refresh.refresh_scores(li.wh, li.as_of)
    return li.wh.read(*refresh.GOLD_COUNTS)


def risk_score_by_county(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime | None = None) -> DataFrame:
    """The gold risk table: counts, score and explanation for every county."""
    return _risk(spark, data_dir, "risk", as_of)


def refresh_county_scores(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild silver and both gold tables, run the data tests, return the risk table."""
    return _risk(spark, data_dir, "refresh", as_of)


def top_risk_counties(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """The 25 counties with the most significant recent events, ranked."""
    return scoring.top_counties(_risk(spark, data_dir, "top", as_of), 25)


def score_distribution(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """How many counties hold each risk score, and their events."""
    return scoring.score_distribution(_risk(spark, data_dir, "distribution", as_of))


def state_quake_summary(spark: SparkSession, data_dir: str,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """County counts rolled up to states, with each state's busiest county."""
    return scoring.state_summary(_risk(spark, data_dir, "states", as_of))


def _silver(spark: SparkSession, data_dir: str, purpose: str) -> tuple[Loaded, DataFrame]:
    li = load_inputs(spark, data_dir, purpose)
    silver = refresh.publish_silver(li.wh, refresh.assign_with_warehouse(li.wh, li.events))
    return li, silver


def county_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and UTC day: significant events, over the whole event table."""
    _, silver = _silver(spark, data_dir, "daily")
    return scoring.daily_counts(silver)


def risk_score_backfill_daily(spark: SparkSession, data_dir: str,
                              first_day: dt.date | None = None,
                              last_day: dt.date | None = None) -> DataFrame:
    """Every county's 14-day count and score as of each midnight of a date range.

    The default range covers the days on which fetches landed.
    """
    li, silver = _silver(spark, data_dir, "backfill")
    if first_day is None or last_day is None:
        first, last = fetch_span(landed_feed(spark, data_dir))
        first_day = first_day or first.date()
        last_day = last_day or last.date()
    return scoring.backfill_daily(li.counties, silver, first_day, last_day)


def risk_score_changes(spark: SparkSession, data_dir: str,
                       as_of_old: dt.datetime | None = None,
                       as_of_new: dt.datetime | None = None) -> DataFrame:
    """Counties whose score differs between two run times (default: a week apart)."""
    li, silver = _silver(spark, data_dir, "changes")
    as_of_new = as_of_new or li.as_of
    as_of_old = as_of_old or (as_of_new - dt.timedelta(days=7))
    return scoring.score_changes(li.counties, silver, as_of_old, as_of_new)


def magnitude_quantiles_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th magnitude percentiles of assigned events per state."""
    _, silver = _silver(spark, data_dir, "quantiles")
    return scoring.magnitude_quantiles(silver)


def quality_not_null(spark: SparkSession, data_dir: str,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """The not-null data tests over bronze and both gold tables."""
    li = load_inputs(spark, data_dir, "notnull", as_of)
    refresh.refresh_scores(li.wh, li.as_of, run_tests=False)
    return refresh.data_tests(li.wh)


def etl_full_run(spark: SparkSession, data_dir: str,
                 as_of: dt.datetime | None = None) -> DataFrame:
    """The whole flow from an empty warehouse.

    Creates the layers, loads counties, replays the feed, moves its checkpoint,
    rebuilds silver and gold and runs the data tests.
    """
    from faultline.plans.etl import run_etl
    wh = run_warehouse(spark, "etl")
    feed = landed_feed(spark, data_dir)
    shapes = county_shapes(spark, data_dir)
    as_of = as_of or feed_clock(feed)
    return run_etl(wh, shapes, feed, MAIN_FILE, as_of)


def replace_county_boundaries(spark: SparkSession, data_dir: str, source_file: str = "counties_east.shp",
                              as_of: dt.datetime | None = None) -> DataFrame:
    """Move a running warehouse to the counties of another file; return its risk table and each county's events.

    A file that can't be loaded fails the job and leaves every table as it was.
    """
    li = load_inputs(spark, data_dir, "replace", as_of)
    refresh.refresh_scores(li.wh, li.as_of)
    boundary_plan.load_county_boundaries(li.wh, county_shapes(spark, data_dir), source_file)
    risk = refresh.refresh_scores(li.wh, li.as_of)
    events = li.wh.read(*refresh.SILVER).groupBy("county_fips").agg(F.count("*").alias("n"))
    return risk.join(events, "county_fips", "left").select(*risk.columns, F.coalesce("n", F.lit(0)).alias("events"))


def retract_withdrawn_events(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Take events that the feed has withdrawn out of the event table and the scores; return them."""
    from faultline.plans.retract import retract_withdrawn
    li = load_inputs(spark, data_dir, "retract", as_of)
    return retract_withdrawn(li.wh, landed_feed(spark, data_dir), li.as_of)


def scheduled_etl_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores that a daily schedule published, as known on each day."""
    from faultline.plans.schedule import run_schedule
    return run_schedule(run_warehouse(spark, "schedule"), county_shapes(spark, data_dir), landed_feed(spark, data_dir), MAIN_FILE)


def incremental_silver_refresh(spark: SparkSession, data_dir: str,
                               cut: dt.datetime | None = None) -> DataFrame:
    """Silver built from fetches before ``cut``, then updated for the later fetches only."""
    wh = run_warehouse(spark, "incremental")
    feed = landed_feed(spark, data_dir)
    counties = boundary_plan.load_county_boundaries(wh, county_shapes(spark, data_dir), MAIN_FILE)
    first, last = fetch_span(feed)
    cut = cut or (first + (last - first) / 2)
    cut_col = F.lit(cut).cast("timestamp")
    before = ingest.ingest_landed(wh, feed.filter(F.col("fetched_at") < cut_col), batch="before")
    refresh.publish_silver(wh, refresh.assign_with_warehouse(wh, before))
    batch = feed.filter(F.col("fetched_at") >= cut_col)
    ingest.ingest_landed(wh, batch, batch="after")
    touched = batch.filter(F.col("id").isNotNull()).select(F.col("id").alias(keyed.KEY))
    return refresh.refresh_silver_incremental(wh, touched).drop("event_date")



# -- the same results in SQL ------------------------------------------------------
# Counties of the main file, their ring edges (wrapping from the last vertex to
# the first), planar centroids, and a brute-force strict point-in-polygon
# test of every event against every county whose bounding box holds it.
_COUNTY_CTES = """
cs AS (
  SELECT lpad(s, CAST(greatest(2, length(s)) AS INTEGER), '0') AS state_fips,
         lpad(s, CAST(greatest(2, length(s)) AS INTEGER), '0') || lpad(c, CAST(greatest(3, length(c)) AS INTEGER), '0') AS county_fips,
         name AS county_name, coordinates
  FROM (SELECT attributes['STATEFP'] AS s, attributes['COUNTYFP'] AS c, attributes['NAME'] AS name,
               coordinates FROM county_shapes WHERE source_file = 'counties_main.zip')),
parts AS (SELECT county_fips, unnest(range(1, len(coordinates) + 1)) AS p, coordinates FROM cs),
rings AS (SELECT county_fips, p, unnest(range(1, len(coordinates[p]) + 1)) AS r, coordinates[p] AS part
          FROM parts),
ring_pts AS (SELECT county_fips, p, r, part[r] AS ring FROM rings WHERE len(part[r]) > 0),
edges AS (
  SELECT county_fips, p, r, ring[1][1] AS x0, ring[1][2] AS y0,
         ring[i][1] AS x1, ring[i][2] AS y1,
         ring[(i % len(ring)) + 1][1] AS x2, ring[(i % len(ring)) + 1][2] AS y2
  FROM (SELECT county_fips, p, r, ring, unnest(range(1, len(ring) + 1)) AS i FROM ring_pts)),
ring_sums AS (
  SELECT county_fips, p, r, any_value(x0) AS x0, any_value(y0) AS y0,
         sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0)) / 2 AS area,
         sum(((x1 - x0) + (x2 - x0)) * ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) AS sx,
         sum(((y1 - y0) + (y2 - y0)) * ((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))) AS sy
  FROM edges GROUP BY ALL),
centroids AS (
  SELECT county_fips,
         sum(sign(area) * CASE WHEN r > 1 THEN -1 ELSE 1 END * (sy / 6 + area * y0))
           / nullif(sum(abs(area) * CASE WHEN r > 1 THEN -1 ELSE 1 END), 0) AS centroid_lat,
         sum(sign(area) * CASE WHEN r > 1 THEN -1 ELSE 1 END * (sx / 6 + area * x0))
           / nullif(sum(abs(area) * CASE WHEN r > 1 THEN -1 ELSE 1 END), 0) AS centroid_lon
  FROM ring_sums GROUP BY county_fips),
county_table AS (
  SELECT cs.county_fips, cs.county_name, cs.state_fips, c.centroid_lat, c.centroid_lon
  FROM cs LEFT JOIN centroids c USING (county_fips)),
bbox AS (SELECT county_fips, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
                min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy FROM edges GROUP BY ALL),
cand AS (SELECT e.quake_id, e.lon, e.lat, b.county_fips FROM ev e JOIN bbox b
         ON e.lon BETWEEN b.minx AND b.maxx AND e.lat BETWEEN b.miny AND b.maxy),
tests AS (
  SELECT c.quake_id, c.county_fips, g.p, g.r,
    bool_or((g.x2 - g.x1) * (c.lat - g.y1) - (g.y2 - g.y1) * (c.lon - g.x1) = 0
            AND c.lon BETWEEN least(g.x1, g.x2) AND greatest(g.x1, g.x2)
            AND c.lat BETWEEN least(g.y1, g.y2) AND greatest(g.y1, g.y2)) AS on_b,
    sum(CASE WHEN (g.y1 > c.lat) <> (g.y2 > c.lat)
              AND CASE WHEN g.y2 > g.y1
                       THEN (g.x1 - c.lon) * (g.y2 - g.y1) - (g.y1 - c.lat) * (g.x2 - g.x1) > 0
                       ELSE (g.x1 - c.lon) * (g.y2 - g.y1) - (g.y1 - c.lat) * (g.x2 - g.x1) < 0 END
             THEN 1 ELSE 0 END) % 2 = 1 AS odd
  FROM cand c JOIN edges g ON g.county_fips = c.county_fips GROUP BY ALL),
per_part AS (SELECT quake_id, county_fips, p, bool_or(on_b) AS on_b,
                    bool_or(r = 1 AND odd) AS shell_odd, bool_or(r > 1 AND odd) AS hole_odd
             FROM tests GROUP BY ALL),
per_county AS (SELECT quake_id, county_fips, bool_or(on_b) AS on_b,
                      bool_or(shell_odd AND NOT hole_odd) AS inside FROM per_part GROUP BY ALL),
contained AS (SELECT quake_id, county_fips FROM per_county WHERE inside AND NOT on_b)
"""


def _with_events(body: str, more_ctes: str = "") -> str:
    from faultline.queries.feed import KEYED_EVENTS_SQL
    return f"WITH ev AS ({KEYED_EVENTS_SQL}),\n{_COUNTY_CTES}{more_ctes}\n{body}"


EVENTS_BY_COUNTY_SQL = _with_events("""
SELECT e.quake_id, e.time_utc, e.mag, e.depth_km, e.place, e.lon, e.lat,
       cs.county_fips, cs.county_name, cs.state_fips
FROM contained k JOIN ev e USING (quake_id) JOIN cs USING (county_fips)
""")

UNASSIGNED_EVENTS_SQL = _with_events("""
SELECT e.quake_id, e.time_utc, e.mag, e.lon, e.lat,
       coalesce((SELECT bool_or(on_b) FROM per_county p WHERE p.quake_id = e.quake_id), false)
         AS on_boundary
FROM ev e WHERE e.quake_id NOT IN (SELECT quake_id FROM contained)
""")

MULTI_COUNTY_EVENTS_SQL = _with_events("""
SELECT quake_id, CAST(count(*) AS INTEGER) AS n_counties,
       string_agg(county_fips, ',' ORDER BY county_fips) AS counties
FROM contained GROUP BY quake_id HAVING count(*) >= 2
""")

COUNTY_CENTROIDS_SQL = _with_events("SELECT * FROM county_table")

# Counts, scores and reports at the run clock (the time the last fetch landed).
_GOLD_CTES = """,
clock AS (SELECT CAST(max(fetched_at) AS TIMESTAMP) - INTERVAL 14 DAY AS cutoff FROM quake_feed),
recent AS (SELECT k.county_fips, count(*) AS n FROM contained k JOIN ev e USING (quake_id), clock
           WHERE e.time_utc >= clock.cutoff AND e.mag >= 2.5 GROUP BY k.county_fips),
gold_counts AS (SELECT t.*, CAST(coalesce(r.n, 0) AS BIGINT) AS quakes_14d
                FROM county_table t LEFT JOIN recent r USING (county_fips)),
gold_risk AS (
  SELECT *, CAST(CASE WHEN quakes_14d = 0 THEN 0 WHEN quakes_14d <= 2 THEN 20
                      WHEN quakes_14d <= 5 THEN 40 WHEN quakes_14d <= 10 THEN 60 ELSE 80 END
                 AS INTEGER) AS risk_score,
         CASE WHEN quakes_14d = 0 THEN 'No earthquakes (M>=2.5) detected in last 14 days'
              WHEN quakes_14d = 1 THEN '1 earthquake (M>=2.5) detected in last 14 days'
              ELSE CAST(quakes_14d AS VARCHAR) || ' earthquakes (M>=2.5) detected in last 14 days'
         END AS drivers
  FROM gold_counts)"""

QUAKES_14D_SQL = _with_events("SELECT * FROM gold_counts", _GOLD_CTES)
RISK_SCORE_SQL = _with_events("SELECT * FROM gold_risk", _GOLD_CTES)
TOP_RISK_COUNTIES_SQL = _with_events("""
SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY quakes_14d DESC, county_fips) AS INTEGER)
               AS rank FROM gold_risk) WHERE rank <= 25""", _GOLD_CTES)
SCORE_DISTRIBUTION_SQL = _with_events("""
SELECT risk_score, count(*)::BIGINT AS counties, sum(quakes_14d)::BIGINT AS quakes
FROM gold_risk GROUP BY risk_score""", _GOLD_CTES)
STATE_SUMMARY_SQL = _with_events("""
SELECT state_fips, count(*)::BIGINT AS counties, sum(quakes_14d)::BIGINT AS quakes_14d,
       max(risk_score) AS max_score, arg_min(county_fips, (-quakes_14d, county_fips)) AS top_county
FROM gold_risk GROUP BY state_fips""", _GOLD_CTES)
COUNTY_DAILY_COUNTS_SQL = _with_events("""
SELECT k.county_fips, CAST(e.time_utc AS DATE) AS day, count(*)::BIGINT AS events
FROM contained k JOIN ev e USING (quake_id) WHERE e.mag >= 2.5 GROUP BY ALL""")

NOT_NULL_REPORT_SQL = _with_events("""
SELECT 'bronze.usgs_earthquakes' AS table_name, 'quake_id' AS column_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE quake_id IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE quake_id IS NULL) = 0 AS passed FROM ev
UNION ALL SELECT 'gold.quakes_14d_by_county', 'county_fips', count(*),
       count(*) FILTER (WHERE county_fips IS NULL), count(*) FILTER (WHERE county_fips IS NULL) = 0
       FROM gold_counts
UNION ALL SELECT 'gold.quakes_14d_by_county', 'quakes_14d', count(*),
       count(*) FILTER (WHERE quakes_14d IS NULL), count(*) FILTER (WHERE quakes_14d IS NULL) = 0
       FROM gold_counts
UNION ALL SELECT 'gold.risk_score_by_county', 'county_fips', count(*),
       count(*) FILTER (WHERE county_fips IS NULL), count(*) FILTER (WHERE county_fips IS NULL) = 0
       FROM gold_risk
UNION ALL SELECT 'gold.risk_score_by_county', 'risk_score', count(*),
       count(*) FILTER (WHERE risk_score IS NULL), count(*) FILTER (WHERE risk_score IS NULL) = 0
       FROM gold_risk""", _GOLD_CTES)

_SCORE_CASE = """CAST(CASE WHEN {n} = 0 THEN 0 WHEN {n} <= 2 THEN 20 WHEN {n} <= 5 THEN 40
                 WHEN {n} <= 10 THEN 60 ELSE 80 END AS INTEGER)"""

# Midnights (UTC) of every day on which a fetch landed.
BACKFILL_DAILY_SQL = _with_events(f"""
SELECT c.county_fips, d.day, count(s.quake_id)::BIGINT AS quakes_14d,
       {_SCORE_CASE.format(n="count(s.quake_id)")} AS risk_score
FROM cs c CROSS JOIN days d
LEFT JOIN sig s ON s.county_fips = c.county_fips
  AND s.time_utc >= CAST(d.day AS TIMESTAMP) - INTERVAL 14 DAY
GROUP BY c.county_fips, d.day""", """,
days AS (SELECT CAST(unnest(range(CAST(CAST(min(fetched_at) AS DATE) AS TIMESTAMP),
                                 CAST(CAST(max(fetched_at) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY,
                                 INTERVAL 1 DAY)) AS DATE) AS day FROM quake_feed),
sig AS (SELECT k.county_fips, e.quake_id, e.time_utc FROM contained k JOIN ev e USING (quake_id)
        WHERE e.mag >= 2.5)""")

# The run clock against a week earlier.
SCORE_CHANGES_SQL = _with_events(f"""
SELECT county_fips, {_SCORE_CASE.format(n="o")} AS old_score, {_SCORE_CASE.format(n="w")} AS new_score,
       o AS old_quakes, w AS new_quakes
FROM (SELECT c.county_fips,
        count(s.quake_id) FILTER (WHERE s.time_utc >= t.new_cut - INTERVAL 7 DAY)::BIGINT AS o,
        count(s.quake_id) FILTER (WHERE s.time_utc >= t.new_cut)::BIGINT AS w
      FROM cs c CROSS JOIN t LEFT JOIN sig s ON s.county_fips = c.county_fips GROUP BY c.county_fips)
WHERE {_SCORE_CASE.format(n="o")} <> {_SCORE_CASE.format(n="w")}""", """,
t AS (SELECT CAST(max(fetched_at) AS TIMESTAMP) - INTERVAL 14 DAY AS new_cut FROM quake_feed),
sig AS (SELECT k.county_fips, e.quake_id, e.time_utc FROM contained k JOIN ev e USING (quake_id)
        WHERE e.mag >= 2.5)""")

# Every event against every later fetch.
WITHDRAWN_EVENTS_SQL = _with_events("""
SELECT quake_id, time_utc, mag, last_seen, CAST(min(f.fetched_at) AS TIMESTAMP) AS missed_at
FROM (SELECT e.quake_id, e.time_utc, e.mag, CAST(max(s.fetched_at) AS TIMESTAMP) AS last_seen
      FROM ev e JOIN quake_feed s ON e.quake_id = coalesce(s.id, s.properties.net || s.properties.code) GROUP BY ALL) e
JOIN (SELECT DISTINCT CAST(fetched_at AS TIMESTAMP) AS fetched_at, CAST(window_start AS TIMESTAMP) AS s,
                      CAST(window_end AS TIMESTAMP) AS z FROM quake_feed) f
  ON f.fetched_at > last_seen AND time_utc >= f.s AND time_utc < f.z
GROUP BY ALL""")

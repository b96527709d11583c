"""Named queries over the landed feed: parsing, validation, ingest and monitoring.

Each ``*_SQL`` constant states the same result in plain SQL over the input
tables (registered as views under their file names); the tests compare the
Spark result with it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.time import instant_literal
from faultline.operators import feed_parse, feed_stats, keyed
from faultline.plans import fetch, ingest
from faultline.queries.common import (
    checkpoints, feed_clock, feed_exchanges, fetch_span, landed_feed, run_warehouse,
)

# Valid landed rows, in SQL: the required fields of a feature are present.
VALID_ROWS_SQL = """
  id IS NOT NULL AND properties IS NOT NULL AND properties.time IS NOT NULL
  AND geometry IS NOT NULL AND geometry.coordinates[1] IS NOT NULL
  AND geometry.coordinates[2] IS NOT NULL
"""


def parse_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed event rows for every valid landed row, with their fetch and line."""
    return feed_parse.parse_features(landed_feed(spark, data_dir))


PARSED_FEED_FEATURES_SQL = f"""
SELECT fetch_id, line_no, id AS quake_id, epoch_ms(properties.time) AS time_utc,
       properties.mag AS mag, properties.place AS place,
       geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat,
       geometry.coordinates[3] AS depth_km
FROM quake_feed WHERE {VALID_ROWS_SQL}
"""


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that fail validation, with the first failing check."""
    return feed_parse.feed_rejects(landed_feed(spark, data_dir))


FEED_REJECT_REASONS_SQL = """
SELECT fetch_id, line_no, id, reason FROM (
  SELECT fetch_id, line_no, id, CASE
    WHEN id IS NULL THEN 'missing_id'
    WHEN properties IS NULL THEN 'missing_properties'
    WHEN properties.time IS NULL THEN 'missing_time'
    WHEN geometry IS NULL THEN 'missing_geometry'
    WHEN geometry.coordinates[1] IS NULL OR geometry.coordinates[2] IS NULL
      THEN 'missing_coordinates'
  END AS reason
  FROM quake_feed) WHERE reason IS NOT NULL
"""


def ingest_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch and reason, how many of its landed rows were rejected."""
    return feed_parse.rejects_by_reason(landed_feed(spark, data_dir))


REJECTS_BY_REASON_SQL = f"""
WITH r AS ({FEED_REJECT_REASONS_SQL}),
f AS (SELECT fetch_id, CAST(min(fetched_at) AS TIMESTAMP) AS fetched_at, count(*)::BIGINT AS landed
      FROM quake_feed GROUP BY fetch_id)
SELECT fetch_id, any_value(fetched_at) AS fetched_at, reason, count(*)::BIGINT AS rejected, any_value(landed) AS landed
FROM r JOIN f USING (fetch_id) GROUP BY fetch_id, reason
"""


def feed_fetch_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events of every fetch run whose requests all succeeded; failed requests are logged."""
    return fetch.fetch_runs(run_warehouse(spark, "fetch"), feed_exchanges(spark, data_dir))


def feed_window_filter(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                       end: dt.datetime | None = None, min_magnitude: float = 0.0) -> DataFrame:
    """Parsed rows inside a request window and at or above a magnitude floor.

    By default the window is the 30 days ending at the run clock (the time
    the last fetch landed), with a floor of 0.0.
    """
    feed = landed_feed(spark, data_dir)
    if end is None:
        end = feed_clock(feed)
    if start is None:
        start = end - dt.timedelta(days=30)
    return feed_parse.window_filter(feed_parse.parse_features(feed), instant_literal(start),
                                    instant_literal(end), min_magnitude)


FEED_WINDOW_DEFAULT_SQL = f"""
WITH clock AS (SELECT max(fetched_at) AS t FROM quake_feed),
parsed AS ({PARSED_FEED_FEATURES_SQL})
SELECT parsed.* FROM parsed, clock
WHERE time_utc BETWEEN CAST(clock.t - INTERVAL 30 DAY AS TIMESTAMP) AND CAST(clock.t AS TIMESTAMP)
  AND mag >= 0.0
"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: features fetched, parsed, skipped and upserted."""
    return feed_parse.ingest_counts(landed_feed(spark, data_dir))


INGEST_COUNTS_PER_FETCH_SQL = f"""
SELECT fetch_id, count(*)::BIGINT AS fetched,
       count_if({VALID_ROWS_SQL})::BIGINT AS parsed,
       (count(*) - count_if({VALID_ROWS_SQL}))::BIGINT AS skipped,
       count_if({VALID_ROWS_SQL})::BIGINT AS upserted
FROM quake_feed GROUP BY fetch_id
"""


def batch_last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each fetch, the last-arriving row of every event id."""
    parsed = feed_parse.parse_features(landed_feed(spark, data_dir))
    return keyed.last_per_fetch(parsed.select("fetch_id", "quake_id", "line_no", "time_utc",
                                              "mag", "lon", "lat"))


LAST_ROW_PER_FETCH_SQL = f"""
SELECT fetch_id, quake_id, line_no, time_utc, mag, lon, lat FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id, quake_id ORDER BY line_no DESC) AS rn
  FROM ({PARSED_FEED_FEATURES_SQL})) WHERE rn = 1
"""


def quality_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids that occur more than once within a single fetch."""
    return feed_parse.repeated_ids_per_fetch(landed_feed(spark, data_dir))


REPEATED_IDS_PER_FETCH_SQL = f"""
SELECT fetch_id, id AS quake_id, count(*)::BIGINT AS n FROM quake_feed
WHERE {VALID_ROWS_SQL} GROUP BY fetch_id, id HAVING count(*) > 1
"""


def feed_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows whose event time is outside the window their fetch asked for."""
    return feed_parse.window_violations(landed_feed(spark, data_dir))


WINDOW_VIOLATIONS_SQL = f"""
SELECT fetch_id, line_no, id AS quake_id, epoch_ms(properties.time) AS time_utc,
  CASE WHEN epoch_ms(properties.time) < CAST(window_start AS TIMESTAMP) THEN 'before'
       ELSE 'after' END AS side
FROM quake_feed WHERE {VALID_ROWS_SQL}
  AND (epoch_ms(properties.time) < CAST(window_start AS TIMESTAMP)
       OR epoch_ms(properties.time) >= CAST(window_end AS TIMESTAMP))
"""


def late_arrivals(spark: SparkSession, data_dir: str, lag_hours: float = 24.0) -> DataFrame:
    """Events first delivered more than ``lag_hours`` after they happened."""
    return feed_stats.late_arrivals(landed_feed(spark, data_dir), lag_hours)


LATE_ARRIVALS_SQL = f"""
SELECT quake_id, time_utc, first_fetched_at, lag_hours FROM (
  SELECT id AS quake_id,
    epoch_ms(arg_max_null(properties.time, (fetched_at, fetch_id, line_no))) AS time_utc,
    CAST(min(fetched_at) AS TIMESTAMP) AS first_fetched_at,
    (epoch_us(CAST(min(fetched_at) AS TIMESTAMP))
     - epoch_us(epoch_ms(arg_max_null(properties.time, (fetched_at, fetch_id, line_no))))) / 3600000000.0
      AS lag_hours
  FROM quake_feed WHERE {VALID_ROWS_SQL} GROUP BY id) WHERE lag_hours > 24
"""


def quake_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: versions seen, first/last sighting and magnitude, fetches."""
    return feed_stats.revision_history(landed_feed(spark, data_dir))


REVISION_HISTORY_SQL = f"""
SELECT id AS quake_id, count(DISTINCT properties.updated)::BIGINT AS versions,
  CAST(min(fetched_at) AS TIMESTAMP) AS first_seen, CAST(max(fetched_at) AS TIMESTAMP) AS last_seen,
  arg_min_null(properties.mag, (fetched_at, fetch_id, line_no)) AS first_mag,
  arg_max_null(properties.mag, (fetched_at, fetch_id, line_no)) AS last_mag,
  count(DISTINCT fetch_id)::BIGINT AS fetches
FROM quake_feed WHERE {VALID_ROWS_SQL} GROUP BY id
"""


def approx_distinct_events_by_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimated distinct event count per seismic network."""
    return feed_stats.distinct_events_by_net(landed_feed(spark, data_dir))


def _replayed(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    wh = run_warehouse(spark, purpose)
    return ingest.ingest_landed(wh, landed_feed(spark, data_dir))


def ingest_quake_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every landed fetch into a fresh keyed event table and return it.

    Publishes ``bronze.usgs_earthquakes`` (gated), the reject log with
    reasons and the per-fetch ingest counts.
    """
    return keyed.event_view(_replayed(spark, data_dir, "ingest"))


def keyed_events_sql(where: str = "TRUE", clock: str | None = None) -> str:
    """The keyed event table replayed from the landed rows matching ``where``.

    With ``clock`` every row is applied at that clock instead of its fetch's.
    """
    first = f"CAST(min(fetched_at) AS TIMESTAMP)" if clock is None else clock
    last = f"CAST(max(fetched_at) AS TIMESTAMP)" if clock is None else clock
    return f"""
SELECT quake_id, time_utc, mag, place, lon, lat, depth_km, raw, ingested_at, updated_at FROM (
WITH v AS (SELECT *, (fetched_at, fetch_id, line_no) AS arrival FROM quake_feed
           WHERE {VALID_ROWS_SQL} AND ({where}))
SELECT id AS quake_id, epoch_ms(arg_max_null(properties.time, arrival)) AS time_utc,
  arg_max_null(properties.mag, arrival) AS mag, arg_max_null(properties.place, arrival) AS place,
  arg_max_null(geometry.coordinates[1], arrival) AS lon,
  arg_max_null(geometry.coordinates[2], arrival) AS lat,
  arg_max_null(geometry.coordinates[3], arrival) AS depth_km,
  arg_max_null(to_json({{'type': type, 'id': id, 'properties': properties, 'geometry': geometry}}),
          arrival) AS raw,
  {first} AS ingested_at, {last} AS updated_at
FROM v GROUP BY id)
"""


KEYED_EVENTS_SQL = keyed_events_sql()


def events_in_time_range(spark: SparkSession, data_dir: str, t1: dt.datetime | None = None,
                         t2: dt.datetime | None = None) -> DataFrame:
    """Keyed events with t1 <= time_utc < t2 (default: the 14 days before the run clock)."""
    feed = landed_feed(spark, data_dir)
    if t2 is None:
        t2 = feed_clock(feed)
    if t1 is None:
        t1 = t2 - dt.timedelta(days=14)
    events = _replayed(spark, data_dir, "range")
    return (events.filter((F.col("time_utc") >= instant_literal(t1))
                          & (F.col("time_utc") < instant_literal(t2)))
            .select("quake_id", "time_utc", "mag", "place", "lon", "lat", "depth_km"))


EVENTS_LAST_14_DAYS_SQL = f"""
WITH k AS ({KEYED_EVENTS_SQL}), clock AS (SELECT CAST(max(fetched_at) AS TIMESTAMP) AS t FROM quake_feed)
SELECT quake_id, time_utc, mag, place, lon, lat, depth_km FROM k, clock
WHERE time_utc >= clock.t - INTERVAL 14 DAY AND time_utc < clock.t
"""


def feed_newest_cap(spark: SparkSession, data_dir: str, n: int = 20000) -> DataFrame:
    """The newest ``n`` keyed events, newest first, with their rank."""
    return feed_stats.newest_events(_replayed(spark, data_dir, "newest"), n)


NEWEST_EVENTS_SQL = f"""
SELECT quake_id, time_utc, rank FROM (
  SELECT quake_id, time_utc,
    CAST(row_number() OVER (ORDER BY time_utc DESC, quake_id ASC) AS INTEGER) AS rank
  FROM ({KEYED_EVENTS_SQL})) WHERE rank <= 20000
"""


def quake_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime | None = None,
                 clock: dt.datetime | None = None) -> DataFrame:
    """Merge the fetches landed at or after ``cut`` into the table replayed before it.

    The batch is applied at ``clock`` (default: the run clock). By default the
    cut lies halfway between the first and the last fetch.
    """
    feed = landed_feed(spark, data_dir)
    first, last = fetch_span(feed)
    if cut is None:
        cut = first + (last - first) / 2
    if clock is None:
        clock = last
    cut_col = instant_literal(cut)
    wh = run_warehouse(spark, "upsert")
    ingest.ingest_landed(wh, feed.filter(F.col("fetched_at") < cut_col), batch="stored")
    merged = ingest.ingest_landed(wh, feed.filter(F.col("fetched_at") >= cut_col), batch="batch",
                                  clock=instant_literal(clock))
    return keyed.event_view(merged)


def bronze_write_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the replayed keyed event table through its write gate; return the gate's summary.

    A table that fails isn't published, and the job fails with the summary.
    """
    return ingest.bronze_gate(_replayed(spark, data_dir, "gate"))


def advance_checkpoint(spark: SparkSession, data_dir: str,
                       clock: dt.datetime | None = None) -> DataFrame:
    """Checkpoint table after ingesting every fetch: the feed's watermark moves."""
    feed = landed_feed(spark, data_dir)
    if clock is None:
        clock = feed_clock(feed)
    wh = run_warehouse(spark, "checkpoint")
    ingest.ingest_landed(wh, feed)
    return ingest.checkpoint_after_ingest(wh, checkpoints(spark, data_dir), feed,
                                          instant_literal(clock))


def resume_ingest_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume ingestion after a stop and return the keyed table.

    The stored table is the replay of the fetches up to the source's
    watermark; the resumed run applies the rest and moves the watermark.
    """
    feed = landed_feed(spark, data_dir)
    state = checkpoints(spark, data_dir)
    row = state.filter(F.col("source_name") == "quake_feed").select(F.unix_micros("last_success_ts")).first()
    wh = run_warehouse(spark, "resume")
    if row is not None and row[0] is not None:
        ingest.ingest_landed(wh, feed.filter(F.unix_micros("fetched_at") <= row[0]), batch="before-stop")
    clock = feed_clock(feed)
    return keyed.event_view(ingest.resume_from_checkpoint(wh, feed, state, clock=clock))


# Cut halfway between the first and the last fetch; the batch is applied at the last fetch's time.
QUAKE_UPSERT_SQL = f"""
WITH b AS (SELECT epoch_us(min(fetched_at)) AS a, epoch_us(max(fetched_at)) AS z FROM quake_feed),
cut AS (SELECT make_timestamp(a + (z - a) // 2) AS cut, make_timestamp(z) AS clock FROM b),
stored AS ({keyed_events_sql("CAST(fetched_at AS TIMESTAMP) < (SELECT cut FROM cut)")}),
batch AS ({keyed_events_sql("CAST(fetched_at AS TIMESTAMP) >= (SELECT cut FROM cut)",
                            "(SELECT any_value(clock) FROM cut)")})
SELECT coalesce(n.quake_id, s.quake_id) AS quake_id,
  CASE WHEN n.quake_id IS NULL THEN s.time_utc ELSE n.time_utc END AS time_utc,
  CASE WHEN n.quake_id IS NULL THEN s.mag ELSE n.mag END AS mag,
  CASE WHEN n.quake_id IS NULL THEN s.place ELSE n.place END AS place,
  CASE WHEN n.quake_id IS NULL THEN s.lon ELSE n.lon END AS lon,
  CASE WHEN n.quake_id IS NULL THEN s.lat ELSE n.lat END AS lat,
  CASE WHEN n.quake_id IS NULL THEN s.depth_km ELSE n.depth_km END AS depth_km,
  CASE WHEN n.quake_id IS NULL THEN s.raw ELSE n.raw END AS raw,
  coalesce(s.ingested_at, n.ingested_at) AS ingested_at,
  coalesce(n.updated_at, s.updated_at) AS updated_at
FROM stored s FULL OUTER JOIN batch n ON s.quake_id = n.quake_id
"""

BRONZE_GATE_SQL = f"""
WITH k AS ({KEYED_EVENTS_SQL}), per AS (SELECT quake_id, count(*) AS n,
  count(*) FILTER (WHERE time_utc IS NULL OR lon IS NULL OR lat IS NULL OR ingested_at IS NULL
                   OR updated_at IS NULL) AS nr FROM k GROUP BY quake_id)
SELECT sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE quake_id IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE quake_id IS NOT NULL AND n > 1)::BIGINT AS repeated_keys,
       sum(nr)::BIGINT AS null_required,
       coalesce(sum(n) FILTER (WHERE quake_id IS NULL), 0) = 0
         AND count(*) FILTER (WHERE quake_id IS NOT NULL AND n > 1) = 0 AND sum(nr) = 0 AS passes
FROM per
"""

ADVANCED_CHECKPOINT_SQL = """
WITH c AS (SELECT CAST(max(fetched_at) AS TIMESTAMP) AS t FROM quake_feed)
SELECT source_name,
       CASE WHEN source_name = 'quake_feed' THEN c.t ELSE CAST(last_success_ts AS TIMESTAMP) END
         AS last_success_ts,
       CASE WHEN source_name = 'quake_feed' THEN c.t ELSE CAST(updated_at AS TIMESTAMP) END
         AS updated_at,
       notes
FROM feed_checkpoints, c
UNION ALL
SELECT 'quake_feed', t, t, NULL FROM c
WHERE NOT EXISTS (SELECT 1 FROM feed_checkpoints WHERE source_name = 'quake_feed')
"""

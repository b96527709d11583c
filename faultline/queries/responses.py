"""Named queries over saved feed responses: expansion, audit, request slices, ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import keyed, responses, time_slots
from faultline.plans import ingest
from faultline.queries.common import feed_responses, run_warehouse


def explode_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of every usable response body's features array."""
    return responses.explode_documents(feed_responses(spark, data_dir))


def feed_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved response: status, usable or not, features delivered, valid, skipped."""
    return responses.audit(feed_responses(spark, data_dir))


def feed_request_slices(spark: SparkSession, data_dir: str, slice_hours: float = 24) -> DataFrame:
    """Request plan: each response window cut into slices with feed-formatted bounds."""
    return responses.request_slices(feed_responses(spark, data_dir), slice_hours)


def feed_coverage(spark: SparkSession, data_dir: str, floor: float = 2.5) -> DataFrame:
    """For each stretch of event time, the last usable response that covers it down to magnitude ``floor``.

    Stretches that nothing covers, or only an old response, are those to fetch again.
    """
    saved = feed_responses(spark, data_dir)
    usable = responses.with_features(saved).filter(F.col("features").isNotNull() & (F.col("min_magnitude") <= floor))
    return time_slots.latest_cover(usable, saved)


def ingest_saved_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay saved responses, in request order, into a fresh keyed event table."""
    wh = run_warehouse(spark, "responses")
    saved = feed_responses(spark, data_dir)
    return keyed.event_view(ingest.ingest_responses(wh, saved))


# -- the same results in SQL ------------------------------------------------------
_USABLE = """CASE WHEN status_code = 200 AND json_valid(body)
             THEN json_type(body) = 'OBJECT' AND json_type(body, '$.features') = 'ARRAY'
             ELSE false END"""

_ELEMENTS_CTE = f"""
elements AS (
  SELECT response_id, pos, json_extract(body, '$.features[' || pos || ']') AS e
  FROM (SELECT response_id, body,
               unnest(range(CAST(json_array_length(body, '$.features') AS BIGINT))) AS pos
        FROM feed_responses WHERE {_USABLE}))
"""

FEED_DOCUMENTS_SQL = f"""
WITH {_ELEMENTS_CTE}
SELECT response_id, CAST(pos AS INTEGER) AS position,
       CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE CAST(e AS VARCHAR) END AS feature
FROM elements
"""

# A feature is valid when it is an object with id, properties, properties.time
# and geometry present and not null, and coordinates 0 and 1 read as numbers.
_VALID_FEATURE = """json_type(e) = 'OBJECT'
  AND coalesce(json_type(e, '$.id'), 'NULL') <> 'NULL'
  AND coalesce(json_type(e, '$.properties'), 'NULL') <> 'NULL'
  AND coalesce(json_type(e, '$.properties.time'), 'NULL') <> 'NULL'
  AND coalesce(json_type(e, '$.geometry'), 'NULL') <> 'NULL'
  AND TRY_CAST(json_extract_string(e, '$.geometry.coordinates[0]') AS DOUBLE) IS NOT NULL
  AND TRY_CAST(json_extract_string(e, '$.geometry.coordinates[1]') AS DOUBLE) IS NOT NULL"""

RESPONSE_AUDIT_SQL = f"""
WITH {_ELEMENTS_CTE},
counts AS (SELECT response_id, count(*) AS features, count(*) FILTER (WHERE {_VALID_FEATURE}) AS valid
           FROM elements GROUP BY response_id)
SELECT r.response_id, r.status_code, coalesce({_USABLE}, false) AS ok,
       coalesce(c.features, 0)::BIGINT AS features, coalesce(c.valid, 0)::BIGINT AS valid,
       (coalesce(c.features, 0) - coalesce(c.valid, 0))::BIGINT AS skipped
FROM feed_responses r LEFT JOIN counts c USING (response_id)
"""


def _feed_text(expr: str) -> str:
    return (f"strftime({expr}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN strftime({expr}, '%f') = '000000' "
            f"THEN '' ELSE '.' || strftime({expr}, '%f') END || 'Z'")


REQUEST_SLICES_SQL = f"""
WITH w AS (SELECT response_id, min_magnitude, CAST(window_start AS TIMESTAMP) AS s,
                  CAST(window_end AS TIMESTAMP) AS e FROM feed_responses WHERE window_end > window_start),
k AS (SELECT *, unnest(range(CAST(ceil((epoch_us(e) - epoch_us(s)) / 86400000000.0) AS BIGINT))) AS k
      FROM w),
b AS (SELECT response_id, min_magnitude, k, s + to_microseconds(k * 86400000000) AS a,
             least(s + to_microseconds((k + 1) * 86400000000), e) AS z FROM k)
SELECT response_id, CAST(k AS INTEGER) AS slice_no, {_feed_text('a')} AS starttime,
       {_feed_text('z')} AS endtime, min_magnitude FROM b
"""

# Every moment at which a window starts or ends against every response; then neighbours with one response are joined.
FEED_COVERAGE_SQL = f"""
WITH w AS (SELECT response_id, CAST(requested_at AS TIMESTAMP) AS asked, CAST(window_start AS TIMESTAMP) AS s,
                  CAST(window_end AS TIMESTAMP) AS e, min_magnitude <= 2.5 AND coalesce({_USABLE}, false) AS ok
           FROM feed_responses WHERE window_start < window_end),
t AS (SELECT s AS t FROM w UNION SELECT e FROM w),
best AS (SELECT t, arg_max(response_id, (asked, response_id)) AS id, max(asked) AS asked
         FROM t LEFT JOIN w ON ok AND s <= t AND t < e GROUP BY t),
steps AS (SELECT *, lag(id) OVER o AS old, row_number() OVER o AS n, max(t) OVER () AS final FROM best WINDOW o AS (ORDER BY t)),
kept AS (SELECT * FROM steps WHERE (n = 1 OR id IS DISTINCT FROM old) AND t < final)
SELECT t AS start_time, coalesce(lead(t) OVER (ORDER BY t), final) AS end_time, id AS response_id, asked AS requested_at FROM kept
"""

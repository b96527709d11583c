"""Named queries over county boundary records: resolution, keys, reprojection,
repair, key gates, loading and centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.geometry import centroid
from faultline.operators import boundaries as ops
from faultline.plans import boundaries as plan
from faultline.queries.common import boundary_files, county_shapes, run_warehouse

MAIN_FILE = "counties_main.zip"


def resolve_county_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boundary file: the attributes holding state, county and name."""
    return ops.resolve_columns(county_shapes(spark, data_dir))


def build_county_keys(spark: SparkSession, data_dir: str,
                      source_file: str = MAIN_FILE) -> DataFrame:
    """Zero-padded (never truncated) county keys for every shape of one file."""
    shapes = county_shapes(spark, data_dir).filter(F.col("source_file") == F.lit(source_file))
    resolved = ops.resolve_columns(shapes)
    ops.require_resolved(resolved)
    return ops.build_keys(shapes, resolved).select("shape_id", "state_fips", "county_fips",
                                                   "county_name")


def reproject_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shape's coordinates in longitude/latitude degrees."""
    return ops.reproject(county_shapes(spark, data_dir)).select("shape_id", "coordinates")


def repair_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shape (in degrees) after repair, with a flag on the rows that changed."""
    fixed = ops.repair(ops.reproject(county_shapes(spark, data_dir)))
    return fixed.select("shape_id", "source_file", "repaired",
                        F.size("coordinates").alias("parts"), "coordinates")


def boundary_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per boundary file: whether its county keys may replace the county table."""
    shapes = county_shapes(spark, data_dir)
    resolved = ops.resolve_columns(shapes)
    return ops.key_gate(ops.build_keys(shapes, resolved), resolved)


def load_county_boundaries(spark: SparkSession, data_dir: str,
                           source_file: str = MAIN_FILE) -> DataFrame:
    """Load one file into a fresh county reference table and return it."""
    wh = run_warehouse(spark, "counties")
    loaded = plan.load_county_boundaries(wh, county_shapes(spark, data_dir), source_file)
    return loaded.select("county_fips", "state_fips", "county_name", "geom")


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centroid view over the county table loaded from the main file."""
    wh = run_warehouse(spark, "centroids")
    plan.load_county_boundaries(wh, county_shapes(spark, data_dir), MAIN_FILE)
    return plan.county_centroids(wh)


def boundary_shapefile_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every landed shapefile, zipped or loose; unreadable files are logged."""
    files = boundary_files(spark, data_dir).filter(~F.lower("path").endswith(".geojson"))
    records = plan.decode_files(run_warehouse(spark, "shapefiles"), files)
    return records.select("path", "record_no", "attributes", "crs", "coordinates")


def load_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counties of every landed boundary file that passes its checks, with their centroids."""
    loaded = plan.load_boundary_files(run_warehouse(spark, "deliveries"), boundary_files(spark, data_dir))
    center = centroid(F.col("geom"))
    return loaded.withColumn("c", center).select(
        "path", "county_fips", "state_fips", "county_name", F.col("c.y").alias("centroid_lat"),
        F.col("c.x").alias("centroid_lon"))


# -- the same results in SQL ------------------------------------------------------
# Attribute names per file, and the first alias present (spellings of one
# alias: the first in byte order).
_RESOLVED_CTE = """
names AS (SELECT source_file, list_sort(list_distinct(flatten(list(map_keys(attributes)))))
                 AS keys FROM county_shapes GROUP BY source_file),
resolved AS (
  SELECT source_file, keys,
    coalesce(list_min(list_filter(keys, lambda k: upper(k) = 'STATEFP')),
             list_min(list_filter(keys, lambda k: upper(k) = 'STATEFP20')),
             list_min(list_filter(keys, lambda k: upper(k) = 'STATEFP10'))) AS state_col,
    coalesce(list_min(list_filter(keys, lambda k: upper(k) = 'COUNTYFP')),
             list_min(list_filter(keys, lambda k: upper(k) = 'COUNTYFP20')),
             list_min(list_filter(keys, lambda k: upper(k) = 'COUNTYFP10'))) AS county_col,
    coalesce(list_min(list_filter(keys, lambda k: upper(k) = 'NAME')),
             list_min(list_filter(keys, lambda k: upper(k) = 'NAMELSAD'))) AS name_col
  FROM names)
"""

RESOLVED_COLUMNS_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT source_file, state_col, county_col, name_col,
       state_col IS NOT NULL AND county_col IS NOT NULL AND name_col IS NOT NULL AS ok,
       CASE WHEN state_col IS NULL OR county_col IS NULL OR name_col IS NULL
            THEN array_to_string(keys, ',') END AS found
FROM resolved
"""

_KEYED_CTE = _RESOLVED_CTE + """,
keyed AS (
  SELECT s.shape_id, s.source_file, r.state_col IS NOT NULL AND r.county_col IS NOT NULL
           AND r.name_col IS NOT NULL AS ok,
         lpad(s.attributes[r.state_col], CAST(greatest(2, length(s.attributes[r.state_col])) AS INTEGER), '0')
           AS state_fips,
         lpad(s.attributes[r.state_col], CAST(greatest(2, length(s.attributes[r.state_col])) AS INTEGER), '0')
           || lpad(s.attributes[r.county_col], CAST(greatest(3, length(s.attributes[r.county_col])) AS INTEGER), '0')
           AS county_fips,
         s.attributes[r.name_col] AS county_name
  FROM county_shapes s JOIN resolved r USING (source_file))
"""

MAIN_FILE_KEYS_SQL = f"""
WITH {_KEYED_CTE}
SELECT shape_id, state_fips, county_fips, county_name FROM keyed
WHERE source_file = 'counties_main.zip'
"""

KEY_GATE_SQL = f"""
WITH {_KEYED_CTE},
per_key AS (SELECT source_file, any_value(ok) AS ok, county_fips, count(*) AS n FROM keyed GROUP BY ALL),
per_file AS (SELECT source_file, bool_and(ok) AS ok, sum(n)::BIGINT AS rows,
                    coalesce(sum(n) FILTER (WHERE county_fips IS NULL), 0)::BIGINT AS null_keys,
                    count(*) FILTER (WHERE county_fips IS NOT NULL AND n > 1)::BIGINT AS repeated_keys
             FROM per_key GROUP BY source_file)
SELECT source_file, ok AS columns_ok,
       CASE WHEN ok THEN rows END AS rows, CASE WHEN ok THEN null_keys END AS null_keys,
       CASE WHEN ok THEN repeated_keys END AS repeated_keys,
       ok AND null_keys = 0 AND repeated_keys = 0 AS passes
FROM per_file
"""

# Inverse spherical mercator for EPSG:3857; degrees are kept as they are.
REPROJECTED_SQL = """
SELECT shape_id, CASE WHEN crs = 'EPSG:3857' THEN
         list_transform(coordinates, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: [
           degrees(v[1] / 6378137.0), degrees(2 * atan(exp(v[2] / 6378137.0)) - pi() / 2)])))
       ELSE coordinates END AS coordinates
FROM county_shapes
"""

LOADED_MAIN_FILE_SQL = f"""
WITH {_KEYED_CTE}
SELECT k.county_fips, k.state_fips, k.county_name, s.coordinates AS geom
FROM keyed k JOIN county_shapes s USING (shape_id) WHERE k.source_file = 'counties_main.zip'
"""


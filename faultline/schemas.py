"""Explicit schemas of the inputs the jobs read and the tables they publish.

Geometry is kept as plain nested arrays so it survives Parquet and needs no
spatial extension: a point is ``struct<x, y>`` (x is longitude) and a polygon
set is ``array<array<array<array<double>>>>`` indexed as
[part][ring][vertex][x, y], ring 0 of a part being its shell. All stored
geometry is longitude/latitude in degrees (EPSG:4326).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

POLYGONS = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))

FEED_PROPERTIES = StructType([
    StructField("mag", DoubleType()),
    StructField("place", StringType()),
    StructField("time", LongType()),
    StructField("updated", LongType()),
    StructField("tz", IntegerType()),
    StructField("felt", IntegerType()),
    StructField("alert", StringType()),
    StructField("status", StringType()),
    StructField("tsunami", IntegerType()),
    StructField("sig", IntegerType()),
    StructField("net", StringType()),
    StructField("code", StringType()),
    StructField("ids", StringType()),
    StructField("sources", StringType()),
    StructField("types", StringType()),
    StructField("nst", IntegerType()),
    StructField("dmin", DoubleType()),
    StructField("rms", DoubleType()),
    StructField("gap", DoubleType()),
    StructField("magType", StringType()),
    StructField("type", StringType()),
    StructField("title", StringType()),
])

FEED_GEOMETRY = StructType([
    StructField("type", StringType()),
    StructField("coordinates", ArrayType(DoubleType())),
])

# One landed feature line of a feed fetch.
LANDED_FEED = StructType([
    StructField("fetch_id", LongType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("window_start", TimestampType(), False),
    StructField("window_end", TimestampType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("type", StringType(), False),
    StructField("id", StringType()),
    StructField("properties", FEED_PROPERTIES),
    StructField("geometry", FEED_GEOMETRY),
])

# One saved HTTP response of the feed.
FEED_RESPONSES = StructType([
    StructField("response_id", LongType(), False),
    StructField("source_name", StringType(), False),
    StructField("requested_at", TimestampType(), False),
    StructField("window_start", TimestampType(), False),
    StructField("window_end", TimestampType(), False),
    StructField("min_magnitude", DoubleType(), False),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
])

# One boundary record of a county file, geometry in the file's CRS.
SHAPE_RECORDS = StructType([
    StructField("shape_id", LongType(), False),
    StructField("source_file", StringType(), False),
    StructField("crs", StringType()),
    StructField("attributes", MapType(StringType(), StringType()), False),
    StructField("geom_type", StringType()),
    StructField("coordinates", POLYGONS),
])

# Ingest watermark per feed source.
PIPELINE_STATE = StructType([
    StructField("source_name", StringType(), False),
    StructField("last_success_ts", TimestampType()),
    StructField("updated_at", TimestampType(), False),
    StructField("notes", StringType()),
])

# Typed event row parsed from one valid feature.
PARSED_EVENT_COLUMNS = ["fetch_id", "line_no", "quake_id", "time_utc", "mag", "place",
                        "lon", "lat", "depth_km"]

# The keyed event table (bronze): one row per quake_id.
EVENT_COLUMNS = ["quake_id", "time_utc", "mag", "place", "lon", "lat", "depth_km", "raw",
                 "ingested_at", "updated_at"]

# Arrival position of the payload kept for each event. Stored beside the
# payload so merges are order-aware and replaying a batch changes nothing.
ARRIVAL_COLUMNS = ["src_fetched_at", "src_fetch_id", "src_line_no"]

KEYED_EVENTS = StructType([
    StructField("quake_id", StringType()),
    StructField("time_utc", TimestampType()),
    StructField("mag", DoubleType()),
    StructField("place", StringType()),
    StructField("lon", DoubleType()),
    StructField("lat", DoubleType()),
    StructField("depth_km", DoubleType()),
    StructField("raw", StringType()),
    StructField("ingested_at", TimestampType()),
    StructField("updated_at", TimestampType()),
    StructField("src_fetched_at", TimestampType()),
    StructField("src_fetch_id", LongType()),
    StructField("src_line_no", IntegerType()),
])

FEED_REJECTS = StructType([
    StructField("fetch_id", LongType()),
    StructField("line_no", IntegerType()),
    StructField("id", StringType()),
    StructField("reason", StringType()),
])

INGEST_COUNTS = StructType([
    StructField("fetch_id", LongType()),
    StructField("fetched", LongType()),
    StructField("parsed", LongType()),
    StructField("skipped", LongType()),
    StructField("upserted", LongType()),
])

# The county reference table.
COUNTIES = StructType([
    StructField("county_fips", StringType()),
    StructField("state_fips", StringType()),
    StructField("county_name", StringType()),
    StructField("geom", POLYGONS),
    StructField("repaired", BooleanType()),
])

EVENTS_BY_COUNTY_COLUMNS = ["quake_id", "time_utc", "mag", "depth_km", "place", "lon", "lat",
                            "county_fips", "county_name", "state_fips"]

CENTROID_COLUMNS = ["county_fips", "county_name", "state_fips", "centroid_lat", "centroid_lon"]

COUNTS_COLUMNS = CENTROID_COLUMNS + ["quakes_14d"]

RISK_COLUMNS = COUNTS_COLUMNS + ["risk_score", "drivers"]

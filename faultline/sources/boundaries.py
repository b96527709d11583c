"""Readers for county boundary records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.schemas import SHAPE_RECORDS


def read_shape_records(spark: SparkSession, path: str) -> DataFrame:
    """Boundary records already decoded to rows (one per shape), explicit schema."""
    return spark.read.schema(SHAPE_RECORDS).parquet(path)


GEOJSON_COLLECTION = "struct<features: array<string>>"
GEOJSON_FEATURE = ("struct<id: bigint, properties: map<string, string>, "
                   "geometry: struct<type: string, coordinates: string>>")


def read_geojson_boundaries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Boundary GeoJSON FeatureCollection files as shape records.

    One row per feature: shape_id (the feature id), source_file (the file's
    name), attributes (properties as text), geom_type and coordinates nested
    four levels deep ([part][ring][vertex][x, y]; a Polygon becomes one part).
    A GeoJSON document is one JSON value, so each file is read whole; the
    features are then exploded and decoded in parallel. A missing file fails
    the read.
    """
    docs = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("source_file"), "value")
    features = docs.select(
        "source_file",
        F.explode(F.from_json("value", GEOJSON_COLLECTION)["features"]).alias("feature"))
    f = features.select("source_file", F.from_json("feature", GEOJSON_FEATURE).alias("f"))
    geom_type = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    # A Polygon is its single part; anything else carries all its parts.
    polygons = (F.when(coords.isNull(), F.lit(None))
                .when(geom_type == "Polygon",
                      F.array(F.from_json(coords, "array<array<array<double>>>")))
                .otherwise(F.from_json(coords, "array<array<array<array<double>>>>")))
    return f.select(F.col("f.id").alias("shape_id"), "source_file",
                    F.col("f.properties").alias("attributes"),
                    geom_type.alias("geom_type"), polygons.alias("coordinates"))

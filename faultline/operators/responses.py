"""Saved feed responses: GeoJSON bodies to feature rows, audit and request planning.

A body counts only if it is one JSON object by the strict rules: quoted names,
double quotes, nothing after the closing brace. It is parsed once, and its
``features`` elements keep their JSON form, so one malformed feature never
nulls its neighbours. Feature fields are then parsed as text and converted
with ``try_cast``: numeric strings such as "-117.5" are accepted as numbers,
unreadable values become NULL, and a repeated key inside one object takes its
last value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.functions.time import epoch_millis_to_instant, feed_timestamp_text

FEATURE_SCHEMA = ("struct<type: string, id: string, properties: struct<mag: string, "
                  "place: string, time: string>, geometry: struct<type: string, "
                  "coordinates: array<string>>>")
MICROS_PER_HOUR = 3_600_000_000


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def body_features(status: Column, body: Column) -> Column:
    """The JSON text of each element of a usable body's features array, else NULL.

    Usable: status 200 and a body that is a JSON object whose features are an
    array. A null element is NULL.
    """
    return F.when(status == 200, F.get(F.transform(_only_value(body), _feature_texts), 0))


def object_features(body: Column) -> Column:
    """The same for any body that is a JSON object; without an array of features it has none.

    NULL when the body isn't a JSON object.
    """
    none = F.array().cast("array<string>")
    return F.get(F.transform(_only_value(body), lambda v: F.when(
        F.schema_of_variant(v).startswith("OBJECT"), F.coalesce(_feature_texts(v), none))), 0)


def _only_value(body: Column) -> Column:
    """An array of one element: the JSON value that a body is, or NULL when it isn't exactly one."""
    # Inside brackets, text after the closing brace is an error or a second element.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))), "$", "array<variant>")
    return F.transform(F.array(values), lambda found: F.when(F.size(found) == 1, F.get(found, 0)))


def _feature_texts(value: Column) -> Column:
    features = F.try_variant_get(value, "$.features", "array<variant>")
    return F.transform(features, lambda v: F.when(~F.is_variant_null(v), F.to_json(v)))


def with_features(responses: DataFrame) -> DataFrame:
    accept_repeated_keys(responses.sparkSession)
    return responses.withColumn("features", body_features(F.col("status_code"), F.col("body")))


def explode_documents(responses: DataFrame, *keep: str) -> DataFrame:
    """One row per element of each usable body's features array: response_id, position, feature."""
    return with_features(responses).select(
        "response_id", *keep, F.posexplode("features").alias("position", "feature"))


def _is_valid(feature: Column, f: Column) -> Column:
    """A feature text that is an object with id, properties, properties.time and geometry
    present and non-null, and coordinates 0 and 1 readable as numbers; ``f`` is its parsed form."""
    coordinates = f["geometry"]["coordinates"]
    valid = (feature.startswith("{") & f["id"].isNotNull() & f["properties"]["time"].isNotNull()
             & F.get(coordinates, 0).try_cast("double").isNotNull()
             & F.get(coordinates, 1).try_cast("double").isNotNull())
    return F.coalesce(valid, F.lit(False))


def parse_feature_text(features: DataFrame) -> DataFrame:
    """Typed fields of feature JSON texts, plus ``valid``.

    A time may be written as a fraction or with an exponent; one that isn't a
    number gives a NULL time_utc.
    """
    parsed = features.withColumn("f", F.from_json("feature", FEATURE_SCHEMA))

    def coord(i: int) -> Column:
        return F.get(F.col("f.geometry.coordinates"), i).try_cast("double")

    time = F.col("f.properties.time")
    time_ms = F.coalesce(time.try_cast("bigint"), time.try_cast("double").try_cast("bigint"))
    return parsed.select(
        *features.columns,
        _is_valid(F.col("feature"), F.col("f")).alias("valid"),
        F.col("f.id").alias("quake_id"),
        epoch_millis_to_instant(time_ms).alias("time_utc"),
        F.col("f.properties.mag").try_cast("double").alias("mag"),
        F.col("f.properties.place").alias("place"),
        coord(0).alias("lon"), coord(1).alias("lat"), coord(2).alias("depth_km"))


def audit(responses: DataFrame) -> DataFrame:
    """Per response: status, ok, features delivered, valid and skipped."""
    valid = F.filter("features", lambda t: _is_valid(t, F.from_json(t, FEATURE_SCHEMA)))
    return (with_features(responses)
            .select("response_id", "status_code", F.col("features").isNotNull().alias("ok"),
                    F.coalesce(F.size("features"), F.lit(0)).cast("bigint").alias("features"),
                    F.coalesce(F.size(valid), F.lit(0)).cast("bigint").alias("valid"))
            .withColumn("features", F.greatest("features", F.lit(0).cast("bigint")))
            .withColumn("valid", F.greatest("valid", F.lit(0).cast("bigint")))
            .withColumn("skipped", F.col("features") - F.col("valid")))


def arrival_rows(responses: DataFrame) -> DataFrame:
    """Valid features as keyed-table rows: payload, arrival position and batch clock.

    Each response is a batch at its requested_at clock; arrival order is
    (requested_at, response_id, position). A feature whose time can't be read
    has no place in time and is left out.
    """
    parsed = parse_feature_text(explode_documents(responses, "requested_at"))
    return parsed.filter("valid AND time_utc IS NOT NULL").select(
        "quake_id", "time_utc", "mag", "place", "lon", "lat", "depth_km",
        F.col("feature").alias("raw"),
        F.col("requested_at").alias("src_fetched_at"),
        F.col("response_id").alias("src_fetch_id"),
        F.col("position").alias("src_line_no"),
        F.col("requested_at").alias("clock"))


def request_slices(responses: DataFrame, slice_hours: float = 24) -> DataFrame:
    """Split each response's window into slices of ``slice_hours`` with feed-formatted bounds."""
    step = int(round(slice_hours * MICROS_PER_HOUR))
    start_us, end_us = F.unix_micros("window_start"), F.unix_micros("window_end")
    n = F.ceil((end_us - start_us) / F.lit(step))
    slices = responses.select(
        "response_id", "min_magnitude", start_us.alias("s"), end_us.alias("e"),
        F.explode(F.when(end_us > start_us, F.sequence(F.lit(0).cast("long"), n - 1))
                  .otherwise(F.array().cast("array<long>"))).alias("k"))
    begin = F.col("s") + F.col("k") * F.lit(step)
    finish = F.least(begin + F.lit(step), F.col("e"))
    return slices.select(
        "response_id", F.col("k").cast("int").alias("slice_no"),
        feed_timestamp_text(F.timestamp_micros(begin)).alias("starttime"),
        feed_timestamp_text(F.timestamp_micros(finish)).alias("endtime"),
        "min_magnitude")

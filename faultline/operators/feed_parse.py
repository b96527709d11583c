"""Validation and typing of landed feed features.

A feature is valid when it has an id, properties, an event time and a
geometry whose coordinates 0 and 1 are present. Longitude 0, time 0, an empty
id and a null magnitude, place or depth are all fine: only missing required
fields reject a row. Everything here is a projection or a filter, so it runs
inside whole-stage codegen right after the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import epoch_millis_to_instant
from faultline.schemas import PARSED_EVENT_COLUMNS

# Rejection reasons, in the order they are tested; the first that applies wins.
REJECT_REASONS = ["missing_id", "missing_properties", "missing_time", "missing_geometry",
                  "missing_coordinates"]


def _coordinate(i: int) -> Column:
    return F.get(F.col("geometry.coordinates"), i)


def rejection_reason() -> Column:
    """First failing check of a landed row, or NULL when the row is valid."""
    return (F.when(F.col("id").isNull(), F.lit("missing_id"))
            .when(F.col("properties").isNull(), F.lit("missing_properties"))
            .when(F.col("properties.time").isNull(), F.lit("missing_time"))
            .when(F.col("geometry").isNull(), F.lit("missing_geometry"))
            .when(_coordinate(0).isNull() | _coordinate(1).isNull(), F.lit("missing_coordinates"))
            .otherwise(F.lit(None).cast("string")))


def is_valid() -> Column:
    return (F.col("id").isNotNull() & F.col("properties").isNotNull()
            & F.col("properties.time").isNotNull() & F.col("geometry").isNotNull()
            & _coordinate(0).isNotNull() & _coordinate(1).isNotNull())


def feature_json() -> Column:
    """The whole feature (type, id, properties, geometry) as JSON text."""
    return F.to_json(F.struct("type", "id", "properties", "geometry"))


def event_fields() -> list[Column]:
    """Typed event columns taken from a feature row."""
    return [
        F.col("id").alias("quake_id"),
        epoch_millis_to_instant(F.col("properties.time")).alias("time_utc"),
        F.col("properties.mag").alias("mag"),
        F.col("properties.place").alias("place"),
        _coordinate(0).alias("lon"),
        _coordinate(1).alias("lat"),
        _coordinate(2).alias("depth_km"),
    ]


def parse_features(feed: DataFrame) -> DataFrame:
    """One typed row per valid landed row; repeated rows stay repeated."""
    return feed.filter(is_valid()).select("fetch_id", "line_no", *event_fields()) \
        .select(*PARSED_EVENT_COLUMNS)


def parse_with_arrival(feed: DataFrame) -> DataFrame:
    """Valid rows with the payload and arrival position the keyed table needs.

    Arrival order is (fetched_at, fetch_id, line_no); each fetch is a batch
    whose clock is its fetched_at. ``raw`` is the whole feature as a struct;
    the keyed-table reduction renders it as JSON text.
    """
    return feed.filter(is_valid()).select(
        *event_fields(),
        F.struct("type", "id", "properties", "geometry").alias("raw"),
        F.col("fetched_at").alias("src_fetched_at"),
        F.col("fetch_id").alias("src_fetch_id"),
        F.col("line_no").alias("src_line_no"),
        F.col("fetched_at").alias("clock"),
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Every invalid landed row (copies included) with its first failing check."""
    return (feed.select("fetch_id", "line_no", "id", rejection_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def rejects_by_reason(feed: DataFrame) -> DataFrame:
    """Per fetch and reason: fetch_id, fetched_at, reason, rejected and landed rows.

    Rows are counted once by fetch and reason; what is left has at most one row
    for each reason, from which the fetch's totals are summed.
    """
    counts = feed.groupBy("fetch_id", rejection_reason().alias("reason")).agg(
        F.count(F.lit(1)).alias("rejected"), F.min("fetched_at").alias("first"))
    fetch = Window.partitionBy("fetch_id")
    return (counts.withColumns({"landed": F.sum("rejected").over(fetch), "fetched_at": F.min("first").over(fetch)})
            .filter(F.col("reason").isNotNull()).select("fetch_id", "fetched_at", "reason", "rejected", "landed"))


def window_filter(parsed: DataFrame, start, end, min_magnitude: float = 0.0) -> DataFrame:
    """Keep rows inside the request window [start, end] at or above the floor.

    ``start`` and ``end`` are Column literals (UTC instants). A null magnitude
    fails the floor; NaN passes it, as it sorts above every number.
    """
    return parsed.filter(F.col("time_utc").between(start, end)
                         & (F.col("mag") >= F.lit(float(min_magnitude))))


def ingest_counts(feed: DataFrame) -> DataFrame:
    """Per fetch: rows fetched, parsed (valid), skipped (invalid) and upserted.

    ``upserted`` counts rows processed, repeated ids included, so it equals
    ``parsed``. One partial/final hash aggregate keyed by fetch_id.
    """
    valid = is_valid()
    return (feed.groupBy("fetch_id")
            .agg(F.count(F.lit(1)).alias("fetched"),
                 F.count_if(valid).alias("parsed"))
            .select("fetch_id", "fetched", "parsed",
                    (F.col("fetched") - F.col("parsed")).alias("skipped"),
                    F.col("parsed").alias("upserted")))


def window_violations(feed: DataFrame) -> DataFrame:
    """Valid rows whose event time lies outside the window their fetch asked for."""
    t = epoch_millis_to_instant(F.col("properties.time"))
    side = (F.when(t < F.col("window_start"), F.lit("before"))
            .when(t >= F.col("window_end"), F.lit("after")))
    return (feed.filter(is_valid())
            .select("fetch_id", "line_no", F.col("id").alias("quake_id"), t.alias("time_utc"),
                    side.alias("side"))
            .filter(F.col("side").isNotNull()))


def repeated_ids_per_fetch(feed: DataFrame) -> DataFrame:
    """Event ids that occur on more than one valid row of one fetch."""
    return (feed.filter(is_valid())
            .groupBy("fetch_id", F.col("id").alias("quake_id"))
            .agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))

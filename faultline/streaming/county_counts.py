"""Keep per-county 14-day counts current while the feed streams in.

Each micro-batch upserts bronze, re-assigns only the events whose ids the
batch touched (dropping their old county rows, so a revision that moves an
event retracts it from its old county), and republishes the gold count table
from the date-partitioned silver table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.operators import keyed, scoring
from faultline.plans import boundaries as boundary_plan
from faultline.plans import refresh
from faultline.schemas import EVENTS_BY_COUNTY_COLUMNS
from faultline.sources.warehouse import Warehouse
from faultline.streaming.feed_stream import read_landed_stream, run_feed_stream, stream_checkpoint


def _empty_silver(wh: Warehouse) -> None:
    if not wh.exists(*refresh.SILVER):
        spark = wh.spark
        bronze_like = spark.createDataFrame([], "quake_id string, time_utc timestamp, mag double, "
                                            "depth_km double, place string, lon double, lat double, "
                                            "county_fips string, county_name string, state_fips string")
        refresh.publish_silver(wh, bronze_like.select(*EVENTS_BY_COUNTY_COLUMNS))


def run_county_counts_stream(spark: SparkSession, wh: Warehouse, source: DataFrame,
                             checkpoint: str, as_of: dt.datetime,
                             days: int = scoring.DEFAULT_DAYS,
                             min_magnitude: float = scoring.DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Run the stream to the end of the available data; return the gold count table."""
    _empty_silver(wh)
    centroids = boundary_plan.county_centroids(wh)

    def after_upsert(batch: DataFrame, batch_id: int) -> None:
        touched = batch.filter(F.col("id").isNotNull()).select(F.col("id").alias(keyed.KEY))
        silver = refresh.refresh_silver_incremental(wh, touched)
        counts = scoring.recent_counts(centroids, refresh.recent_silver(silver, as_of, days),
                                       as_of, days, min_magnitude)
        wh.publish(counts, *refresh.GOLD_COUNTS)

    run_feed_stream(spark, wh, source, checkpoint, on_batch=after_upsert)
    return wh.read(*refresh.GOLD_COUNTS)


def stream_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed and return the per-county 14-day counts at the end."""
    from faultline.queries.common import county_shapes, feed_clock, landed_feed, run_warehouse, table_path
    from faultline.queries.counties import MAIN_FILE

    wh = run_warehouse(spark, "stream-counts")
    boundary_plan.load_county_boundaries(wh, county_shapes(spark, data_dir), MAIN_FILE)
    as_of = feed_clock(landed_feed(spark, data_dir))
    source = read_landed_stream(spark, table_path(data_dir, "quake_feed"), files_per_trigger=None)
    return run_county_counts_stream(spark, wh, source, stream_checkpoint(spark, wh, "counts"), as_of)

"""Shared helpers for the named queries: table paths, run folders, run clocks."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultline.session import ensure_utc
from faultline.sources.feed import read_checkpoints, read_feed_responses, read_landed_feed
from faultline.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_landed_feed(spark, table_path(data_dir, "quake_feed"))


def feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_feed_responses(spark, table_path(data_dir, "feed_responses"))


def checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_checkpoints(spark, table_path(data_dir, "feed_checkpoints"))


def run_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A new, empty warehouse folder for one run, under the session's warehouse dir."""
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return Warehouse(spark, f"{base}/faultline/{purpose}-{uuid.uuid4().hex[:12]}")


def micros_to_instant(micros: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def feed_clock(feed: DataFrame) -> dt.datetime:
    """The run clock of a landed feed: the time its last fetch landed."""
    return micros_to_instant(feed.agg(F.unix_micros(F.max("fetched_at"))).first()[0])


def fetch_span(feed: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Times the first and the last fetch of a landed feed landed."""
    row = feed.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    return micros_to_instant(row[0]), micros_to_instant(row[1])


def county_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    from faultline.sources.boundaries import read_shape_records
    ensure_utc(spark)
    return read_shape_records(spark, table_path(data_dir, "county_shapes"))


def boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed county boundary files: path and content."""
    return spark.read.parquet(table_path(data_dir, "boundary_files")).select("path", "content")


def feed_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded requests to the feed with their responses."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, "feed_exchanges"))

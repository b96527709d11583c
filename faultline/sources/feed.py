"""Readers for the earthquake feed as it lands: feature lines and saved responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultline.schemas import FEED_RESPONSES, LANDED_FEED, PIPELINE_STATE


def read_landed_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed feature lines, read with the explicit feed schema (no inference)."""
    return spark.read.schema(LANDED_FEED).parquet(path)


def read_feed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved HTTP responses of the feed: request window, status and body text."""
    return spark.read.schema(FEED_RESPONSES).parquet(path)


def read_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Per-source ingest watermarks."""
    return spark.read.schema(PIPELINE_STATE).parquet(path)

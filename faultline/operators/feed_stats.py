"""Feed monitoring: revisions, late arrivals, per-network volumes, newest events.

All of these are single hash aggregates keyed by event id or network, with
map-side partial aggregation, so a very active id or network (a swarm) is
pre-reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import epoch_millis_to_instant
from faultline.operators.feed_parse import is_valid

MICROS_PER_HOUR = 3_600_000_000.0


def _arrival():
    return F.struct("fetched_at", "fetch_id", "line_no")


def revision_history(feed: DataFrame) -> DataFrame:
    """Per event id: versions seen, first/last sighting and magnitude, fetches.

    An id has few versions and is in few fetches, so they are gathered as sets;
    two distinct counts would copy every row before the shuffle.
    """
    return (feed.filter(is_valid())
            .groupBy(F.col("id").alias("quake_id"))
            .agg(F.size(F.collect_set("properties.updated")).cast("bigint").alias("versions"),
                 F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 F.min_by(F.col("properties.mag"), _arrival()).alias("first_mag"),
                 F.max_by(F.col("properties.mag"), _arrival()).alias("last_mag"),
                 F.size(F.collect_set("fetch_id")).cast("bigint").alias("fetches")))


def late_arrivals(feed: DataFrame, lag_hours: float = 24.0) -> DataFrame:
    """Events first delivered more than ``lag_hours`` after they happened.

    The event time is that of the id's last arrival; the delivery time is the
    earliest fetch that carried a valid row of it.
    """
    per_id = (feed.filter(is_valid())
              .groupBy(F.col("id").alias("quake_id"))
              .agg(F.max_by(F.col("properties.time"), _arrival()).alias("t_ms"),
                   F.min("fetched_at").alias("first_fetched_at")))
    time_utc = epoch_millis_to_instant(F.col("t_ms"))
    lag = (F.unix_micros(F.col("first_fetched_at")) - F.unix_micros(time_utc)) / F.lit(MICROS_PER_HOUR)
    return (per_id.select("quake_id", time_utc.alias("time_utc"), "first_fetched_at",
                          lag.alias("lag_hours"))
            .filter(F.col("lag_hours") > F.lit(float(lag_hours))))


def distinct_events_by_net(feed: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct event ids per network.

    A relative standard deviation of 0.5% keeps the estimate within 2% of the
    exact count with high probability, at 64K registers per network.
    """
    return (feed.filter(is_valid())
            .groupBy(F.col("properties.net").alias("net"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("id", relative_sd).cast("double").alias("approx_events")))


def newest_events(events: DataFrame, n: int = 20000) -> DataFrame:
    """The ``n`` newest events, newest first, ties by quake_id; with their rank.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own n
    best rows, so no full sort or single-partition window is needed.
    """
    top = events.select("quake_id", "time_utc") \
        .orderBy(F.col("time_utc").desc(), F.col("quake_id").asc()).limit(n)
    # The window runs over at most n rows.
    w = Window.orderBy(F.col("time_utc").desc(), F.col("quake_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))

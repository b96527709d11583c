"""Events that the feed has withdrawn: a later fetch asked for their time and no longer delivered them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.time_slots import SLOT, moment_slots, window_slots

WITHDRAWN = "quake_id string, time_utc timestamp, mag double, last_seen timestamp, missed_at timestamp"


def last_seen(feed: DataFrame) -> DataFrame:
    """When each event was last delivered, as an invalid row too; a row without id is known by network and code."""
    quake_id = F.coalesce("id", F.concat("properties.net", "properties.code"))
    return feed.groupBy(quake_id.alias("quake_id")).agg(F.max("fetched_at").alias("last_seen"))


def withdrawn_events(events: DataFrame, feed: DataFrame) -> DataFrame:
    """Stored events that a fetch after their last delivery should have had.

    Returns quake_id, time_utc, mag, last_seen and missed_at, the time of the first such fetch. Events that no
    landed row has, or outside every later window, are kept however old they are.
    """
    fetches = feed.select("window_start", "window_end", "fetched_at").distinct().select(
        F.inline(window_slots(F.col("window_start"), F.col("window_end"))), F.unix_micros("fetched_at").alias("at"))
    seen = events.select("quake_id", "time_utc", "mag").join(last_seen(feed), "quake_id")
    places = seen.select("quake_id", F.unix_micros("last_seen").alias("at"), F.inline(moment_slots(F.unix_micros("time_utc"))))
    # Most events were in the last fetch of their time. Only the others look for the first fetch that missed them.
    final = fetches.groupBy(SLOT).agg(F.max("at").alias("final"))
    missed = places.join(final, SLOT).filter("final > at").select(*SLOT, "quake_id", "at")
    # From late to early, an event before the fetches of the same moment: the last fetch so far is the first after it.
    backwards = Window.partitionBy(SLOT).orderBy(F.desc("at"), F.col("fetch").isNotNull())
    both = missed.withColumn("fetch", F.lit(None).cast("bigint")).unionByName(
        fetches.select(*SLOT, F.lit(None).cast("string").alias("quake_id"), "at", F.col("at").alias("fetch")))
    first = both.withColumn("after", F.last("fetch", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))).filter("quake_id IS NOT NULL")
    return seen.join(first.groupBy("quake_id").agg(F.timestamp_micros(F.min("after")).alias("missed_at")), "quake_id").select(
        "quake_id", "time_utc", "mag", "last_seen", "missed_at")

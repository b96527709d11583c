"""Recent-event counts per county, risk scores and their roll-ups.

Counting happens before joining: events are filtered and counted per county
(a partial/final hash aggregate, so a swarm county is pre-reduced in every
task), and the small per-county result is then joined to the county table,
which keeps quiet counties with a count of 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.time import as_utc, instant_literal
from faultline.schemas import COUNTS_COLUMNS, RISK_COLUMNS

DEFAULT_DAYS = 14
DEFAULT_MIN_MAGNITUDE = 2.5

# Count thresholds and the score each bucket gets: 0 -> 0, 1-2 -> 20,
# 3-5 -> 40, 6-10 -> 60, 11 or more -> 80.
SCORE_BUCKETS = [(0, 0), (2, 20), (5, 40), (10, 60)]
TOP_SCORE = 80


def significant(min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> Column:
    """mag >= floor; NULL never passes, NaN always does (NaN sorts above all numbers)."""
    return F.col("mag") >= F.lit(float(min_magnitude))


def cutoff(as_of: dt.datetime, days: int = DEFAULT_DAYS) -> Column:
    return instant_literal(as_utc(as_of) - dt.timedelta(days=days))


def recent_counts(counties: DataFrame, events_by_county: DataFrame, as_of: dt.datetime,
                  days: int = DEFAULT_DAYS,
                  min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Every county with its number of significant events since ``as_of - days``.

    ``counties`` carries the five centroid-table columns. There is no upper
    time bound: an event after ``as_of`` counts.
    """
    counts = (events_by_county
              .filter((F.col("time_utc") >= cutoff(as_of, days)) & significant(min_magnitude))
              .groupBy("county_fips").agg(F.count("quake_id").alias("n")))
    return (counties.join(counts, "county_fips", "left")
            .withColumn("quakes_14d", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
            .select(*COUNTS_COLUMNS))


def risk_score(count: Column) -> Column:
    """Bucket a count into 0, 20, 40, 60 or 80."""
    expr = None
    for upper, score in SCORE_BUCKETS:
        expr = (F.when(count <= upper, F.lit(score)) if expr is None
                else expr.when(count <= upper, F.lit(score)))
    return expr.otherwise(F.lit(TOP_SCORE)).cast("int")


def drivers(count: Column, days: int = DEFAULT_DAYS,
            min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> Column:
    """Plain-language reason for the score, built from the parameters."""
    mag_text = f"{min_magnitude:g}" if min_magnitude != int(min_magnitude) else f"{min_magnitude:.1f}"
    suffix = f" (M>={mag_text}) detected in last {days} days"
    return (F.when(count == 0, F.lit("No earthquakes" + suffix))
            .when(count == 1, F.lit("1 earthquake" + suffix))
            .otherwise(F.concat(count.cast("string"), F.lit(" earthquakes" + suffix))))


def score(counts: DataFrame, days: int = DEFAULT_DAYS,
          min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Add risk_score and drivers to a per-county count table."""
    q = F.col("quakes_14d")
    return counts.select(*COUNTS_COLUMNS, risk_score(q).alias("risk_score"),
                         drivers(q, days, min_magnitude).alias("drivers"))


def top_counties(scores: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` counties with the most recent events (ties by county_fips), ranked."""
    top = scores.orderBy(F.col("quakes_14d").desc(), F.col("county_fips").asc()).limit(n)
    w = Window.orderBy(F.col("quakes_14d").desc(), F.col("county_fips").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(*RISK_COLUMNS, "rank")


def score_distribution(scores: DataFrame) -> DataFrame:
    """Per risk score present: how many counties hold it and their events."""
    return scores.groupBy("risk_score").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("quakes_14d").cast("bigint").alias("quakes"))


def state_summary(scores: DataFrame) -> DataFrame:
    """Per state: counties, summed count, highest score and the busiest county."""
    return scores.groupBy("state_fips").agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("quakes_14d").cast("bigint").alias("quakes_14d"),
        F.max("risk_score").alias("max_score"),
        F.min_by("county_fips", F.struct(-F.col("quakes_14d"), F.col("county_fips")))
        .alias("top_county"))


def daily_counts(events_by_county: DataFrame,
                 min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Per county and UTC day with significant events: their number."""
    return (events_by_county.filter(significant(min_magnitude))
            .groupBy("county_fips", F.to_date("time_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("events")))


def backfill_daily(counties: DataFrame, events_by_county: DataFrame, first_day: dt.date,
                   last_day: dt.date, days: int = DEFAULT_DAYS,
                   min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Every county's count and score as of each midnight (UTC) from first_day to last_day.

    With as_of at midnight of day d, an event counts when its UTC date is on
    or after d - days (no upper bound). Events are first reduced to counts per
    county and event day; a suffix sum over each county's dates then gives
    every day's count without joining days to events.
    """
    per_day = daily_counts(events_by_county, min_magnitude).select(
        "county_fips", F.col("day").alias("d"), F.col("events").alias("n"), F.lit(None).cast("date")
        .alias("day"))
    grid = counties.select("county_fips", F.explode(F.sequence(
        F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))).alias("day"))
    probes = grid.select("county_fips", F.date_sub("day", days).alias("d"),
                         F.lit(0).cast("bigint").alias("n"), "day")
    w = (Window.partitionBy("county_fips").orderBy(F.col("d").desc())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    summed = per_day.unionByName(probes).withColumn("total", F.sum("n").over(w))
    out = summed.filter(F.col("day").isNotNull()).select(
        "county_fips", "day", F.col("total").cast("bigint").alias("quakes_14d"))
    return out.withColumn("risk_score", risk_score(F.col("quakes_14d")))


def score_changes(counties: DataFrame, events_by_county: DataFrame, as_of_old: dt.datetime,
                  as_of_new: dt.datetime, days: int = DEFAULT_DAYS,
                  min_magnitude: float = DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Counties whose score differs between two run times (one pass over the events)."""
    sig = events_by_county.filter(significant(min_magnitude))
    counts = sig.groupBy("county_fips").agg(
        F.count_if(F.col("time_utc") >= cutoff(as_of_old, days)).alias("o"),
        F.count_if(F.col("time_utc") >= cutoff(as_of_new, days)).alias("w"))
    both = counties.select("county_fips").join(counts, "county_fips", "left").select(
        "county_fips",
        F.coalesce("o", F.lit(0)).cast("bigint").alias("old_quakes"),
        F.coalesce("w", F.lit(0)).cast("bigint").alias("new_quakes"))
    both = both.withColumns({"old_score": risk_score(F.col("old_quakes")),
                             "new_score": risk_score(F.col("new_quakes"))})
    return both.filter(F.col("old_score") != F.col("new_score")).select(
        "county_fips", "old_score", "new_score", "old_quakes", "new_quakes")


def magnitude_quantiles(events_by_county: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: exact event count and approximate 50th/90th/99th magnitude percentiles.

    Spark's percentile sketch keeps the rank error within events/accuracy.
    """
    usable = events_by_county.filter(F.col("mag").isNotNull() & ~F.isnan("mag"))
    q = F.percentile_approx("mag", [0.5, 0.9, 0.99], accuracy)
    return (usable.groupBy("state_fips").agg(F.count(F.lit(1)).alias("events"), q.alias("q"))
            .select("state_fips", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))

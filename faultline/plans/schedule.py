"""Run the whole flow once per scheduled day and keep what each run published.

A run adds the fetches that landed on its day, updates silver for the events they
touched, scores every county at the day's last fetch, runs the data tests, moves
the feed's checkpoint and then appends its scores to the history. The history is
written last, so a day that has an entry is done: a schedule that stopped goes on
with the first day without one, and one that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.functions.time import instant_literal
from faultline.plans import boundaries, ingest, refresh
from faultline.plans.etl import create_tables
from faultline.sources.warehouse import Warehouse

HISTORY = ("gold", "risk_score_history")
HISTORY_COLUMNS = "run_day date, as_of timestamp, county_fips string, quakes_14d bigint, risk_score int"


def scheduled_runs(feed: DataFrame) -> list[tuple[dt.date, dt.datetime]]:
    """(day, time of its last fetch) for every UTC day on which fetches landed, in order."""
    last = feed.groupBy(F.to_date("fetched_at").alias("day")).agg(F.max(F.unix_micros("fetched_at")).alias("last"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [(r.day, epoch + dt.timedelta(microseconds=r.last)) for r in last.orderBy("day").collect()]


def history(wh: Warehouse) -> DataFrame:
    """Every county's count and score as each run published them."""
    return wh.read_log(*HISTORY, StructType.fromDDL(HISTORY_COLUMNS)).drop("batch")


def run_day(wh: Warehouse, fetches: DataFrame, day: dt.date, as_of: dt.datetime) -> None:
    """One scheduled run over the fetches of its day."""
    silver = refresh.refresh_silver_delivered(wh, ingest.add_delivery(wh, fetches))
    risk = refresh.publish_scores(wh, silver, as_of)
    refresh.run_data_tests(wh)
    ingest.checkpoint_after_ingest(wh, wh.read(*ingest.STATE), fetches, instant_literal(as_of))
    wh.write_log_batch(risk.select(F.lit(day).alias("run_day"), instant_literal(as_of).alias("as_of"), "county_fips",
                                   "quakes_14d", "risk_score"), *HISTORY, batch=day.isoformat())


def run_schedule(wh: Warehouse, shapes: DataFrame, feed: DataFrame, source_file: str) -> DataFrame:
    """Run every scheduled day that the history lacks; return the history."""
    create_tables(wh)
    if not wh.exists(*boundaries.COUNTIES):
        boundaries.load_county_boundaries(wh, shapes, source_file)
    done = {r.run_day for r in history(wh).select("run_day").distinct().collect()}
    for day, as_of in scheduled_runs(feed):
        if day not in done:
            run_day(wh, feed.filter(F.to_date("fetched_at") == F.lit(day)), day, as_of)
    return history(wh)

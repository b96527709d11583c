"""Rebuild events-by-county (silver), the 14-day counts and the risk scores (gold).

Silver is written partitioned by event date, so the trailing-window count
reads only the partitions that can hold recent events. Every published table
is read back from its committed version, which also cuts the lineage between
stages. Data tests run after the tables are written and fail the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.operators import keyed, quality, scoring, spatial
from faultline.plans import boundaries as boundary_plan
from faultline.plans.ingest import BRONZE, delivered
from faultline.schemas import EVENTS_BY_COUNTY_COLUMNS
from faultline.sources.warehouse import Warehouse

SILVER = ("silver", "earthquakes_by_county")
GOLD_COUNTS = ("gold", "quakes_14d_by_county")
GOLD_RISK = ("gold", "risk_score_by_county")
EVENT_COLUMNS = ["quake_id", "time_utc", "mag", "depth_km", "place", "lon", "lat"]


def events_by_county(events: DataFrame, cells: DataFrame,
                     cell_size: float = spatial.DEFAULT_CELL_DEGREES,
                     broadcast_cells: bool | None = None) -> DataFrame:
    """One row per (event, county strictly containing it); no time or magnitude filter.

    ``cells`` is the county grid-cell index built with ``cell_size``;
    ``broadcast_cells`` None means measure it first.
    """
    return spatial.assign(events.select(*EVENT_COLUMNS), cells, cell_size,
                          broadcast_cells=broadcast_cells).select(*EVENTS_BY_COUNTY_COLUMNS)


def assign_with_warehouse(wh: Warehouse, events: DataFrame,
                          cell_size: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """events_by_county with the stored cell index and its stored size."""
    return events_by_county(events, boundary_plan.county_cells(wh, cell_size), cell_size,
                            boundary_plan.cells_broadcastable(wh, cell_size))


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", F.to_date("time_utc"))


def publish_silver(wh: Warehouse, silver: DataFrame) -> DataFrame:
    """Write silver partitioned by event date.

    The rebalance hint lets adaptive execution size the write tasks per date
    (splitting a swarm day, merging quiet ones) instead of every task writing
    a small file into every date folder.
    """
    dated = with_event_date(silver).hint("rebalance", "event_date")
    counties = boundary_plan.county_version(wh)
    wh.publish(dated, *SILVER, partition_by=["event_date"])
    wh.write_stats(*SILVER, {"counties": counties})
    return wh.read(*SILVER)


def recent_silver(silver: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Silver rows that can fall in the trailing window; prunes date partitions."""
    first_date = (as_of - dt.timedelta(days=days)).date()
    return silver.filter(F.col("event_date") >= F.lit(first_date))


def _not_null_gate(columns):
    def gate(df: DataFrame) -> None:
        quality.enforce_report(quality.not_null_report(df, "candidate", columns), "gold table")
    return gate


def publish_scores(wh: Warehouse, silver: DataFrame, as_of: dt.datetime,
                   days: int = scoring.DEFAULT_DAYS,
                   min_magnitude: float = scoring.DEFAULT_MIN_MAGNITUDE) -> DataFrame:
    """Write the gold count and risk tables from silver; return the risk table."""
    counts = scoring.recent_counts(boundary_plan.county_centroids(wh), recent_silver(silver, as_of, days),
                                   as_of, days, min_magnitude)
    wh.publish(counts, *GOLD_COUNTS, gate=_not_null_gate(["county_fips", "quakes_14d"]))
    risk = scoring.score(wh.read(*GOLD_COUNTS), days, min_magnitude)
    wh.publish(risk, *GOLD_RISK, gate=_not_null_gate(["county_fips", "risk_score"]))
    wh.publish_view("gold", "risk_score_quakes_only", f"SELECT * FROM {'.'.join(GOLD_RISK)}")
    return wh.read(*GOLD_RISK)


def data_tests(wh: Warehouse) -> DataFrame:
    """The project's data tests: not-null on the event key and gold columns,
    uniqueness of the event key. Returns the not-null report."""
    bronze = wh.read(*BRONZE)
    report = (quality.not_null_report(bronze, "bronze.usgs_earthquakes", ["quake_id"])
              .unionByName(quality.not_null_report(wh.read(*GOLD_COUNTS), "gold.quakes_14d_by_county",
                                                   ["county_fips", "quakes_14d"]))
              .unionByName(quality.not_null_report(wh.read(*GOLD_RISK), "gold.risk_score_by_county",
                                                   ["county_fips", "risk_score"])))
    return report


def run_data_tests(wh: Warehouse) -> None:
    quality.enforce_report(data_tests(wh), "data tests")
    dupes = quality.duplicate_keys(wh.read(*BRONZE), [keyed.KEY]).limit(1).count()
    if dupes:
        raise quality.PublishRejected("data tests: bronze.usgs_earthquakes.quake_id is not unique")


def refresh_scores(wh: Warehouse, as_of: dt.datetime,
                   cell_size: float = spatial.DEFAULT_CELL_DEGREES,
                   days: int = scoring.DEFAULT_DAYS,
                   min_magnitude: float = scoring.DEFAULT_MIN_MAGNITUDE,
                   run_tests: bool = True) -> DataFrame:
    """Rebuild silver and gold from the current bronze and county tables."""
    wh.create_layers()
    silver = publish_silver(wh, assign_with_warehouse(wh, wh.read(*BRONZE), cell_size))
    risk = publish_scores(wh, silver, as_of, days, min_magnitude)
    if run_tests:
        run_data_tests(wh)
    return risk


def refresh_silver_incremental(wh: Warehouse, touched_ids: DataFrame,
                               cell_size: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Re-assign only the events whose ids a batch touched.

    Rows of touched ids are removed from silver (wherever a revision moved
    them), the touched events are re-assigned from the current bronze, and
    the rest of silver is kept as it is. Where silver rests on another version of
    the counties than the current one, all events are assigned anew.
    """
    if (wh.stats(*SILVER) or {}).get("counties") != boundary_plan.county_version(wh):
        return publish_silver(wh, assign_with_warehouse(wh, wh.read(*BRONZE), cell_size))
    ids = touched_ids.select(keyed.KEY).distinct()
    fresh = assign_with_warehouse(wh, wh.read(*BRONZE).join(ids, keyed.KEY, "left_semi"), cell_size)
    return _replace_in_silver(wh, ids, fresh)


def _replace_in_silver(wh: Warehouse, ids: DataFrame, fresh: DataFrame) -> DataFrame:
    kept = wh.read(*SILVER).join(ids, keyed.KEY, "left_anti").select(*EVENTS_BY_COUNTY_COLUMNS)
    return publish_silver(wh, kept.unionByName(fresh))


def refresh_silver_delivered(wh: Warehouse, delivery: str) -> DataFrame:
    """Update silver for the events whose current payload came with a delivery.

    Its rows are assigned to counties where they are read. Only those inside a county, the smaller
    part, are then matched with the event table, which tells the current ones.
    """
    if (wh.stats(*SILVER) or {}).get("counties") != boundary_plan.county_version(wh):
        return publish_silver(wh, assign_with_warehouse(wh, wh.read(*BRONZE)))
    position = [keyed.KEY, "src_fetch_id", "src_line_no"]
    current = wh.read(*BRONZE, wide=False).filter(F.col("batch") == delivery).select(*position)
    inside = spatial.assign(delivered(wh, delivery).select(*EVENT_COLUMNS, *position[1:]), boundary_plan.county_cells(wh),
                            broadcast_cells=boundary_plan.cells_broadcastable(wh))
    fresh = inside.join(current, position, "left_semi").dropDuplicates([keyed.KEY, "county_fips"])
    return _replace_in_silver(wh, current.select(keyed.KEY), fresh.select(*EVENTS_BY_COUNTY_COLUMNS))

"""Ingest jobs: landed feed rows or saved responses into the keyed event table.

A run validates every feature, keeps the rejects with their reason, reports
fetched / parsed / skipped / upserted counts per batch, reduces the batch to
the last arrival per id and merges it into ``bronze.usgs_earthquakes``. The
merged table is written as a new version and committed only after its write
gate (keys present and unique, required fields filled) passes, so a batch is
all or nothing.

A job with many batches can add each as a delivery: payloads are then written once, to a log,
and a new version of the table holds only keys, times and which delivery is current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.operators import feed_parse, keyed, quality
from faultline.schemas import FEED_REJECTS, INGEST_COUNTS, KEYED_EVENTS, PIPELINE_STATE
from faultline.sources.warehouse import Warehouse

BRONZE = ("bronze", "usgs_earthquakes")
REJECTS = ("bronze", "feed_rejects")
COUNTS = ("bronze", "ingest_counts")
STATE = ("ref", "pipeline_state")
REQUIRED = ["time_utc", "lon", "lat", "ingested_at", "updated_at"]
DELIVERIES = ("bronze", "usgs_earthquake_deliveries")
DELIVERED = StructType([KEYED_EVENTS[c] for c in [keyed.KEY, *keyed.PAYLOAD_COLUMNS, "src_fetch_id", "src_line_no"]])
WIDE = {"layer": DELIVERIES[0], "name": DELIVERIES[1], "schema": DELIVERED.jsonValue(),
        "on": ["batch", keyed.KEY, "src_fetch_id", "src_line_no"], "columns": KEYED_EVENTS.fieldNames()}


def bronze_gate(candidate: DataFrame) -> DataFrame:
    """Write-gate summary of a keyed event table about to be published."""
    return quality.key_gate_summary(candidate, keyed.KEY, REQUIRED)


def _gate(candidate: DataFrame) -> None:
    quality.enforce(bronze_gate(candidate), "bronze.usgs_earthquakes")


def upsert_rows(wh: Warehouse, rows: DataFrame,
                broadcast_rows: int = keyed.DEFAULT_BROADCAST_BATCH_ROWS) -> DataFrame:
    """Merge parsed rows (payload, arrival, clock) into bronze and commit.

    Returns the newly committed keyed table.
    """
    reduced = keyed.reduce_batch(rows)
    if wh.exists(*BRONZE) and wh.read(*BRONZE).limit(1).count() > 0:
        reduced = reduced.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            merged = keyed.merge(wh.read(*BRONZE), reduced, batch_rows=reduced.count(),
                                 broadcast_rows=broadcast_rows)
            wh.publish(merged, *BRONZE, gate=_gate)
        finally:
            reduced.unpersist()
    else:
        wh.publish(keyed.keyed_from_batch(reduced), *BRONZE, gate=_gate)
    return wh.read(*BRONZE)


def _deliver(wh: Warehouse, rows: DataFrame) -> str:
    """Log the payloads of ``rows`` under a new name, check them and return the name."""
    name = f"d-{uuid.uuid4().hex}"
    wh.write_log_batch(rows.select(*DELIVERED.fieldNames()), *DELIVERIES, batch=name)
    required = [c for c in REQUIRED if c in DELIVERED.fieldNames()]
    quality.enforce_report(quality.not_null_report(delivered(wh, name), ".".join(DELIVERIES), required), "event payloads")
    return name


def delivered(wh: Warehouse, delivery: str) -> DataFrame:
    """All rows of one delivery, also those that a later row replaced."""
    return wh.read_log(*DELIVERIES, DELIVERED).filter(F.col("batch") == delivery)


def add_delivery(wh: Warehouse, feed: DataFrame) -> str:
    """Merge landed feed rows into bronze like ``ingest_landed``, but write only their own payloads; return the delivery's name.

    No payload is shuffled or written again, so a batch costs what it brings, and a few bytes for each stored event.
    """
    wh.create_layers()
    rows = feed_parse.parse_with_arrival(feed)
    delivery = _deliver(wh, rows.withColumn("raw", F.to_json("raw")))
    reduced = keyed.reduce_batch(rows, []).withColumn("batch", F.lit(delivery))
    stored = wh.read(*BRONZE, wide=False) if wh.exists(*BRONZE) else None
    if stored is None or stored.limit(1).count() == 0:
        merged = keyed.keyed_from_batch(reduced, ["batch"])
    else:
        if "batch" not in stored.columns:  # a table with its payloads
            stored = stored.withColumn("batch", F.lit(_deliver(wh, stored)))
        merged = keyed.merge(stored, reduced, payload_columns=["batch"])

    def gate(candidate: DataFrame) -> None:
        required = [c for c in REQUIRED if c in candidate.columns]
        quality.enforce(quality.key_gate_summary(candidate, keyed.KEY, required), ".".join(BRONZE))
    wh.publish(merged, *BRONZE, gate=gate, wide=WIDE)
    log_batch(wh, feed)
    return delivery


def replace_events(wh: Warehouse, events: DataFrame) -> None:
    """Replace the keyed event table whole, by the same gate as an ingest."""
    wh.publish(events, *BRONZE, gate=_gate)


def batch_label(rows: DataFrame, *key: str) -> str:
    """A name for a batch that follows from the keys of its rows.

    A retry of the same rows has the same name, so it replaces its own log
    entries; other rows have another one.
    """
    first, last, mark = rows.agg(F.min(key[0]), F.max(key[0]), F.bit_xor(F.xxhash64(*key))).first()
    return "empty" if mark is None else f"{first}-{last}-{mark & (1 << 64) - 1:016x}"


def ingest_landed(wh: Warehouse, feed: DataFrame, batch: str | None = None,
                  clock: Column | None = None) -> DataFrame:
    """Apply landed feed rows to bronze as one batch of fetches.

    Each fetch keeps its own clock (its fetched_at) unless ``clock`` is given,
    in which case the whole batch is applied at that clock. Once the merge is
    committed, rejects and per-fetch counts are logged under ``batch``, by
    default a name that follows from the rows.
    """
    wh.create_layers()
    rows = feed_parse.parse_with_arrival(feed)
    if clock is not None:
        rows = rows.withColumn("clock", clock.cast("timestamp"))
    events = upsert_rows(wh, rows)
    log_batch(wh, feed, batch)
    return events


def log_batch(wh: Warehouse, feed: DataFrame, batch: str | None = None) -> None:
    """Log the rejects and the counts of a batch that was merged."""
    batch = batch or batch_label(feed, "fetch_id", "line_no")
    wh.write_log_batch(feed_parse.feed_rejects(feed), *REJECTS, batch=batch)
    wh.write_log_batch(feed_parse.ingest_counts(feed), *COUNTS, batch=batch)


def read_rejects(wh: Warehouse) -> DataFrame:
    return wh.read_log(*REJECTS, FEED_REJECTS)


def read_counts(wh: Warehouse) -> DataFrame:
    return wh.read_log(*COUNTS, INGEST_COUNTS)


def stored_events(wh: Warehouse) -> DataFrame:
    """The committed keyed table, or an empty one."""
    if wh.exists(*BRONZE):
        return wh.read(*BRONZE)
    return wh.spark.createDataFrame([], KEYED_EVENTS)


# -- ingest watermark ----------------------------------------------------------
def advance_checkpoint(state: DataFrame, source_name: str, loaded_until: Column,
                       clock: Column) -> DataFrame:
    """Move one source's watermark; other sources' rows are returned unchanged.

    ``loaded_until`` and ``clock`` are literal columns. A source without a row
    gets one with NULL notes.
    """
    mine = F.col("source_name") == F.lit(source_name)
    others = state.filter(~mine)
    current = state.filter(mine).select("source_name", "notes")
    wanted = state.sparkSession.createDataFrame([(source_name,)], "source_name string")
    moved = (wanted.join(current, "source_name", "left")
             .select("source_name", loaded_until.cast("timestamp").alias("last_success_ts"),
                     clock.cast("timestamp").alias("updated_at"), "notes"))
    return others.select(*PIPELINE_STATE.fieldNames()).unionByName(moved)


def loaded_watermark(feed: DataFrame) -> Column:
    """The greatest fetched_at of a loaded feed, as a literal.

    It passes through the driver as a number: a local time would be ambiguous
    in the hour that a clock change repeats.
    """
    return F.timestamp_micros(F.lit(feed.agg(F.unix_micros(F.max("fetched_at"))).first()[0]))


def checkpoint_after_ingest(wh: Warehouse, state: DataFrame, feed: DataFrame,
                            clock: dt.datetime | Column, source_name: str = "quake_feed") -> DataFrame:
    """Publish the moved watermark to ``ref.pipeline_state`` after a committed ingest."""
    clock_col = clock if isinstance(clock, Column) else F.lit(clock)
    moved = advance_checkpoint(state, source_name, loaded_watermark(feed), clock_col)
    wh.publish(moved, *STATE)
    return wh.read(*STATE)


def resume_from_checkpoint(wh: Warehouse, feed: DataFrame, state: DataFrame,
                           clock: dt.datetime | Column | None = None,
                           source_name: str = "quake_feed") -> DataFrame:
    """Continue an ingest after a stop.

    Fetches at or before the source's ``last_success_ts`` are skipped; the
    rest are applied in arrival order, each at its own fetched_at clock, and
    the watermark moves only after the batch has committed. Because the merge
    keeps the later arrival, a restart after a partial run applies nothing
    twice.
    """
    row = state.filter(F.col("source_name") == source_name).select(F.unix_micros("last_success_ts")).first()
    since = row[0] if row is not None else None
    remaining = feed if since is None else feed.filter(F.unix_micros("fetched_at") > since)
    if remaining.select("fetch_id").limit(1).count() == 0:
        return stored_events(wh)
    result = ingest_landed(wh, remaining)
    clock_col = F.current_timestamp() if clock is None else (
        clock if isinstance(clock, Column) else F.lit(clock))
    checkpoint_after_ingest(wh, state, remaining, clock_col, source_name)
    return result


RESPONSE_AUDIT = ("bronze", "feed_response_audit")


def ingest_responses(wh: Warehouse, saved: DataFrame, batch: str | None = None) -> DataFrame:
    """Apply saved feed responses to bronze, each response a batch at its request clock.

    Failed responses and skipped features are logged in the response audit.
    """
    from faultline.operators import responses

    wh.create_layers()
    events = upsert_rows(wh, responses.arrival_rows(saved))
    wh.write_log_batch(responses.audit(saved), *RESPONSE_AUDIT, batch=batch or batch_label(saved, "response_id"))
    return events

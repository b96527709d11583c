"""Keyed event table maintenance: last write wins, order-aware upsert.

The stored table keeps one row per ``quake_id`` with the payload of the last
arrival, the arrival position it came from, ``ingested_at`` (clock of the first
batch that delivered the id) and ``updated_at`` (clock of the last).

Applying fetches one by one in arrival order is equivalent to one reduction:
per id, the payload of the greatest arrival and the least / greatest batch
clock. Every input task reduces its own rows first (a sort aggregate, as the
payload has text), so a hot id never lands whole on one task. The merge into the stored table keeps
the payload with the greater arrival, so replaying a batch (or applying it
twice after a restart) changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from faultline.schemas import ARRIVAL_COLUMNS, EVENT_COLUMNS

PAYLOAD_COLUMNS = ["time_utc", "mag", "place", "lon", "lat", "depth_km", "raw"]
KEY = "quake_id"

# Above this many batch rows the merge shuffles both sides instead of
# broadcasting the batch. A reduced row carries the feature JSON (under 1 KB
# for feed features), so the broadcast stays well under 256 MB.
DEFAULT_BROADCAST_BATCH_ROWS = 250_000


def _arrival(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}") for c in ARRIVAL_COLUMNS])


def reduce_batch(rows: DataFrame, payload_columns: Sequence[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """One row per id: payload of its last arrival and its first/last batch clock.

    ``rows`` carries quake_id, the payload columns, the arrival columns and a
    ``clock`` column (the clock of the batch that delivered the row).
    """
    payload = F.struct(*payload_columns, *ARRIVAL_COLUMNS)
    reduced = (rows.groupBy(KEY)
               .agg(F.max_by(payload, _arrival()).alias("p"),
                    F.min("clock").alias("first_clock"),
                    F.max("clock").alias("last_clock"))
               .select(KEY, "p.*", "first_clock", "last_clock"))
    # A structured payload is rendered as JSON text once per id, after the
    # reduction, instead of once per delivered row.
    if "raw" in payload_columns and not isinstance(reduced.schema["raw"].dataType, StringType):
        reduced = reduced.withColumn("raw", F.to_json("raw"))
    return reduced


def last_per_fetch(rows: DataFrame) -> DataFrame:
    """Within each fetch, the row of each id that arrived last (greatest line_no)."""
    payload = F.struct(*[c for c in rows.columns if c not in ("fetch_id", KEY)])
    return (rows.groupBy("fetch_id", KEY)
            .agg(F.max_by(payload, F.col("line_no")).alias("p"))
            .select("fetch_id", KEY, "p.*"))


def keyed_from_batch(reduced: DataFrame, payload_columns: Sequence[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """A keyed table built from a reduced batch alone (empty stored table)."""
    return reduced.select(KEY, *payload_columns,
                          F.col("first_clock").alias("ingested_at"),
                          F.col("last_clock").alias("updated_at"),
                          *ARRIVAL_COLUMNS)


def _merged_columns(s: str, b: str, stored_present: Column, batch_present: Column,
                    payload_columns: Sequence[str]) -> list[Column]:
    take_batch = batch_present & (~stored_present | (_arrival(f"{b}.") >= _arrival(f"{s}.")))
    cols = [F.coalesce(F.col(f"{s}.{KEY}"), F.col(f"{b}.{KEY}")).alias(KEY)]
    for c in payload_columns:
        cols.append(F.when(take_batch, F.col(f"{b}.{c}")).otherwise(F.col(f"{s}.{c}")).alias(c))
    # A batch that arrived later updates the row at its clock, whatever that is; one that
    # arrived earlier only widens the times. least/greatest skip an absent side's NULL.
    cols.append(F.when(take_batch & stored_present, F.col(f"{s}.ingested_at"))
                .otherwise(F.least(f"{s}.ingested_at", f"{b}.first_clock")).alias("ingested_at"))
    cols.append(F.when(take_batch, F.col(f"{b}.last_clock"))
                .otherwise(F.greatest(f"{s}.updated_at", f"{b}.last_clock")).alias("updated_at"))
    for c in ARRIVAL_COLUMNS:
        cols.append(F.when(take_batch, F.col(f"{b}.{c}")).otherwise(F.col(f"{s}.{c}")).alias(c))
    return cols


def merge(stored: DataFrame, reduced: DataFrame, batch_rows: int | None = None,
          broadcast_rows: int = DEFAULT_BROADCAST_BATCH_ROWS,
          payload_columns: Sequence[str] = PAYLOAD_COLUMNS) -> DataFrame:
    """Upsert a reduced batch into the stored keyed table.

    New ids are inserted, matched ids take the batch payload when it arrived
    later (nulls overwrite) and move ``updated_at`` to the batch clock, even an
    earlier one; ``ingested_at`` stays. Nothing is deleted.

    When ``batch_rows`` is known and at most ``broadcast_rows``, the batch is
    broadcast: the stored table is streamed once through a left join and its
    key column once through a semi join, with no shuffle of the large side.
    Otherwise both sides are shuffled on ``quake_id`` in one full outer join.
    """
    kept = [KEY, *payload_columns, "ingested_at", "updated_at", *ARRIVAL_COLUMNS]
    s = stored.select(*kept).withColumn("_s", F.lit(True)).alias("s")
    b = reduced.withColumn("_b", F.lit(True)).alias("b")
    stored_present = F.col("s._s").isNotNull()
    batch_present = F.col("b._b").isNotNull()
    if batch_rows is not None and batch_rows <= broadcast_rows:
        bb = F.broadcast(b)
        updated = s.join(bb, F.col(f"s.{KEY}") == F.col(f"b.{KEY}"), "left") \
            .select(*_merged_columns("s", "b", stored_present, batch_present, payload_columns))
        present = stored.select(KEY).join(F.broadcast(reduced.select(KEY)), KEY, "left_semi")
        inserted = keyed_from_batch(reduced.join(F.broadcast(present), KEY, "left_anti"), payload_columns)
        return updated.unionByName(inserted)
    joined = s.join(b, F.col(f"s.{KEY}") == F.col(f"b.{KEY}"), "full_outer")
    return joined.select(*_merged_columns("s", "b", stored_present, batch_present, payload_columns))


def event_view(keyed: DataFrame) -> DataFrame:
    """The keyed table's public columns, without the arrival bookkeeping."""
    return keyed.select(*EVENT_COLUMNS)


def add_audit_columns(events: DataFrame, migrated_at: Column) -> DataFrame:
    """Add ingested_at/updated_at where absent, backfilled with the migration time.

    A table that already has them is returned unchanged.
    """
    missing = {c: migrated_at.cast("timestamp") for c in ("ingested_at", "updated_at")
               if c not in events.columns}
    return events.withColumns(missing) if missing else events

"""Ingest fetch runs as a stream: each successful run is one batch of the keyed event table.

A micro-batch may hold many runs, or a part of one: a run's planned requests come together, those for halves may come
later. A run that lacks an answer waits, with what came of it, for the next micro-batch; a failed request fails its
run and no other. The table keeps for each event
the run with the later clock, so it doesn't matter how the stream is split or in which order runs end. Whatever a
micro-batch writes belongs to its number: after a stop, Spark repeats the one that was under way, and it replaces
its own work.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.operators import keyed
from faultline.plans import fetch, ingest
from faultline.schemas import PIPELINE_STATE
from faultline.sources.warehouse import Warehouse
from faultline.streaming.feed_stream import stream_checkpoint

WAITING = ("bronze", "fetch_exchanges_waiting")
FAILED = ("bronze", "fetch_failures")
ENDED = ("bronze", "fetch_runs")
FAILURE = "run_id bigint, starttime timestamp, endtime timestamp, status_code int"
RUN = "run_id bigint, clock timestamp"  # without a clock, the run failed


def apply_runs(wh: Warehouse, arrived: DataFrame, batch_id: int) -> None:
    """Upsert the runs that this micro-batch completes, then move the feed's checkpoint."""
    batch, before = f"{batch_id:09d}", f"{batch_id - 1:09d}"
    waiting = wh.read_log(*WAITING, arrived.schema).filter(F.col("batch") == before).drop("batch")
    exchanges = arrived.unionByName(waiting).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A place of its own for the requests of these runs.
        own = Warehouse(wh.spark, f"{wh.root}/fetches/{batch}")
        events = fetch.fetch_runs(own, exchanges, "feature")
        requests = own.read_log(*fetch.REQUESTS, StructType.fromDDL(fetch.OUTCOME))
        wh.write_log_batch(fetch.failed_requests(requests), *FAILED, batch=batch)
        failed = wh.read_log(*FAILED, StructType.fromDDL(FAILURE)).filter(F.col("batch") == batch)
        # The latest end that a run planned is its clock.
        clocks = exchanges.filter("planned").groupBy("run_id").agg(F.max(F.to_timestamp("endtime")).alias("clock"))
        done = clocks.join(failed, "run_id", "left_anti")
        rows = events.join(clocks, "run_id").select(
            "quake_id", *fetch.EVENT_FIELDS, F.col("feature").alias("raw"), F.col("clock").alias("src_fetched_at"),
            F.col("run_id").alias("src_fetch_id"), F.lit(0).alias("src_line_no"), "clock")
        ingest.upsert_rows(wh, rows)
        refused = requests.filter("NOT answered").select("run_id", F.lit(None).cast("timestamp").alias("clock")).distinct()
        wh.write_log_batch(done.select("run_id", "clock").unionByName(refused), *ENDED, batch=batch)
        _advance(wh)
        wh.write_log_batch(exchanges.join(_ended(wh), "run_id", "left_anti"), *WAITING, batch=batch)
    finally:
        exchanges.unpersist()


def _ended(wh: Warehouse) -> DataFrame:
    return wh.read_log(*ENDED, StructType.fromDDL(RUN)).drop("batch")


def _advance(wh: Warehouse) -> None:
    done = _ended(wh).filter("clock IS NOT NULL").select(F.col("clock").alias("fetched_at"))
    if done.limit(1).count():
        state = wh.read(*ingest.STATE) if wh.exists(*ingest.STATE) else wh.spark.createDataFrame([], PIPELINE_STATE)
        ingest.checkpoint_after_ingest(wh, state, done, ingest.loaded_watermark(done))


def failed_runs(wh: Warehouse) -> DataFrame:
    """The requests for which runs have failed so far: run_id, starttime, endtime, status_code (NULL without an answer)."""
    done = _ended(wh).filter("clock IS NOT NULL")
    return wh.read_log(*FAILED, StructType.fromDDL(FAILURE)).drop("batch").distinct().join(done, "run_id", "left_anti")


def run_fetch_stream(wh: Warehouse, source: DataFrame, checkpoint: str) -> None:
    """Apply all runs that have arrived on the stream, then stop; a later call goes on from there."""
    wh.create_layers()
    query = (source.writeStream.foreachBatch(lambda batch, batch_id: apply_runs(wh, batch, batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded fetch runs into a fresh keyed event table and return it."""
    from faultline.queries.common import feed_exchanges, run_warehouse, table_path

    wh = run_warehouse(spark, "fetch-runs")
    # With this option the table may also be a single file.
    source = (spark.readStream.schema(feed_exchanges(spark, data_dir).schema).option("recursiveFileLookup", "true")
              .parquet(table_path(data_dir, "feed_exchanges")))
    run_fetch_stream(wh, source, stream_checkpoint(spark, wh, "fetch-runs"))
    return keyed.event_view(ingest.stored_events(wh))

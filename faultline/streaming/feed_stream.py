"""Ingest the landed feed as a stream: every micro-batch upserts the keyed table.

Landed feed files are read with Structured Streaming's file source (explicit
schema, one file per trigger at most). ``foreachBatch`` validates the rows,
merges the batch into ``bronze.usgs_earthquakes`` and logs its rejects and
counts. The merge keeps the later arrival per id and
each row carries its own fetch clock, so

* any split of the stream into micro-batches ends in the same table as a
  one-shot replay, and
* a batch re-run after a failure (same batch id, same rows) changes nothing;
  the stream's checkpoint makes Spark re-run exactly the uncommitted batch.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from faultline.operators import keyed
from faultline.plans import ingest
from faultline.schemas import LANDED_FEED
from faultline.sources.warehouse import Warehouse


def stream_checkpoint(spark: SparkSession, wh: Warehouse, name: str) -> str:
    """Checkpoint folder of the stream ``name`` into a warehouse: under
    spark.checkpoint.dir when the cluster names one, else inside the warehouse.

    It is the same each time, so a stream that stopped goes on where it was.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        return f"{wh.root}/_checkpoints/{name}"
    return f"{root.rstrip('/')}/streams/{hashlib.sha256(wh.root.encode()).hexdigest()[:16]}-{name}"


def read_landed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       files_per_trigger: int | None = 1) -> DataFrame:
    """Landed feed files arriving in ``folder`` or below it (those matching ``file_glob``).

    ``folder`` may also be a table, whether it is one file or a folder of part files. As
    those aren't in order of arrival, take a table with ``files_per_trigger`` None: all
    that has arrived is then one batch.
    """
    reader = spark.readStream.schema(LANDED_FEED).option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def apply_feed_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Upsert one micro-batch of landed rows into bronze; the same rows again change nothing."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ingest.ingest_landed(wh, batch)
    finally:
        batch.unpersist()


def run_feed_stream(spark: SparkSession, wh: Warehouse, source: DataFrame,
                    checkpoint: str, on_batch=None) -> None:
    """Process everything available on the stream, then stop."""
    wh.create_layers()

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_feed_batch(wh, batch)
        if on_batch is not None:
            on_batch(batch, batch_id)

    query = (source.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed feed into a fresh keyed event table and return it."""
    from faultline.queries.common import run_warehouse, table_path

    wh = run_warehouse(spark, "stream")
    source = read_landed_stream(spark, table_path(data_dir, "quake_feed"), files_per_trigger=None)
    run_feed_stream(spark, wh, source, stream_checkpoint(spark, wh, "feed"))
    return keyed.event_view(wh.read(*ingest.BRONZE))

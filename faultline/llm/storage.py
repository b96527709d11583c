"""Shared storage between the steps of a job, and joins that suit the size of their smaller side."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A joined side is copied to every executor only up to this many rows of a few numbers each.
BROADCAST_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors see: ``spark.checkpoint.dir``.

    Only a session in one process may go without it; it then gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("spark.checkpoint.dir is not set; the cluster must name a shared folder")
    root = tempfile.mkdtemp(prefix="faultline-shared-")
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows as Parquet in the shared folder and read them again.

    Later steps then depend on files, not on executors, and don't compute the rows anew.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_text(docs: DataFrame) -> DataFrame:
    """Let Python tasks take rows in batches of 1000, as texts can be long; returns ``docs``."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``limit`` rows.

    A larger one is left to a shuffled join.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df

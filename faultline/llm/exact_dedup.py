"""Exact duplicates through an extendible-hash index kept as files in shared storage.

The index has an entry for each distinct text: its 64-bit key, its digest, the id that stays and the
number of copies. The leading bits of the key choose an entry's bucket. The directory starts with one
bucket and doubles, taking one more bit each time, wherever a bucket holds more entries than its
capacity. One task writes a bucket, sorted by key, so each owns a range of keys. Different texts with
the same key stay apart, chained under that key, because building compares the texts byte by byte.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.llm.storage import stored

# Entries that a bucket may hold before it is split.
BUCKET_CAPACITY = 500_000
# The directory has at most 2**16 slots, so it can be sent to every task.
MAX_DEPTH = 16


def fold_case(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null becomes the empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def directory(entries: DataFrame, capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> DataFrame:
    """For each slot of the fully doubled directory, its bucket (``slot``, ``bucket``, ``depth``).

    A bucket of depth d holds all keys that share d leading bits and is named by its first slot.
    """
    slots = entries.groupBy(_slot(max_depth).alias("slot")).agg(F.count("*").alias("load"))
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)"))
    loads = depths.groupBy("depth", "bucket").agg(F.sum("load").alias("load"),
                                                  F.collect_list("slot").alias("slots"))
    fits = loads.filter((F.col("load") <= capacity) | (F.col("depth") == max_depth))
    return (fits.select(F.explode("slots").alias("slot"), "bucket", "depth")
            .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b"))
            .select("slot", "b.bucket", "b.depth"))


def _slot(max_depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - max_depth).cast("int")


def build_index(docs: DataFrame, capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """Index every distinct text of ``docs`` (``doc_id``, ``text``) in shared files.

    Copies are reduced inside each input task before the shuffle, so a text that makes up a third of
    all rows arrives as one row per task.
    """
    entries = (docs.select("doc_id", fold_case(F.col("text")).alias("folded"))
               .groupBy(F.xxhash64("folded").alias("key"), "folded")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("key", F.sha2("folded", 256).alias("text_sha256"), "keep_id", "group_size"))
    entries = stored(entries, "dedup-entries")
    buckets = F.broadcast(directory(entries, capacity))
    index = (entries.withColumn("slot", _slot(MAX_DEPTH)).join(buckets, "slot").drop("slot")
             .repartition("bucket").sortWithinPartitions("bucket", "key"))
    return stored(index, "dedup-index")


def find_copies(docs: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Say for each row of ``docs`` which document stands for its text.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The largest
    ``doc_id`` of equal texts stays; a null id stays only where no copy has an id. Returns one row per
    input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Rows that repeat
    both id and text are all marked as kept. Other columns are ignored; no rows give no rows.
    """
    index = build_index(docs) if index is None else index
    rows = docs.select("doc_id", fold_case(F.col("text")).alias("folded")).select(
        "doc_id", F.xxhash64("folded").alias("key"), F.sha2("folded", 256).alias("text_sha256"))
    return rows.join(index, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")

"""Find rows that look like an anchor's positives but have another label, to train embeddings with.

Each positive allows negatives within a window of scores below its own. The windows of one anchor overlap, so
none is searched by itself. Their upper limits split all scores into slots that don't overlap, and every task
keeps only the best rows of each slot. What a window wants is then among the best of its own slot and the
slots below it.

Anchors meet all other rows in blocks of bounded size, one task for each two blocks. A task returns a few rows
for each anchor, however many score alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.llm.storage import stored
from faultline.llm.vectors import finite, matrix, scaled, width

# Rows and anchors that one task compares.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 2048
# Anchors that it compares at a time.
ANCHORS = 128
_NONE = np.iinfo(np.int64).min


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``."""
    greatest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if greatest < 1 << 53:  # doubles hold every such sum
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and row of the ``count`` greatest scores of each anchor; of equal scores, the smallest ids.

    Rows come in the order of their ids. Scores of ``_NONE`` take no part.
    """
    at = max(scores.shape[1] - count, 0)
    least = np.partition(scores, at, axis=1)[:, at:at + 1]
    above = scores > least
    level = (scores == least) & (least > _NONE)
    room = count - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (level & (np.cumsum(level, axis=1) <= room)))


def _by_blocks(rows: DataFrame, anchors: DataFrame, compare: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]],
               schema: str) -> DataFrame:
    """Call ``compare`` with each block of anchors and each block of rows, and gather what it yields."""
    row_blocks = max(-(-rows.count() // BLOCK_ROWS), 1)
    anchor_blocks = max(-(-anchors.count() // BLOCK_ANCHORS), 1)

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int")
    left = anchors.withColumn("anchor_block", own(anchor_blocks)).withColumn("row_block", every(row_blocks))
    right = rows.withColumn("row_block", own(row_blocks)).withColumn("anchor_block", every(anchor_blocks))
    keys = ["anchor_block", "row_block"]

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(compare(left, right.sort_by("id"))) if left.num_rows and right.num_rows else []
        return pa.Table.from_batches(found, pa.schema([(f.strip().split()[0], pa.int64()) for f in schema.split(",")]))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compared, schema)


def _positives(rows: DataFrame, anchors: DataFrame, columns: int, count: int) -> DataFrame:
    """``anchor``, ``slot`` (from 1), ``positive_id`` and ``positive_score`` of each anchor's best rows of its label."""
    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels, others = right["id"].to_numpy(), right["label"].to_numpy(), matrix(right["vector"], columns)
        for first in range(0, left.num_rows, ANCHORS):
            part = left.slice(first, ANCHORS)
            scores = _products(matrix(part["vector"], columns), others)
            anchor = part["id"].to_numpy()
            scores[(part["label"].to_numpy()[:, None] != labels) | (anchor[:, None] == ids)] = _NONE
            i, j = _best(scores, ids, count)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[i]), pa.array(ids[j]), pa.array(scores[i, j])],
                                             ["anchor", "positive_id", "positive_score"])
    found = _by_blocks(rows, anchors, compare, "anchor long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("slot", F.row_number().over(order)).filter(F.col("slot") <= count)


def _slots(rows: DataFrame, anchors: DataFrame, columns: int, count: int, low: int, high: int) -> DataFrame:
    """``anchor``, ``slot``, ``negative_id`` and ``negative_score``: the best rows of another label in each slot.

    ``anchors`` have ``limits``, the scores of their positives in descending order. A score is in slot k when it
    is within the upper limits of the first k positives and above those of the others.
    """
    def compare(left: pa.Table, right: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, labels, others = right["id"].to_numpy(), right["label"].to_numpy(), matrix(right["vector"], columns)
        for first in range(0, left.num_rows, ANCHORS):
            part = left.slice(first, ANCHORS)
            scores = _products(matrix(part["vector"], columns), others)
            anchor, lengths = part["id"].to_numpy(), np.diff(part["limits"].combine_chunks().offsets.to_numpy())
            limits = matrix(part["limits"], int(lengths.max()))
            least = np.where(np.arange(limits.shape[1]) < lengths[:, None], limits, np.iinfo(np.int64).max).min(axis=1)
            scores[(part["label"].to_numpy()[:, None] == labels) | (100 * scores < low * least[:, None])] = _NONE
            slot = np.zeros(scores.shape, np.int8)
            for k in range(limits.shape[1]):
                slot += (k < lengths[:, None]) & (100 * np.maximum(scores, _NONE // 100) <= high * limits[:, k:k + 1])
            for k in range(1, limits.shape[1] + 1):
                i, j = _best(np.where(slot == k, scores, _NONE), ids, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[i]), pa.array(np.full(len(i), k)), pa.array(ids[j]), pa.array(scores[i, j])],
                    ["anchor", "slot", "negative_id", "negative_score"])
    found = _by_blocks(rows, anchors, compare, "anchor long, slot long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= count).drop("n")


def mine(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector_column: str = "embedding",
         label_column: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         factor: int = 256) -> DataFrame:
    """Hard negatives for the rows that the condition ``anchors`` picks.

    A score is the inner product of two vectors whose components x became floor(``factor`` * x). An anchor's
    positives are the ``positives`` best other rows of its label. For each, the best ``negatives`` rows of other
    labels are returned whose score is from ``low`` to ``high`` % of the positive's. Higher scores come
    first, and of equal ones the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id, a label or a vector of finite numbers take no part. Rows that repeat
    take places of their own, but are never a partner of their own id; as an anchor an id counts once, by its
    smallest label and vector. A shorter vector goes on with zeros, other columns are ignored, and
    no rows give no rows. Ids and labels are whole numbers.
    """
    kept = vectors.filter(finite(F.col(vector_column)) & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    rows = stored(kept.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                              scaled(F.col(vector_column), factor).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
                              F.monotonically_increasing_id().alias("place")), "negatives-rows")
    columns = width(rows, "vector")
    first = F.min(F.struct("label", "vector", "place")).alias("row")
    chosen = stored(rows.filter("is_anchor").groupBy("id").agg(first).select("id", "row.*"), "negatives-anchors")
    rows = rows.drop("is_anchor")
    found = stored(_positives(rows, chosen, columns, positives), "negatives-positives")
    limits = found.groupBy("anchor").agg(F.sort_array(F.collect_list("positive_score"), asc=False).alias("limits"))
    limited = stored(chosen.join(limits.withColumnRenamed("anchor", "id"), "id"), "negatives-limits")
    slots = _slots(rows, limited, columns, negatives, low, high)
    # A window takes the best of its own slot and of all below, until it has enough.
    within = (found.join(slots.withColumnRenamed("slot", "own_slot"), "anchor").filter("own_slot >= slot")
              .filter(low * F.col("positive_score") <= 100 * F.col("negative_score")))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("negative_score"), "negative_id")
    return within.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Which windows hold a moment, without comparing every moment with every window.

A window is cut into aligned time slots of 16 ** level microseconds, as few as make it up. A moment lies in one
slot of each level, so the windows around it are found by equal keys, and what is asked of them (the latest, say)
can be worked out once for each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 4
LEVELS = 14  # the widest slot lasts 142 years
SLOT = ["level", "slot"]
_BIN_MICROS = 30 * 86400 * 1_000_000


def _slots(first: Column, end: Column, level: int) -> Column:
    """Slots ``first`` to ``end`` (exclusive) of a level."""
    numbers = F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("slot")))


def window_slots(start: Column, end: Column) -> Column:
    """The slots that make up the window from ``start`` to ``end`` (exclusive); none if it is empty or reversed."""
    start, end = F.unix_micros(start), F.unix_micros(end)
    found = []
    for level in range(LEVELS):
        first, stop = (F.shiftright(t, level * BITS) for t in (start + ((1 << level * BITS) - 1), end))
        if level == LEVELS - 1:
            found.append(_slots(first, stop, level))
            break
        # What wider slots make up is left to them.
        wide = (level + 1) * BITS
        low, high = (F.shiftleft(F.shiftright(t, wide), BITS) for t in (start + ((1 << wide) - 1), end))
        found += [_slots(first, F.when(low < high, low).otherwise(stop), level),
                  _slots(F.when(low < high, high).otherwise(stop), stop, level)]
    return F.when(start < end, F.concat(*found))


def moment_slots(micros: Column) -> Column:
    """The slot of every level that holds a moment."""
    return F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(micros, k * BITS).alias("slot")) for k in range(LEVELS)])


def latest_cover(windows: DataFrame, extent: DataFrame) -> DataFrame:
    """For each stretch of time, the window that was asked for last among those that hold it.

    ``windows`` has window_start, window_end, requested_at and response_id; the greater id wins a tie. The stretches
    run from the least start to the greatest end in ``extent``, whose windows may cover nothing. Empty and reversed
    windows don't count. Returns start_time, end_time (exclusive), response_id and requested_at, both NULL
    where nothing covers the stretch; neighbours differ.
    """
    extent = extent.filter("window_start < window_end")
    first, last = extent.agg(F.unix_micros(F.min("window_start")), F.unix_micros(F.max("window_end"))).first()
    latest = windows.select(F.inline(window_slots(F.col("window_start"), F.col("window_end"))),
                            F.struct("requested_at", "response_id").alias("asked")).groupBy(SLOT).agg(F.max("asked").alias("asked"))
    # What applies can change only where a window starts or ends: compare the moments on both sides.
    cuts = extent.select(F.explode(F.array(F.unix_micros("window_start"), F.unix_micros("window_end"))).alias("cut")).distinct()
    sides = cuts.select("cut", F.explode(F.array(F.lit(1), F.lit(0))).alias("back"))
    asked = sides.select("cut", "back", F.inline(moment_slots(F.col("cut") - F.col("back")))).join(latest, SLOT, "left")
    changes = asked.groupBy("cut").agg(F.max(F.when(F.col("back") == 1, F.col("asked"))).alias("before"),
                                       F.max(F.when(F.col("back") == 0, F.col("asked"))).alias("now"))
    starts = changes.filter((F.col("cut") < F.lit(last)) & ((F.col("cut") == F.lit(first)) | ~F.col("before").eqNullSafe(F.col("now"))))
    return _until_next(starts, last).select(
        F.timestamp_micros("cut").alias("start_time"), F.timestamp_micros("next").alias("end_time"), "now.response_id", "now.requested_at")


def _until_next(starts: DataFrame, last: int | None) -> DataFrame:
    """Add the ``next`` start, or ``last``: within its month, else the first one of the next month that has any."""
    binned = starts.withColumn("bin", F.floor(F.col("cut") / _BIN_MICROS))
    months = binned.groupBy("bin").agg(F.min("cut").alias("first")).withColumn(
        "following", F.lead("first").over(Window.orderBy("bin"))).drop("first")  # one row for each month
    return binned.withColumn("next", F.lead("cut").over(Window.partitionBy("bin").orderBy("cut"))).join(months, "bin").withColumn(
        "next", F.coalesce("next", "following", F.lit(last)))

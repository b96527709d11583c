"""Data tests: not-null, uniqueness and write gates.

Each check is one aggregation over the table (a partial and a final hash
aggregate); only the one-row summary ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.sources.warehouse import PublishRejected


def not_null_report(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: table_name, column_name, rows, nulls, passed."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                           for i, c in enumerate(columns)])
    return (df.agg(*aggs).select("rows", F.inline(per_column))
            .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls",
                    (F.col("nulls") == 0).alias("passed")))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null key values that occur on more than one row, with their count."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.filter(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))


def key_gate_summary(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """One row: rows, null_keys, repeated_keys, null_required, passes.

    ``repeated_keys`` counts distinct non-null key values found on more than
    one row; ``null_required`` counts rows with a null in any required column.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]) \
        if required else F.lit(False)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"),
                                  F.count_if(missing).alias("nr"))
    summary = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("bigint").alias("repeated_keys"),
        F.coalesce(F.sum("nr"), F.lit(0)).cast("bigint").alias("null_required"))
    return summary.withColumn(
        "passes", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)
        & (F.col("null_required") == 0))


def enforce(summary: DataFrame, what: str) -> None:
    """Raise PublishRejected unless the one-row summary passes."""
    row = summary.first()
    if row is None or not row["passes"]:
        raise PublishRejected(f"{what} failed its write gate: {row.asDict() if row else 'no rows'}")


def enforce_report(report: DataFrame, what: str) -> None:
    """Raise unless every row of a not-null report passed."""
    failed = report.filter(~F.col("passed")).collect()
    if failed:
        raise PublishRejected(f"{what}: data tests failed: {[r.asDict() for r in failed]}")

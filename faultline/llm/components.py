"""Connected components of a graph that doesn't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.storage import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the long columns ``a`` and ``b`` of ``links``.

    Every node takes the smallest label among its neighbours and then that label's own label, until
    nothing changes. The second step halves long chains, so few rounds are needed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component"))
                    .select("node", "component"), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        roots = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        new = stored(lower.join(roots, "next").select(
            "node", F.least("next", "root").alias("next"), "component"), "labels")
        changed = new.filter("next < component").limit(1).count()
        labels = new.select("node", F.col("next").alias("component"))
        if not changed:
            return labels

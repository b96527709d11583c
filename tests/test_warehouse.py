"""Versioned publishing: readers see whole versions only."""

from __future__ import annotations

import pytest

from faultline.sources.warehouse import PublishRejected, Warehouse


def test_versions_and_gate(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir, catalog=True)
    wh.create_layers()
    wh.publish(spark.range(3), "silver", "t")
    wh.publish(spark.range(5), "silver", "t")
    assert wh.versions("silver", "t") == [1, 2] and wh.read("silver", "t").count() == 5

    def refuse(df):
        raise PublishRejected("no")

    with pytest.raises(PublishRejected):
        wh.publish(spark.range(7), "silver", "t", gate=refuse)
    assert wh.read("silver", "t").count() == 5
    assert spark.table("silver.t").count() == 5
    wh.create_if_absent("gold", "empty", spark.range(0).schema)
    assert wh.read("gold", "empty").count() == 0


def test_only_a_named_warehouse_publishes_by_name(spark, scratch_dir):
    named = Warehouse(spark, f"{scratch_dir}/named", catalog=True)
    named.publish(spark.range(3), "gold", "shared")
    named.publish_view("gold", "evens", "SELECT * FROM gold.shared WHERE id % 2 = 0")
    Warehouse(spark, f"{scratch_dir}/other").publish(spark.range(9), "gold", "shared")
    assert spark.table("gold.shared").count() == 3
    named.publish(spark.range(5), "gold", "shared")
    assert spark.table("gold.shared").count() == 5 and spark.table("gold.evens").count() == 3

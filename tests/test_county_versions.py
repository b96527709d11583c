"""Counties are replaced as a whole: no table ever rests on a mix of two versions."""

from __future__ import annotations

import os

import pytest

from faultline.plans import boundaries as plan
from faultline.plans import ingest, refresh
from faultline.queries import scores
from faultline.sources.warehouse import Warehouse
from tests.oracle import spark_rows
from tests.rows import landed, point, props, shapes, square, ts

AS_OF = ts("2024-01-21T00:00:00")


def _files(spark):
    def county(i, file, code, ring):
        return i, file, None, {"STATEFP": "01", "COUNTYFP": code, "NAME": code}, "Polygon", [[ring]]
    return shapes(spark, [county(1, "old.zip", "001", square(0.0, 0.0, 2.0, 1.0)),
                          county(2, "new.zip", "002", square(0.0, 0.0, 1.0, 1.0)), county(3, "new.zip", "003", square(1.0, 0.0, 2.0, 1.0))])


def _warehouse(spark, folder, file):
    wh = Warehouse(spark, folder)
    plan.load_county_boundaries(wh, _files(spark), file)
    ingest.ingest_landed(wh, landed(spark, [(1, "2024-01-20T00:00:00", 0, "a", props(), point([0.5, 0.5])),
                                            (1, "2024-01-20T00:00:00", 1, "b", props(), point([1.5, 0.5]))]))
    return wh


@pytest.mark.parametrize("step", ["publish_cells", "publish_silver", "publish_scores"])
def test_a_stopped_replacement_mixes_nothing(spark, scratch_dir, monkeypatch, step):
    wh = _warehouse(spark, f"{scratch_dir}/running", "old.zip")
    old = spark_rows(refresh.refresh_scores(wh, AS_OF))
    want = spark_rows(refresh.refresh_scores(_warehouse(spark, f"{scratch_dir}/fresh", "new.zip"), AS_OF))

    def stop(*_args, **_kwargs):
        raise KeyboardInterrupt
    with monkeypatch.context() as patched:
        patched.setattr(plan if step == "publish_cells" else refresh, step, stop)
        with pytest.raises(KeyboardInterrupt):
            plan.load_county_boundaries(wh, _files(spark), "new.zip")
            refresh.refresh_scores(wh, AS_OF)
    assert spark_rows(wh.read(*refresh.GOLD_RISK)) == old
    # An update of single events notices that the counties are others.
    touched = spark.createDataFrame([("a",)], "quake_id string")
    silver = refresh.refresh_silver_incremental(wh, touched)
    assert sorted((r.quake_id, r.county_fips) for r in silver.collect()) == [("a", "01002"), ("b", "01003")]
    assert spark_rows(refresh.refresh_scores(wh, AS_OF)) == want


def test_replacing_counties_equals_a_fresh_start(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = scores.replace_county_boundaries(spark, folder)
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(scores, "MAIN_FILE", "counties_east.shp")
        want = scores.refresh_county_scores(spark, folder)
    assert spark_rows(got.drop("events")) == spark_rows(want)
    assert got.agg({"events": "sum"}).first()[0] > 0

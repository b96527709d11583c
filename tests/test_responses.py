"""Saved feed responses: usable bodies, feature validation, request slices, ingest."""

from __future__ import annotations

import json

from faultline.operators import responses
from faultline.plans import ingest
from faultline.sources.warehouse import Warehouse
from tests.rows import responses as saved

# Made-up feed bodies for the tests.
GOOD = {"type": "Feature", "id": "ev1", "properties": {"mag": 2.5, "place": "Ridge", "time": 1705449600123},
        "geometry": {"type": "Point", "coordinates": [-120.5, 36.25, 7.5]}}


def _feature(**change):
    f = json.loads(json.dumps(GOOD))
    for k, v in change.items():
        if k == "coords":
            f["geometry"]["coordinates"] = v
        elif k in ("time", "mag"):
            f["properties"][k] = v
        else:
            f[k] = v
    return f


def _body(features):
    return json.dumps({"type": "FeatureCollection", "features": features})


def test_bodies_and_validation(spark):
    dup_mag = _body([_feature(id="dup")]).replace('"mag": 2.5', '"mag": 1.0, "mag": 3.5')
    rows = [(1, "2024-01-20T00:00:00", 200, _body([
                _feature(), _feature(id=None), None, _feature(coords=["1.5", 2, 3]),
                _feature(id="abc", coords=["abc", 2]), _feature(id="two", coords=[1, 2]),
                _feature(id="t", time=None), _feature(id="g", geometry=None)])),
            (2, "2024-01-20T01:00:00", 503, "<html>503</html>"),
            (3, "2024-01-20T02:00:00", 200, '{"type":"FeatureCollection","features":[{"id":'),
            (4, "2024-01-20T03:00:00", 200, '{"type":"FeatureCollection"}'),
            (5, "2024-01-20T04:00:00", 200, '{"features": null}'),
            (6, "2024-01-20T05:00:00", None, None),
            (7, "2024-01-20T06:00:00", 200, dup_mag)]
    df = saved(spark, rows)
    audit = {r.response_id: (r.ok, r.features, r.valid, r.skipped)
             for r in responses.audit(df).collect()}
    assert audit == {1: (True, 8, 3, 5), 2: (False, 0, 0, 0), 3: (False, 0, 0, 0),
                     4: (False, 0, 0, 0), 5: (False, 0, 0, 0), 6: (False, 0, 0, 0),
                     7: (True, 1, 1, 0)}
    docs = responses.explode_documents(df).filter("response_id = 1").orderBy("position").collect()
    assert [d.position for d in docs] == list(range(8)) and docs[2].feature is None
    rows_ = {r.quake_id: r for r in responses.arrival_rows(df).collect()}
    assert rows_["ev1"].lon == 1.5 and rows_["two"].depth_km is None
    assert rows_["dup"].mag == 3.5


def test_request_slices(spark):
    df = saved(spark, [(1, "2024-01-20T00:00:00", 200, None)])
    got = [(r.slice_no, r.starttime, r.endtime) for r in
           responses.request_slices(df, 20).orderBy("slice_no").collect()]
    assert got == [(0, "2024-01-01T00:00:00Z", "2024-01-01T20:00:00Z"),
                   (1, "2024-01-01T20:00:00Z", "2024-01-02T16:00:00Z"),
                   (2, "2024-01-02T16:00:00Z", "2024-01-03T00:00:00Z")]
    micro = spark.sql("SELECT 1L AS response_id, 0.0 AS min_magnitude, "
                      "TIMESTAMP'2024-01-01 00:00:00.5' AS window_start, "
                      "TIMESTAMP'2024-01-01 00:00:00.5' AS window_end")
    assert responses.request_slices(micro).count() == 0
    frac = spark.sql("SELECT 1L AS response_id, 0.0 AS min_magnitude, "
                     "TIMESTAMP'2024-01-01 00:00:00.25' AS window_start, "
                     "TIMESTAMP'2024-01-01 03:00:00' AS window_end")
    r = responses.request_slices(frac).first()
    assert (r.starttime, r.endtime) == ("2024-01-01T00:00:00.250000Z", "2024-01-01T03:00:00Z")


def test_ingest_later_response_wins(spark, scratch_dir):
    df = saved(spark, [(2, "2024-01-21T00:00:00", 200, _body([_feature(mag=4.0)])),
                       (1, "2024-01-20T00:00:00", 200, _body([_feature(mag=3.0), _feature(mag=1.0)]))])
    wh = Warehouse(spark, scratch_dir)
    row = ingest.ingest_responses(wh, df).first()
    assert row.mag == 4.0 and row.ingested_at.day == 20 and row.updated_at.day == 21
    assert json.loads(row.raw)["properties"]["mag"] == 4.0


def test_strict_bodies_and_times(spark):
    text = json.dumps(json.dumps(GOOD))
    bodies = ['{"features": []} x', "{'features': []}", '{"features": []}{"features": []}', '[{"features": []}]', '{"features": {}}',
              '{"features": ["abc", 1, ' + text + "]}",
              _body([_feature(id="f", time=1.5)]).replace("1.5", "1705449600123.0"),
              _body([_feature(id="e", time=1.5)]).replace("1.5", "1.7e12"), _body([_feature(id="w", time="soon")])]
    df = saved(spark, [(i, "2024-01-20T00:00:00", 200, b) for i, b in enumerate(bodies)])
    assert [(r.ok, r.features, r.valid) for r in responses.audit(df).orderBy("response_id").collect()] == [
        (False, 0, 0)] * 5 + [(True, 3, 0), (True, 1, 1), (True, 1, 1), (True, 1, 1)]
    docs = [r.feature for r in responses.explode_documents(df).filter("response_id = 5").orderBy("position").collect()]
    assert docs == ['"abc"', "1", text]
    times = {r.quake_id: r.time_utc.timestamp() for r in responses.arrival_rows(df).collect()}
    assert set(times) == {"f", "e"}

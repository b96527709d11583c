"""Validation and typing of landed features."""

from __future__ import annotations

from faultline.operators import feed_parse
from tests.rows import landed, point, props

T1 = "2024-01-20T00:00:00"


def test_validation_rules(spark):
    rows = [
        (1, T1, 0, "ev1", props(), point([-120.5, 36.25, 7.5])),          # kept
        (1, T1, 1, None, props(), point([1.0, 2.0, 3.0])),                 # missing_id
        (1, T1, 2, "ev2", props(time=None), point([1.0, 2.0, 3.0])),        # missing_time
        (1, T1, 3, "ev3", None, point([1.0, 2.0, 3.0])),                    # missing_properties
        (1, T1, 4, "ev4", props(), None),                                   # missing_geometry
        (1, T1, 5, "ev5", props(), point([])),                              # missing_coordinates
        (1, T1, 6, "ev6", props(), point([1.0])),                           # missing_coordinates
        (1, T1, 7, "ev7", props(), point([None, 2.0, 3.0])),                # missing_coordinates
        (1, T1, 8, "ev8", props(mag=None, place=None), point([1.0, 2.0, None])),  # kept
        (1, T1, 9, "", props(time=0), point([0.0, 0.0, 0.0])),              # kept: empty id, time 0
        (1, T1, 10, "ev10", props(), point([1.0, 2.0])),                    # kept, no depth
        (1, T1, 11, "ev11", props(mag=float("nan")), point([1.0, 2.0, 3.0])),  # kept, NaN mag
    ]
    feed = landed(spark, rows)
    reasons = {r.line_no: r.reason for r in feed_parse.feed_rejects(feed).collect()}
    assert reasons == {1: "missing_id", 2: "missing_time", 3: "missing_properties",
                       4: "missing_geometry", 5: "missing_coordinates", 6: "missing_coordinates",
                       7: "missing_coordinates"}
    parsed = {r.line_no: r for r in feed_parse.parse_features(feed).collect()}
    assert sorted(parsed) == [0, 8, 9, 10, 11]
    first = parsed[0]
    assert first.quake_id == "ev1" and first.lon == -120.5 and first.lat == 36.25
    assert first.depth_km == 7.5 and first.mag == 2.5
    # 1705449600123 ms is 2024-01-17 00:00:00.123 UTC
    assert first.time_utc.isoformat().startswith("2024-01-17T00:00:00.123")
    assert parsed[8].mag is None and parsed[8].place is None and parsed[8].depth_km is None
    assert parsed[9].quake_id == "" and parsed[9].time_utc.year == 1970
    assert parsed[10].depth_km is None
    assert parsed[11].mag != parsed[11].mag


def test_counts_and_repeats(spark):
    rows = [(1, T1, 0, "a", props(), point([1.0, 2.0])),
            (1, T1, 1, "a", props(), point([1.0, 2.0])),
            (1, T1, 1, "a", props(), point([1.0, 2.0])),        # exact copy of a line
            (1, T1, 2, None, props(), point([1.0, 2.0])),
            (2, T1, 0, "a", props(), point([1.0, 2.0]))]
    feed = landed(spark, rows)
    counts = {r.fetch_id: r.asDict() for r in feed_parse.ingest_counts(feed).collect()}
    assert counts[1] == {"fetch_id": 1, "fetched": 4, "parsed": 3, "skipped": 1, "upserted": 3}
    assert counts[2]["fetched"] == 1 and counts[2]["skipped"] == 0
    repeated = [r.asDict() for r in feed_parse.repeated_ids_per_fetch(feed).collect()]
    assert repeated == [{"fetch_id": 1, "quake_id": "a", "n": 3}]

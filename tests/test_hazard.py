"""Quakes near counties and aftershock links: against SQL, and brute force at the ends of the map."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from faultline.operators import aftershocks, nearby, spatial
from faultline.queries import hazard
from tests.oracle import assert_same, duck
from tests.rows import ts


@pytest.mark.parametrize("query,sql", [(hazard.nearby_quakes_by_county, hazard.NEARBY_QUAKES_SQL),
                                       (hazard.link_aftershocks, hazard.AFTERSHOCKS_SQL)], ids=["nearby", "aftershocks"])
def test_query_matches_sql(spark, data_root, query, sql):
    d = os.path.join(data_root, "sf0.01")
    assert_same(query(spark, d), duck(sql, d))


def _great_circle(a, b):
    (x, y), (u, v) = [(math.radians(p[0]), math.radians(p[1])) for p in (a, b)]
    h = math.sin((v - y) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((u - x) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def _main(event, events):
    i, t, m, lon, lat = event
    fits = []
    for j, s, big, x, y in events:
        days = 10 ** (0.032 * big + 2.7389 if big >= 6.5 else 0.5409 * big - 0.547)
        if (big > m and 0 < (t - s).total_seconds() <= days * 86400
                and _great_circle((lon, lat), (x, y)) <= 10 ** (0.1238 * big + 0.983)):
            fits.append((-big, s, j))
    return min(fits)[2] if fits else None


def test_aftershocks_at_the_ends_of_the_map(spark):
    """Made-up events at the poles, across longitude 180, with ties, negative and very great magnitudes."""
    rng = random.Random(4)
    events = []
    for i in range(900):
        lon, lat = rng.choice([(180, 10), (-180, 10), (0, 89.8), (90, -89.9), (20, 50), (359.9, 0)])
        events.append((f"e{i}", ts("2025-01-01T00:00:00") + dt.timedelta(seconds=rng.randrange(90 * 86400)),
                       rng.choice([-1.5, 0.0, 1.2, 2.5, 3.1, 4.0, 4.0, 6.5, 9.7]) if rng.random() < 0.9 else 0.4,
                       max(-180.0, min(360.0, lon + rng.gauss(0, 0.4))), max(-90.0, min(90.0, lat + rng.gauss(0, 0.4)))))
    df = spark.createDataFrame(events + [("none", events[0][1], None, 0.0, 0.0), ("nan", events[0][1], math.nan, 0.0, 0.0)],
                               "quake_id string, time_utc timestamp, mag double, lon double, lat double")
    got = {r.quake_id: r.main_id for r in aftershocks.link(df, lambda found, name: found).collect()}
    assert got == {e[0]: _main(e, events) for e in events}
    assert 100 < sum(m is not None for m in got.values()) < 900
    assert aftershocks.link(df.limit(0), lambda found, name: found).collect() == []


def _planar(lon, lat, square):
    narrow, best = math.cos(math.radians(lat)), math.inf
    for (x1, y1), (x2, y2) in zip(square, square[1:]):
        for turn in (-360, 0, 360):
            steps = ((x1 + turn - lon + s / 2000 * (x2 - x1), y1 - lat + s / 2000 * (y2 - y1)) for s in range(2001))
            best = min(best, min(111.195 * math.hypot(x * narrow, y) for x, y in steps))
    return best


def test_nearby_at_the_ends_of_the_map(spark):
    """A county that ends at longitude 180, one far north and one wider than the search, each with events around it."""
    def square(x, y, w, h):
        return [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]
    rings = {"00001": square(179.0, 51.0, 1.0, 1.0), "00002": square(-20.0, 85.0, 5.0, 1.0), "00003": square(10.0, 0.0, 8.0, 8.0)}
    counties = spark.createDataFrame([(k, k, "00", [[[list(map(float, p)) for p in v]]]) for k, v in rings.items()],
                                     "county_fips string, county_name string, state_fips string, geom array<array<array<array<double>>>>")
    rng = random.Random(2)
    events = [(f"{k}-{i}", v[0][0] + rng.uniform(-3, 9), v[0][1] + rng.uniform(-1, 2)) for k, v in rings.items() for i in range(80)]
    events = [(i, x - 360 if x > 180 else x, y) for i, x, y in events] + [("middle", 14.0, 4.0)]
    cells = spatial.county_cells(counties)
    near = nearby.near_counties(spark.createDataFrame(events, "quake_id string, lon double, lat double"), counties, cells, 60.0)
    got = {(r.quake_id, r.county_fips): r.km for r in near.collect()}
    for i, lon, lat in events:
        for k, ring in rings.items():
            inside = any(ring[0][0] <= lon + t <= ring[2][0] for t in (-360, 0, 360)) and ring[0][1] <= lat <= ring[2][1]
            km = 0.0 if inside else _planar(lon, lat, ring)
            if abs(km - 60) > 0.1:
                assert ((i, k) in got) == (km < 60) and abs(got.get((i, k), km) - km) < 0.1, (i, k, km)
    assert got["middle", "00003"] == 0.0
    counted = {r.county_fips: r.quakes_near for r in nearby.count_near(near, counties).collect()}
    assert counted == {k: sum(c == k for _, c in got) for k in rings}

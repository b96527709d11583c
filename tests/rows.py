"""Small hand-built inputs for the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from faultline.schemas import FEED_RESPONSES, LANDED_FEED, SHAPE_RECORDS

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def props(mag=2.5, place="Test Ridge", time=1705449600123, updated=None, net="ev"):
    return {"mag": mag, "place": place, "time": time, "updated": updated, "tz": None, "felt": None,
            "alert": None, "status": "reviewed", "tsunami": 0, "sig": 1, "net": net, "code": None,
            "ids": None, "sources": None, "types": None, "nst": None, "dmin": None, "rms": None,
            "gap": None, "magType": "ml", "type": "earthquake", "title": None}


def point(coords):
    return {"type": "Point", "coordinates": coords}


def landed(spark, rows):
    """rows: (fetch_id, fetched_at, line_no, id, properties, geometry)."""
    full = [(f, ts(at), ts("2024-01-01T00:00:00"), ts("2024-02-01T00:00:00"), line, "Feature",
             i, p, g) for f, at, line, i, p, g in rows]
    return spark.createDataFrame(full, LANDED_FEED)


def responses(spark, rows):
    """rows: (response_id, requested_at, status_code, body)."""
    full = [(r, "quake_feed", ts(at), ts("2024-01-01T00:00:00"), ts("2024-01-03T00:00:00"), 0.0, s, b)
            for r, at, s, b in rows]
    return spark.createDataFrame(full, FEED_RESPONSES)


def shapes(spark, rows):
    """rows: (shape_id, source_file, crs, attributes, geom_type, coordinates)."""
    return spark.createDataFrame(rows, SHAPE_RECORDS)


def square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]

"""A stand-in feed for the tests: one event an hour, no network (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json


def hourly(params: dict) -> tuple[int, str]:
    """The newest events of a slice, at most ``limit``."""
    start, end = (dt.datetime.fromisoformat(params[k].replace("Z", "+00:00")) for k in ("starttime", "endtime"))
    hour, features = start.replace(minute=30, second=0, microsecond=0), []
    while hour <= end:
        if hour >= start:
            features.insert(0, {"type": "Feature", "id": f"ev{hour:%d%H}",
                                "properties": {"mag": 3.0, "place": "Made-up Ridge", "time": int(hour.timestamp() * 1000)},
                                "geometry": {"type": "Point", "coordinates": [-120.0, 36.0, 5.0]}})
        hour += dt.timedelta(hours=1)
    return 200, json.dumps({"type": "FeatureCollection", "features": features[:params["limit"]]})


def failing(params: dict) -> tuple[int, str]:
    return (503, "<html>503 Service Unavailable</html>") if "-03T" in params["starttime"] else hourly(params)

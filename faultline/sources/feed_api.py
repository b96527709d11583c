"""The earthquake feed as a Spark data source: one input partition per request slice.

``spark.read.format("quake_feed_api")`` plans the requested window as time
slices on the driver (a few rows per day of window), and every executor task
fetches its own slice through a transport, so a long backfill is fetched in
parallel instead of in one request. A response that holds as many events as a
request may ask for can lack older ones, so its slice is asked again as two
halves, until no response is full. A request that fails, fails the read. Each
row is one response: its slice, status and body; the body then goes through the
same expansion, validation and upsert as saved responses.

Options: ``start`` and ``end`` (ISO instants, UTC), ``slice_hours`` (default
24), ``min_magnitude`` (default 0.0), ``limit`` (per request, default 20000),
``url`` (default the public FDSN event service) and ``transport``, a
``module:function`` taking the request parameters and returning
``(status_code, body)``; the default issues an HTTP GET with a 60 s timeout.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
from collections.abc import Callable, Iterator
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

DEFAULT_URL = "https://earthquake.usgs.gov/fdsnws/event/1/query"
SCHEMA = ("slice_no int, starttime string, endtime string, min_magnitude double, "
          "status_code int, body string")


def feed_time_text(t: dt.datetime) -> str:
    """'YYYY-MM-DDTHH:MM:SS', '.ffffff' only when there are microseconds, then 'Z'."""
    t = t.astimezone(dt.timezone.utc)
    text = t.strftime("%Y-%m-%dT%H:%M:%S")
    return f"{text}.{t.microsecond:06d}Z" if t.microsecond else f"{text}Z"


def plan_slices(start: dt.datetime, end: dt.datetime, hours: float) -> list[tuple[dt.datetime, dt.datetime]]:
    step = dt.timedelta(hours=hours)
    out, s = [], start
    while s < end:
        out.append((s, min(s + step, end)))
        s += step
    return out


class FeedRequestFailed(RuntimeError):
    """The feed didn't answer a request with a usable body."""


def halves(start: dt.datetime, end: dt.datetime) -> list[tuple[dt.datetime, dt.datetime]]:
    """Two slices that share the midpoint, in whole milliseconds rounded down."""
    millis = (end - start) // dt.timedelta(milliseconds=1)
    middle = start + dt.timedelta(milliseconds=millis // 2)
    return [(start, middle), (middle, end)]


def fetch_whole(transport: Callable[[dict], tuple[int | None, str | None]], params: dict, start: dt.datetime,
                end: dt.datetime) -> Iterator[tuple[str, str, int, str]]:
    """(starttime, endtime, status, body) of the responses that together hold all events of a slice."""
    asked = {**params, "starttime": feed_time_text(start), "endtime": feed_time_text(end)}
    status, body = transport(dict(asked))
    try:
        features = json.loads(body).get("features") or [] if status == 200 and body else None
    except (ValueError, AttributeError):
        features = None
    if features is None:
        raise FeedRequestFailed(f"status {status} for {asked['starttime']} to {asked['endtime']}: {(body or '')[:200]}")
    if len(features) < int(params["limit"]):
        yield asked["starttime"], asked["endtime"], status, body
    elif end - start < dt.timedelta(milliseconds=2):
        raise FeedRequestFailed(f"more than {params['limit']} events at {asked['starttime']}")
    else:
        for half in halves(start, end):
            yield from fetch_whole(transport, params, *half)


def http_transport(params: dict) -> tuple[int | None, str | None]:
    url = params.pop("url")
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=60) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError):
        return None, None


def load_transport(spec: str | None):
    if not spec:
        return http_transport
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class FeedSlice(InputPartition):
    def __init__(self, slice_no: int, starttime: str, endtime: str):
        super().__init__(slice_no)
        self.slice_no = slice_no
        self.starttime = starttime
        self.endtime = endtime


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        start = dt.datetime.fromisoformat(self.options["start"].replace("Z", "+00:00"))
        end = dt.datetime.fromisoformat(self.options["end"].replace("Z", "+00:00"))
        hours = float(self.options.get("slice_hours", 24))
        return [FeedSlice(i, feed_time_text(a), feed_time_text(b))
                for i, (a, b) in enumerate(plan_slices(start, end, hours))]

    def read(self, partition: FeedSlice):
        floor = float(self.options.get("min_magnitude", 0.0))
        params = {"url": self.options.get("url", DEFAULT_URL), "format": "geojson",
                  "minmagnitude": floor, "orderby": "time",
                  "limit": int(self.options.get("limit", 20000))}
        start, end = (dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
                      for t in (partition.starttime, partition.endtime))
        transport = load_transport(self.options.get("transport"))
        for starttime, endtime, status, body in fetch_whole(transport, params, start, end):
            yield (partition.slice_no, starttime, endtime, floor, status, body)


class QuakeFeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "quake_feed_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return FeedReader(dict(self.options))


def register(spark) -> None:
    """Make ``spark.read.format("quake_feed_api")`` available in this session."""
    spark.dataSource.register(QuakeFeedSource)


def as_saved_responses(fetched, requested_at: dt.datetime, source_name: str = "quake_feed"):
    """Fetched slices in the shape of saved responses, ready for ``ingest_responses``.

    Every slice of one read is a batch at ``requested_at``. Responses are numbered by
    the millisecond their slice starts at, so they keep their order.
    """
    from pyspark.sql import functions as F

    def instant(c):
        return F.to_timestamp(F.regexp_replace(F.col(c), "Z$", ""))

    return fetched.select(
        F.unix_millis(instant("starttime")).alias("response_id"), F.lit(source_name).alias("source_name"),
        F.lit(requested_at).cast("timestamp").alias("requested_at"),
        instant("starttime").alias("window_start"), instant("endtime").alias("window_end"),
        "min_magnitude", "status_code", "body")

"""Fetch the feed completely from recorded exchanges.

A run asks for its planned slices. A response that reached the row limit may
lack older events, so its slice is asked again as two halves, level by level,
until no response is full. One failed request fails its whole run and no other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.operators.responses import accept_repeated_keys, object_features, parse_feature_text
from faultline.sources.warehouse import Warehouse

ANSWERS = ("bronze", "feed_answers")
REQUESTS = ("bronze", "feed_requests")
REQUEST = ["run_id", "start_us", "end_us"]
OUTCOME = "run_id bigint, start_us bigint, end_us bigint, status_code int, answered boolean, full boolean"
EVENT_FIELDS = ["time_utc", "mag", "place", "lon", "lat", "depth_km"]


def answers(exchanges: DataFrame) -> DataFrame:
    """Each recorded request with its features (NULL if it failed) and whether the response was full."""
    accept_repeated_keys(exchanges.sparkSession)
    features = F.when(F.col("status_code") == 200, object_features(F.col("body")))
    return exchanges.select(
        "run_id", F.unix_micros(F.to_timestamp("starttime")).alias("start_us"),
        F.unix_micros(F.to_timestamp("endtime")).alias("end_us"), "planned", "row_limit", "status_code",
        features.alias("features")).select(
        "*", F.col("features").isNotNull().alias("answered"),
        F.coalesce(F.size("features") >= F.col("row_limit"), F.lit(False)).alias("full"))


def _halves(full: DataFrame) -> DataFrame:
    """Two requests for each full one; they share the midpoint, in whole milliseconds rounded down."""
    millis = F.floor((F.col("end_us") - F.col("start_us")) / 1000)
    middle = F.col("start_us") + F.floor(millis / 2) * 1000
    return full.select("run_id", F.inline(F.array(
        F.struct(F.col("start_us"), middle.alias("end_us")), F.struct(middle.alias("start_us"), F.col("end_us")))))


def ask(wh: Warehouse, known: DataFrame) -> DataFrame:
    """Every request that the runs make, with its outcome; a request that isn't recorded has none.

    Each turn halves the slices that were full, so there are few turns. A turn's
    requests are logged before the next one begins. A full slice of a millisecond
    can't be halved, and fails the job: its events can't all be fetched.
    """
    outcomes = known.select(*REQUEST, "status_code", "answered", "full")
    asked, turn = known.filter("planned").select(*REQUEST), 0
    while True:
        wh.write_log_batch(asked.distinct().join(outcomes, REQUEST, "left"), *REQUESTS, batch=f"turn-{turn:03d}")
        made = wh.read_log(*REQUESTS, StructType.fromDDL(OUTCOME))
        full = made.filter((F.col("batch") == f"turn-{turn:03d}") & F.col("full"))
        if not full.limit(1).count():
            return made
        least = full.filter("end_us - start_us < 2000").first()
        if least is not None:
            raise ValueError(f"run {least.run_id} has a full response for one millisecond, {least.start_us // 1000} ms after 1970")
        asked, turn = _halves(full), turn + 1


def failed_requests(requests: DataFrame) -> DataFrame:
    """The requests that failed a run: run_id, starttime, endtime and status_code (NULL without an answer)."""
    return requests.filter(~F.coalesce("answered", F.lit(False))).select(
        "run_id", F.timestamp_micros("start_us").alias("starttime"), F.timestamp_micros("end_us").alias("endtime"),
        "status_code")


def fetch_runs(wh: Warehouse, exchanges: DataFrame, *more: str) -> DataFrame:
    """One row per successful run and valid event: run_id, quake_id and the event's fields.

    An event delivered repeatedly counts as in its last response by start time,
    and there as at its last position. ``more`` may ask for its ``feature`` text too.
    """
    wh.create_layers()
    wh.publish(answers(exchanges), *ANSWERS)
    known = wh.read(*ANSWERS)
    requests = ask(wh, known)
    whole = requests.filter("answered AND NOT full").join(failed_requests(requests), "run_id", "left_anti")
    delivered = known.join(whole.select(*REQUEST), REQUEST, "left_semi").select(
        "run_id", "start_us", F.posexplode("features").alias("position", "feature"))
    events = parse_feature_text(delivered).filter("valid AND time_utc IS NOT NULL")
    last = F.max_by(F.struct(*EVENT_FIELDS, *more), F.struct("start_us", "position"))
    return events.groupBy("run_id", "quake_id").agg(last.alias("e")).select("run_id", "quake_id", "e.*")

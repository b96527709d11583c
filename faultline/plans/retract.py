"""Take withdrawn events out of the event table, and out of the scores that rest on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.operators.withdrawn import WITHDRAWN, withdrawn_events
from faultline.plans import ingest, refresh
from faultline.sources.warehouse import Warehouse

RETRACTED = ("bronze", "withdrawn_events")


def retract_withdrawn(wh: Warehouse, feed: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Remove withdrawn events, rebuild counts and scores, and return all events retracted so far.

    They are logged before they are removed, so a run that stops at any point can be repeated. An event that the
    feed delivers once more is stored again by the next ingest.
    """
    events = wh.read(*ingest.BRONZE)
    batch = f"from-v{wh.versions(*ingest.BRONZE)[-1]:06d}"
    wh.write_log_batch(withdrawn_events(events, feed), *RETRACTED, batch=batch)
    logged = wh.read_log(*RETRACTED, StructType.fromDDL(WITHDRAWN))
    gone = logged.filter(F.col("batch") == batch)
    if gone.limit(1).count():
        ingest.replace_events(wh, events.join(gone, "quake_id", "left_anti"))
    # All that were ever retracted, as a run may have stopped before it came to the scores.
    refresh.publish_scores(wh, refresh.refresh_silver_incremental(wh, logged), as_of)
    refresh.run_data_tests(wh)
    return logged.drop("batch")

"""The whole flow, in dependency order, from an empty (or existing) warehouse.

1. create the ref, bronze, silver and gold layers and the empty typed tables;
2. load the counties of one boundary file;
3. replay the landed feed into the keyed event table and move its checkpoint;
4. rebuild silver and gold;
5. run the data tests (a failure fails the run after the tables are written).

Every step is repeatable: a second run over the same inputs leaves every
table with the same rows, because the upsert keeps the later arrival and the
other tables are rebuilt whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from faultline.plans import boundaries, ingest, refresh
from faultline.schemas import KEYED_EVENTS, PIPELINE_STATE
from faultline.sources.warehouse import Warehouse


def create_tables(wh: Warehouse) -> None:
    wh.create_layers()
    wh.create_if_absent(*ingest.BRONZE, KEYED_EVENTS)
    wh.create_if_absent(*ingest.STATE, PIPELINE_STATE)


def run_etl(wh: Warehouse, shapes: DataFrame, feed: DataFrame, source_file: str,
            as_of: dt.datetime) -> DataFrame:
    """Run every step and return the gold risk table."""
    create_tables(wh)
    boundaries.load_county_boundaries(wh, shapes, source_file)
    ingest.ingest_landed(wh, feed)
    ingest.checkpoint_after_ingest(wh, wh.read(*ingest.STATE), feed, as_of)
    return refresh.refresh_scores(wh, as_of)

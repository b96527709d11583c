"""Time helpers: epoch milliseconds, feed timestamp text, run clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def epoch_millis_to_instant(col: Column) -> Column:
    """Epoch milliseconds to a UTC instant (TimestampType)."""
    return F.timestamp_millis(col)


def feed_timestamp_text(col: Column) -> Column:
    """Instant as the feed expects it in a request.

    'YYYY-MM-DDTHH:MM:SS', then '.ffffff' only when the microseconds are not
    all zero, then 'Z'. The session zone must be UTC.
    """
    whole = F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(col, "SSSSSS")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(whole,
                 F.when(micros == F.lit("000000"), F.lit("")).otherwise(F.concat(F.lit("."), micros)),
                 F.lit("Z")))


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """Parse or normalise a run clock to an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def instant_literal(value: dt.datetime | str) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    return F.lit(as_utc(value)).cast("timestamp")


def midnight_utc(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)

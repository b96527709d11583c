"""Link events to the stronger earlier event whose aftershocks they are.

How far and how long an event has aftershocks grows with its magnitude. A single grid would be too coarse for
small events or too fine for great ones, so each class of magnitudes has a grid of its own, with cells as wide
and time bins as long as its windows. Classes are taken from the strongest down, and an event that is
explained leaves the search: no weaker event can replace what explains it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
DAY_MICROS = 86_400_000_000
# Events from this magnitude on share the last class.
STRONGEST_CLASS = 9
WEAKEST_CLASS = -1
_MARGIN = 1e-9


def window_km(mag: Column) -> Column:
    """Gardner and Knopoff's distance within which an event has aftershocks."""
    return F.pow(F.lit(10.0), 0.1238 * mag + 0.983)


def window_days(mag: Column) -> Column:
    """Gardner and Knopoff's time for which an event has aftershocks."""
    return F.pow(F.lit(10.0), F.when(mag >= 6.5, 0.032 * mag + 2.7389).otherwise(0.5409 * mag - 0.547))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two points on a sphere."""
    north, east = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    part = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


class _Grid:
    """Cells and time bins for the events of one magnitude class."""

    def __init__(self, upper: float):
        self.rows = max(10 ** (0.1238 * upper + 0.983) / EARTH_KM * 57.29578, 0.01)  # degrees of latitude
        self.days = 10 ** min(0.5409 * upper - 0.547, 3.0)

    def _columns(self, row: Column) -> Column:
        """How many cells go round the earth in a row: fewer towards the poles."""
        middle = F.radians((row + 0.5) * self.rows - 90)
        return F.greatest(F.floor(F.cos(middle) * (360 / self.rows)), F.lit(1)).cast("long")

    def own(self, events: DataFrame) -> DataFrame:
        """Each event in its own cell and bin."""
        row = F.floor((F.col("lat") + 90) / self.rows)
        return events.withColumn("cy", row).withColumn(
            "cx", F.floor(F.pmod(F.col("lon"), F.lit(360.0)) / 360 * self._columns(F.col("cy"))) % self._columns(F.col("cy"))
        ).withColumn("bin", F.floor(F.col("micros") / (self.days * DAY_MICROS)))

    def reached(self, mains: DataFrame) -> DataFrame:
        """Each event in all cells and bins in which it can have aftershocks."""
        angle = window_km(F.col("main_mag")) / EARTH_KM + _MARGIN
        north = F.degrees(angle)
        narrow = F.cos(F.radians("main_lat"))
        # A circle round the point spans most longitudes at the side of the nearer pole.
        east = F.when((angle < 1.57) & (narrow > F.sin(angle)), F.degrees(F.asin(F.sin(angle) / narrow))).otherwise(180.0) + _MARGIN
        lon = F.pmod(F.col("main_lon"), F.lit(360.0))
        rows = mains.withColumn("cy", F.explode(F.sequence(
            F.floor((F.greatest(F.col("main_lat") - north, F.lit(-90.0)) + 90) / self.rows),
            F.floor((F.least(F.col("main_lat") + north, F.lit(90.0)) + 90) / self.rows))))
        count = self._columns(F.col("cy"))
        first, last = F.floor((lon - east) / 360 * count), F.floor((lon + east) / 360 * count)
        spread = rows.withColumn("cx", F.explode(F.sequence(first, F.least(last, first + count - 1)))).withColumn("cx", F.pmod("cx", count))
        length = self.days * DAY_MICROS
        return spread.withColumn("bin", F.explode(F.sequence(
            F.floor(F.col("main_micros") / length),
            F.floor((F.col("main_micros") + window_days(F.col("main_mag")) * DAY_MICROS) / length))))


def _explained(events: DataFrame, mains: DataFrame, grid: _Grid) -> DataFrame:
    """``quake_id`` and ``main_id`` of the events that one of ``mains`` explains."""
    pairs = grid.own(events).join(grid.reached(mains), ["cy", "cx", "bin"])
    later = F.col("micros") - F.col("main_micros")
    fits = pairs.filter((F.col("main_mag") > F.col("mag")) & (later > 0)
                        & (later <= window_days(F.col("main_mag")) * DAY_MICROS)
                        & (great_circle_km(F.col("lat"), F.col("lon"), F.col("main_lat"), F.col("main_lon"))
                           <= window_km(F.col("main_mag"))))
    # The strongest, then the earliest, then the smallest id: in every task first.
    best = F.min(F.struct((-F.col("main_mag")).alias("weakness"), "main_micros", "main_id"))
    return fits.groupBy("quake_id").agg(best.alias("main")).select("quake_id", "main.main_id")


def link(events: DataFrame, stored) -> DataFrame:
    """``quake_id``, ``main_id`` and ``is_aftershock`` for every event with a magnitude.

    ``events`` has a unique ``quake_id``, ``time_utc``, ``mag``, ``lon`` and ``lat``. An event's main event is
    the strongest one that explains it; of equally strong ones, the earliest, then the smallest id. It has none
    if no stronger event came before it in reach. ``stored(df, name)`` keeps the rows between two classes.
    """
    known = stored(events.filter(F.col("mag").isNotNull() & ~F.isnan("mag")).select(
        "quake_id", "mag", "lon", "lat", F.unix_micros("time_utc").alias("micros"),
        F.greatest(F.lit(WEAKEST_CLASS), F.least(F.lit(STRONGEST_CLASS), F.floor("mag"))).cast("int").alias("class")), "classed")
    classes = sorted((r[0] for r in known.select("class").distinct().collect()), reverse=True)
    left, links = known, None
    for strength in classes:
        mains = known.filter(F.col("class") == strength).select(*(F.col(c).alias(f"main_{n}") for c, n in (
            ("quake_id", "id"), ("mag", "mag"), ("lon", "lon"), ("lat", "lat"), ("micros", "micros"))))
        found = stored(_explained(left.filter(F.col("class") <= strength), mains, _Grid(strength + 1)), f"explained-{strength}")
        left = left.join(found.select("quake_id"), "quake_id", "left_anti")
        if strength != classes[-1]:
            left = stored(left, f"unexplained-{strength}")
        links = found if links is None else links.union(found)
    if links is None:
        links = known.select("quake_id", F.col("quake_id").alias("main_id"))
    return known.select("quake_id").join(links, "quake_id", "left").select(
        "quake_id", "main_id", F.col("main_id").isNotNull().alias("is_aftershock"))

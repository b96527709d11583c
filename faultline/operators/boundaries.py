"""County boundary preparation: column resolution, keys, reprojection, repair, gates.

Boundary files name their columns differently (STATEFP, statefp20, STATEFP10,
...). Resolution works per file on the union of its attribute names, so one
job can prepare many files at once; the per-file result is tiny and is
broadcast back onto the shape rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from faultline.functions.geometry import centroid, to_wgs84
from faultline.functions.rings import polygons_are_clean, repair_polygons, rings_to_polygons
from faultline.schemas import POLYGONS

# Accepted attribute names, in order of preference; matched in any case.
STATE_ALIASES = ["STATEFP", "STATEFP20", "STATEFP10"]
COUNTY_ALIASES = ["COUNTYFP", "COUNTYFP20", "COUNTYFP10"]
NAME_ALIASES = ["NAME", "NAMELSAD"]


class MissingBoundaryColumns(ValueError):
    """A boundary file lacks a state, county or name attribute."""


class MissingBoundaryFile(FileNotFoundError):
    """No shapes came from the boundary file that was asked for."""


def _pick(keys: Column, aliases: Sequence[str]) -> Column:
    """First alias present; among spellings of one alias, the first in byte order."""
    def spelled(alias: str) -> Column:
        return F.array_min(F.filter(keys, lambda k: F.upper(k) == F.lit(alias)))

    return F.coalesce(*[spelled(a) for a in aliases])


def resolve_columns(shapes: DataFrame) -> DataFrame:
    """Per source_file: state_col, county_col, name_col, ok, found.

    ``found`` lists the file's attribute names (byte order, comma-joined) only
    when a column is missing.
    """
    names = (shapes.select("source_file", F.explode(F.map_keys("attributes")).alias("k"))
             .distinct()
             .groupBy("source_file").agg(F.array_sort(F.collect_list("k")).alias("keys")))
    resolved = names.select(
        "source_file",
        _pick(F.col("keys"), STATE_ALIASES).alias("state_col"),
        _pick(F.col("keys"), COUNTY_ALIASES).alias("county_col"),
        _pick(F.col("keys"), NAME_ALIASES).alias("name_col"),
        "keys")
    ok = F.col("state_col").isNotNull() & F.col("county_col").isNotNull() & F.col("name_col").isNotNull()
    # Files whose rows carry no attributes at all still get a row.
    files = shapes.select("source_file").distinct()
    return (files.join(resolved, "source_file", "left")
            .select("source_file", "state_col", "county_col", "name_col", ok.alias("ok"),
                    F.when(~ok, F.array_join(F.coalesce("keys", F.array().cast("array<string>")), ","))
                    .alias("found")))


def zero_pad(value: Column, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters, never truncating a longer value."""
    return F.lpad(value, F.greatest(F.lit(width), F.length(value)), "0")


def build_keys(shapes: DataFrame, resolved: DataFrame) -> DataFrame:
    """Shapes with state_fips, county_fips and county_name from their file's columns.

    ``resolved`` is the output of :func:`resolve_columns`; files that did not
    resolve get NULL keys. Values are neither trimmed nor case-changed.
    """
    cols = resolved.select("source_file", "state_col", "county_col", "name_col")
    joined = shapes.join(cols, "source_file", "left")
    state = F.element_at(F.col("attributes"), F.col("state_col"))
    county = F.element_at(F.col("attributes"), F.col("county_col"))
    state_fips = zero_pad(state, 2)
    return joined.withColumns({
        "state_fips": state_fips,
        "county_fips": F.concat(state_fips, zero_pad(county, 3)),
        "county_name": F.element_at(F.col("attributes"), F.col("name_col")),
    }).drop("state_col", "county_col", "name_col")


def require_resolved(resolved: DataFrame) -> None:
    """Raise when there is no file at all, or one lacks a required column; name the attributes found."""
    files, failed = resolved.agg(F.count("*"), F.count_if(~F.col("ok"))).first()
    if not files:
        raise MissingBoundaryFile("the boundary file has no shapes or doesn't exist")
    bad = resolved.filter(~F.col("ok")).limit(20).collect() if failed else []
    if bad:
        detail = "; ".join(f"{r['source_file']}: found [{r['found']}]" for r in bad)
        raise MissingBoundaryColumns(f"missing state, county or name attribute: {detail}")


def reproject(shapes: DataFrame) -> DataFrame:
    """Coordinates in longitude/latitude degrees according to each row's CRS."""
    return shapes.withColumn("coordinates", to_wgs84(F.col("coordinates"), F.col("crs")))


_REPAIR_OUT = StructType([
    StructField("shape_id", LongType()),
    StructField("fixed", POLYGONS),
    StructField("repaired", BooleanType()),
])


def _flat_geometry(coords: Column) -> list[Column]:
    """Vertices as flat x and y arrays plus each ring's size and part: cheap to hand to Python."""
    def per_vertex(i):
        return F.flatten(F.flatten(F.transform(coords, lambda part: F.transform(
            part, lambda ring: F.transform(ring, lambda v: v[i])))))
    sizes = F.flatten(F.transform(coords, lambda part: F.transform(part, lambda ring: F.size(ring))))
    parts = F.flatten(F.transform(coords, lambda part, i: F.transform(part, lambda ring: i)))
    return [per_vertex(0).alias("xs"), per_vertex(1).alias("ys"), sizes.alias("sizes"),
            parts.alias("parts")]


def _repair_batches(batches):
    for pdf in batches:
        fixed, flags = [], []
        for xs, ys, sizes, parts in zip(pdf["xs"], pdf["ys"], pdf["sizes"], pdf["parts"]):
            if sizes is None:
                fixed.append(None)
                flags.append(False)
                continue
            geom = rings_to_polygons(xs, ys, sizes, parts)
            if geom is not None and polygons_are_clean(geom):
                fixed.append(None)
                flags.append(False)
                continue
            out, changed = repair_polygons(geom)
            fixed.append(out if changed else None)
            flags.append(bool(changed))
        yield pd.DataFrame({"shape_id": pdf["shape_id"], "fixed": fixed, "repaired": flags})


def repair(shapes: DataFrame) -> DataFrame:
    """Shapes with repaired coordinates and a ``repaired`` flag.

    Repeated vertices, spikes and zero-area rings are removed and
    self-crossing rings are split into separate parts; valid shapes keep their
    coordinates. The geometry goes to Python as flat vertex arrays; clean
    shapes are recognised with vectorised checks and only repaired rows come
    back. The (bounded) boundary table is joined back by shape_id.
    """
    flat = shapes.select("shape_id", *_flat_geometry(F.col("coordinates")))
    fixed = flat.mapInPandas(_repair_batches, _REPAIR_OUT)
    return (shapes.join(fixed, "shape_id", "inner")
            .withColumn("coordinates", F.when(F.col("repaired"), F.col("fixed"))
                        .otherwise(F.col("coordinates")))
            .drop("fixed"))


def key_gate(keyed: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per source_file: columns_ok, rows, null_keys, repeated_keys, passes."""
    per_key = keyed.groupBy("source_file", "county_fips").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_key.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("county_fips").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_keys"),
        F.count_if(F.col("county_fips").isNotNull() & (F.col("n") > 1)).cast("bigint")
        .alias("repeated_keys"))
    out = resolved.select("source_file", F.col("ok").alias("columns_ok")).join(
        per_file, "source_file", "left")
    ok = F.col("columns_ok")
    return out.select(
        "source_file", "columns_ok",
        F.when(ok, F.col("rows")).alias("rows"),
        F.when(ok, F.col("null_keys")).alias("null_keys"),
        F.when(ok, F.col("repeated_keys")).alias("repeated_keys"),
        (ok & (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passes"))


def county_centroids(counties: DataFrame) -> DataFrame:
    """county_fips, county_name, state_fips and the planar centroid of each county."""
    with_c = counties.select("county_fips", "county_name", "state_fips",
                             centroid(F.col("geom")).alias("c"))
    return with_c.select("county_fips", "county_name", "state_fips",
                         F.col("c.y").alias("centroid_lat"), F.col("c.x").alias("centroid_lon"))

"""Load one boundary file into the county reference table.

Steps: read only the file's rows (the filter reaches the Parquet scan),
reproject to degrees, resolve the state / county / name attributes (failing
with the attributes found when one is missing), build the zero-padded keys,
repair invalid shapes, check the keys, and only then replace
``ref.ref_county`` whole. A failed check, or a file that doesn't exist, leaves the
previous table in place. Centroids are stored with the counties, and the grid-cell
index names the county version that it was built from, so a load that stops half-way
never leaves a mix of two versions. Many files can also
be loaded at once from their bytes, each on its own terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultline.functions.geometry import centroid, known_crs
from faultline.operators import boundaries as ops
from faultline.operators import spatial
from faultline.sources.shapefile import boundary_records
from faultline.sources.warehouse import PublishRejected, Warehouse

COUNTIES = ("ref", "ref_county")
CENTROID_COLUMNS = ["county_fips", "county_name", "state_fips", "centroid_lat", "centroid_lon"]
CELLS = ("ref", "county_cells")
CENTROIDS = ("ref", "ref_county_centroid")
RECORDS = ("ref", "boundary_records")
FAILED_FILES = ("ref", "boundary_failures")
FAILURE = "path string, reason string"


def prepare_counties(shapes: DataFrame, source_file: str, repair: bool = True) -> DataFrame:
    """County rows (county_fips, state_fips, county_name, geom, repaired) of one file.

    Raises MissingBoundaryFile when no shape is from the file, and
    MissingBoundaryColumns when it lacks a required attribute. Shapes without a
    ``crs`` are in degrees.
    """
    if "crs" not in shapes.columns:
        shapes = shapes.withColumn("crs", F.lit(None).cast("string"))
    rows = shapes.filter(F.col("source_file") == F.lit(source_file))
    resolved = ops.resolve_columns(rows)
    ops.require_resolved(resolved)
    keyed = ops.build_keys(ops.reproject(rows), resolved)
    if repair:
        keyed = ops.repair(keyed)
    else:
        keyed = keyed.withColumn("repaired", F.lit(False))
    return keyed.select("source_file", "county_fips", "state_fips", "county_name",
                        F.col("coordinates").alias("geom"), "repaired")


def check_keys(counties: DataFrame) -> None:
    """Fail when a county key is NULL or repeated."""
    summary = counties.groupBy("county_fips").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("county_fips").isNull()).alias("null_keys"),
        F.count_if(F.col("county_fips").isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
        F.sum(F.when(F.col("county_fips").isNull(), F.col("n"))).alias("null_rows")).first()
    if summary["null_keys"] or summary["repeated_keys"]:
        raise PublishRejected(
            f"county keys rejected: {summary['null_rows'] or 0} rows with a NULL key, "
            f"{summary['repeated_keys']} keys on more than one row")


def load_county_boundaries(wh: Warehouse, shapes: DataFrame, source_file: str,
                           repair: bool = True,
                           cell_size: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Replace ``ref.ref_county`` with one file's counties and return the new table.

    Also publishes the grid-cell index of the new counties (``ref.county_cells``),
    which every point-in-polygon join reads instead of rebuilding it. By name,
    ``ref.ref_county_centroid`` is a view over the county table.
    """
    wh.create_layers()
    counties = prepare_counties(shapes, source_file, repair).drop("source_file")
    counties = counties.withColumn("c", centroid(F.col("geom"))).withColumns(
        {"centroid_lat": F.col("c.y"), "centroid_lon": F.col("c.x")}).drop("c")
    # Written first (uncommitted), checked, then committed.
    wh.publish(counties, *COUNTIES, gate=check_keys)
    loaded = wh.read(*COUNTIES)
    wh.publish_view(*CENTROIDS, f"SELECT {', '.join(CENTROID_COLUMNS)} FROM {'.'.join(COUNTIES)}")
    publish_cells(wh, loaded, cell_size)
    return loaded


def county_version(wh: Warehouse) -> int:
    """The version of the county table that is current."""
    return wh.versions(*COUNTIES)[-1]


def publish_cells(wh: Warehouse, counties: DataFrame,
                  cell_size: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """Publish the grid-cell index with its measured size, so joins can decide
    on broadcasting without measuring it again."""
    cells = spatial.county_cells(counties, cell_size).withColumn("cell_size", F.lit(float(cell_size)))
    measured = {}

    def measure(written: DataFrame) -> None:
        size = spatial.measure_cells(written)
        measured.update(rows=size.rows, edges=size.edges, cell_size=float(cell_size), counties=version)

    version = county_version(wh)
    wh.publish(cells, *CELLS, gate=measure)
    wh.write_stats(*CELLS, measured)
    return wh.read(*CELLS)


def cells_broadcastable(wh: Warehouse, cell_size: float = spatial.DEFAULT_CELL_DEGREES,
                        limit: int = spatial.DEFAULT_BROADCAST_BYTES) -> bool | None:
    """Whether the stored cell index is small enough to broadcast (None when unmeasured)."""
    stats = wh.stats(*CELLS)
    if not stats or stats.get("cell_size") != float(cell_size):
        return None
    return spatial.CellTableSize(stats["rows"], stats["edges"]).bytes <= limit


def county_cells(wh: Warehouse, cell_size: float = spatial.DEFAULT_CELL_DEGREES) -> DataFrame:
    """The stored cell index when it was built for ``cell_size`` from the current counties, else a new one."""
    stats = wh.stats(*CELLS) or {}
    if stats.get("counties") == county_version(wh):
        if stats.get("cell_size") == float(cell_size):
            return wh.read(*CELLS).drop("cell_size")
        return spatial.county_cells(wh.read(*COUNTIES), cell_size)
    return publish_cells(wh, wh.read(*COUNTIES), cell_size).drop("cell_size")


def county_centroids(wh: Warehouse) -> DataFrame:
    """Every county of the current table with its centroid, without its polygon."""
    return wh.read(*COUNTIES).select(*CENTROID_COLUMNS)


def decode_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Shape records of all boundary files (``path``, ``content``) that can be read; the others are logged."""
    wh.create_layers()
    wh.publish(boundary_records(files), *RECORDS)
    records = wh.read(*RECORDS)
    log_failures(wh, records.filter("problem IS NOT NULL").select("path", F.col("problem").alias("reason")), "unreadable")
    return records.filter("problem IS NULL").drop("problem")


def log_failures(wh: Warehouse, failed: DataFrame, stage: str) -> None:
    wh.write_log_batch(failed, *FAILED_FILES, batch=stage)


def read_failures(wh: Warehouse) -> DataFrame:
    """``path`` and ``reason`` of every boundary file that wasn't loaded."""
    return wh.read_log(*FAILED_FILES, StructType.fromDDL(FAILURE)).drop("batch")


def as_shapes(records: DataFrame) -> DataFrame:
    """Decoded file records in the form that the county load takes, named by their path."""
    return records.select(F.xxhash64("path", "record_no").alias("shape_id"), F.col("path").alias("source_file"),
                          "crs", "attributes", "coordinates")


def load_boundary_files(wh: Warehouse, files: DataFrame) -> DataFrame:
    """Checked county rows of every boundary file, each file loaded or refused as a whole.

    A file is refused, and logged with the reason, when it can't be read, has an
    unknown coordinate system, lacks an attribute, or has a NULL or repeated
    county key. Returns path, county_fips, state_fips, county_name and geom.
    """
    shapes = as_shapes(decode_files(wh, files))
    known = known_crs(F.col("crs"))
    resolved = ops.resolve_columns(shapes)
    keyed = ops.build_keys(shapes, resolved)
    gate = ops.key_gate(keyed, resolved).join(
        shapes.groupBy("source_file").agg(F.max(F.when(~known, F.col("crs"))).alias("unknown_crs")), "source_file")
    reason = (F.when(~F.col("columns_ok"), F.concat(F.lit("missing state, county or name attribute: found ["),
                                                    F.coalesce("found", F.lit("")), F.lit("]")))
              .when(~F.col("passes"), F.concat(F.col("null_keys"), F.lit(" NULL and "), F.col("repeated_keys"),
                                               F.lit(" repeated county keys")))
              .when(F.col("unknown_crs").isNotNull(), F.concat(F.lit("unknown coordinate system: "), F.col("unknown_crs"))))
    judged = gate.join(resolved.select("source_file", "found"), "source_file").select("source_file", reason.alias("reason"))
    log_failures(wh, judged.filter("reason IS NOT NULL").select(F.col("source_file").alias("path"), "reason"), "refused")
    good = keyed.join(judged.filter("reason IS NULL").select("source_file"), "source_file", "left_semi")
    return ops.repair(ops.reproject(good)).select(
        F.col("source_file").alias("path"), "county_fips", "state_fips", "county_name", F.col("coordinates").alias("geom"))

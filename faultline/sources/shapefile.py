"""Decode county boundary files from their bytes into shape records.

Files come as rows of ``path`` and ``content``, such as Spark's ``binaryFile``
source gives. A zip holds a whole shapefile set (``.shp`` geometry, ``.dbf``
attributes, optional ``.prj`` coordinate system and ``.cpg`` encoding); loose
sidecars are brought together by their common stem, one small shuffle. Every
set or GeoJSON file is decoded by the task that holds it, so many files decode
in parallel. A file that can't be read to its end gives one row that says why,
and no shapes.
"""

from __future__ import annotations

import codecs
import io
import json
import re
import struct
import zipfile
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType, StructField, StructType

from faultline.functions.rings import encloses
from faultline.schemas import POLYGONS

DECODED = StructType([
    StructField("path", StringType()),
    StructField("record_no", IntegerType()),
    StructField("attributes", MapType(StringType(), StringType())),
    StructField("crs", StringType()),
    StructField("coordinates", POLYGONS),
    StructField("problem", StringType()),
])
SIDECARS = ("dbf", "prj", "cpg")

NULL_SHAPE = 0
# Plain polygons, and those with Z or M values after the plain part.
POLYGON_SHAPES = (5, 15, 25)

Record = tuple[int, dict[str, str | None], str | None, list | None]


class UnreadableFile(ValueError):
    """A boundary file is cut short or holds something other than polygons."""


def _area2(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T if len(ring) else (np.zeros(0), np.zeros(0))
    return float((x * np.roll(y, -1) - np.roll(x, -1) * y).sum())


def rings_to_parts(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Group rings by the format's rule: clockwise rings are shells, others holes.

    Parts follow their shells' order, and a hole joins the smallest shell around
    it, wherever it is stored. A hole outside all shells becomes a part.
    """
    areas = [_area2(r) for r in rings]
    shells = [i for i, a in enumerate(areas) if a <= 0]
    parts = {i: [rings[i]] for i in shells}
    for i, area in enumerate(areas):
        if area > 0:
            around = [s for s in shells if -areas[s] > area and encloses(rings[s], rings[i])]
            if around:
                parts[min(around, key=lambda s: -areas[s])].append(rings[i])
            else:
                parts[i] = [rings[i]]
    return [parts[i] for i in sorted(parts)]


def decode_shp(data: bytes) -> list[list | None]:
    """The coordinates of each record of a .shp file, [part][ring][vertex][x, y]."""
    if len(data) < 100 or len(data) < 2 * struct.unpack(">i", data[24:28])[0]:
        raise UnreadableFile(".shp is cut short")
    out: list[list | None] = []
    pos, end = 100, 2 * struct.unpack(">i", data[24:28])[0]
    while pos < end:
        size = 2 * struct.unpack(">i", data[pos + 4:pos + 8])[0]
        record = data[pos + 8:pos + 8 + size]
        pos += 8 + size
        shape_type = struct.unpack("<i", record[:4])[0]
        if shape_type == NULL_SHAPE:
            out.append(None)
            continue
        if shape_type not in POLYGON_SHAPES:
            raise UnreadableFile(f"shape type {shape_type} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", record[36:44])
        starts = np.frombuffer(record, "<i4", n_parts, 44)
        points = np.frombuffer(record, "<f8", 2 * n_points, 44 + 4 * n_parts).reshape(-1, 2)
        out.append([[ring.tolist() for ring in part] for part in rings_to_parts(np.split(points, starts[1:]))])
    return out


def decode_dbf(data: bytes, encoding: str = "latin-1") -> list[dict[str, str | None] | None]:
    """The attributes of each record of a .dbf file; blank values and deleted rows are None."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    if len(data) < header_len + n_records * record_len:
        raise UnreadableFile(".dbf is cut short")
    fields, pos = [], 32
    while data[pos] != 0x0D:
        fields.append((data[pos:pos + 11].split(b"\x00", 1)[0].decode(encoding, "replace"), data[pos + 16]))
        pos += 32
    rows: list[dict[str, str | None] | None] = []
    for r in range(n_records):
        record = data[header_len + r * record_len:header_len + (r + 1) * record_len]
        values, offset = {}, 1
        for name, length in fields:
            values[name] = record[offset:offset + length].decode(encoding, "replace").strip("\x00 \t\r\n") or None
            offset += length
        rows.append(None if record[:1] == b"*" else values)
    return rows


def crs_of(prj: bytes | None) -> str | None:
    """The code of the coordinate system that a .prj file names; its text for other projections and systems."""
    if not prj or not prj.strip():
        return None
    text = prj.decode("latin-1")
    web = re.search(r"web.mercator|pseudo.mercator|auxiliary.sphere|popular.visuali[sz]ation", text, re.IGNORECASE)
    if re.search(r"PROJCS\s*\[", text, re.IGNORECASE) and not web:
        return text.strip()
    for pattern, crs in ((r"mercator", "EPSG:3857"), (r"north_american_1983|nad\s?83|nad_1983", "EPSG:4269"),
                         (r"wgs[ _]?(19)?84", "EPSG:4326")):
        if re.search(pattern, text, re.IGNORECASE):
            return crs
    return text.strip()


def decode_set(shp: bytes, dbf: bytes | None, prj: bytes | None, cpg: bytes | None) -> list[Record]:
    """(record number, attributes, crs, coordinates) of a shapefile's records that aren't deleted."""
    shapes = decode_shp(shp)
    encoding = cpg.decode("ascii", "replace").strip() if cpg else ""
    try:
        codecs.lookup(encoding)
    except LookupError:
        encoding = "latin-1"
    rows = decode_dbf(dbf, encoding) if dbf else [{}] * len(shapes)
    if len(rows) < len(shapes):
        raise UnreadableFile(f".dbf has {len(rows)} rows for {len(shapes)} shapes")
    crs = crs_of(prj)
    return [(i, row, crs, shape) for i, (shape, row) in enumerate(zip(shapes, rows)) if row is not None]


def decode_zip(content: bytes) -> list[Record]:
    """The records of the shapefile inside a zip, in any subfolder and case."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        # Zips made on a Mac hold a second, hidden file beside each one.
        members = {m.lower(): m for m in z.namelist()
                   if not m.startswith("__MACOSX/") and not m.rsplit("/", 1)[-1].startswith("._")}
        stems = sorted(m[:-4] for m in members if m.endswith(".shp"))
        if len(stems) != 1:
            raise UnreadableFile(f"the zip holds {len(stems)} shapefiles")
        return decode_set(*(z.read(members[f"{stems[0]}.{e}"]) if f"{stems[0]}.{e}" in members else None
                            for e in ("shp", *SIDECARS)))


def decode_geojson(content: bytes) -> list[Record]:
    """The features of a GeoJSON collection; numbers among the properties keep their decimal text."""
    found = []
    for i, feature in enumerate(json.loads(content, parse_float=str, parse_int=str)["features"]):
        values = {k: v if v is None or isinstance(v, str) else json.dumps(v) for k, v in (feature["properties"] or {}).items()}
        geometry, parts = feature["geometry"], None
        if geometry is not None:
            if geometry["type"] not in ("Polygon", "MultiPolygon"):
                raise UnreadableFile(f"{geometry['type']} is not a polygon")
            parts = [geometry["coordinates"]] if geometry["type"] == "Polygon" else geometry["coordinates"]
            parts = [[[[float(v[0]), float(v[1])] for v in ring] for ring in part] for part in parts]
        found.append((i, values, "EPSG:4326", parts))
    return found


def _decode(batches):
    for pdf in batches:
        for path, content, dbf, prj, cpg in pdf[["path", "content", *SIDECARS]].itertuples(index=False):
            kind = path.lower().rsplit(".", 1)[-1]
            try:
                records = (decode_zip(content) if kind == "zip" else decode_geojson(content) if kind == "geojson"
                           else decode_set(content, dbf, prj, cpg))
                rows = [(path, *r, None) for r in records]
            except (ValueError, KeyError, TypeError, IndexError, AttributeError, struct.error, zipfile.BadZipFile, zlib.error, EOFError) as e:
                rows = [(path, None, None, None, None, f"{type(e).__name__}: {e}")]
            yield pd.DataFrame(rows, columns=DECODED.fieldNames())


def boundary_records(files: DataFrame) -> DataFrame:
    """Shape records of all boundary files among ``files`` (``path``, ``content``).

    ``path`` names the ``.zip``, ``.shp`` or ``.geojson`` file, ``record_no`` counts all its records from 0.
    A file that can't be read has one row with its ``problem``, which is NULL otherwise.
    """
    kind = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    named = files.select("path", "content", kind.alias("kind"))

    def sidecar(extension: str):
        return F.max(F.when(F.col("kind") == extension, F.col("content"))).alias(extension)
    loose = (named.filter(F.col("kind").isin("shp", *SIDECARS))
             .groupBy(F.regexp_replace("path", r"\.[^./]+$", "").alias("stem"))
             .agg(F.max(F.when(F.col("kind") == "shp", F.col("path"))).alias("path"),
                  sidecar("shp").alias("content"), *map(sidecar, SIDECARS))
             .filter("path IS NOT NULL").drop("stem"))
    whole = named.filter(F.col("kind").isin("zip", "geojson")).select(
        "path", "content", *(F.lit(None).cast("binary").alias(e) for e in SIDECARS))
    return loose.unionByName(whole).mapInPandas(_decode, DECODED)


def read_boundary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Shape records of every boundary file under ``folder``, which must exist."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return boundary_records(files)

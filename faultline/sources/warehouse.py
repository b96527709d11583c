"""Layered, versioned Parquet tables.

Plain Parquet has no atomic replace and Spark refuses to overwrite a table it
is reading, so every publish writes a complete new version directory::

    <root>/<layer>/<table>/v000007/   data files (optionally partitioned)
                           v000007/_schema.json
                           v000007/_COMMITTED   written last

Readers take the highest version that carries ``_COMMITTED``. A job that fails
part-way leaves an uncommitted directory that no reader ever sees, so readers
get either the old or the new content, never a mix. A check can be run on the
new version before it is committed (a write gate). Old versions are kept.

A version may hold only the narrow columns of its rows and name a log table that
has the wide ones, so a new version doesn't write those again. Readers get the
whole rows; a query that takes no wide column doesn't read the log.

A warehouse may own the catalog's names: then each layer is also a Spark
database, and the view ``<layer>.<table>`` follows the committed version. It is
replaced in one step, so a reader by name always finds the old or the new
content. Other warehouses leave the catalog alone. One writer per table is
assumed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

LAYERS = ("ref", "bronze", "silver", "gold")
COMMIT_MARKER = "_COMMITTED"
SCHEMA_FILE = "_schema.json"
WIDE_FILE = "_wide.json"


class PublishRejected(RuntimeError):
    """A write gate failed; the previous version stays current."""


class Warehouse:
    """Versioned tables under one root folder, which may be on any Hadoop file system.

    With ``catalog`` its tables are also published by name.
    """

    def __init__(self, spark: SparkSession, root: str, catalog: bool = False):
        self.spark = spark
        self.catalog = catalog
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._layers: set[str] = set()

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        p = self._Path(path)
        return p.getFileSystem(self._conf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _write_text(self, path: str, text: str) -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    # -- layout ---------------------------------------------------------------
    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def create_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Create the layer folders, and databases by their names, if absent (repeatable)."""
        for layer in layers:
            if layer in self._layers:
                continue
            fs, p = self._fs(f"{self.root}/{layer}")
            fs.mkdirs(p)
            if self.catalog:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            self._layers.add(layer)

    def versions(self, layer: str, name: str) -> list[int]:
        """Committed versions of a table, oldest first."""
        fs, p = self._fs(self.table_path(layer, name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith("v") and child[1:].isdigit():
                if fs.exists(self._Path(status.getPath(), COMMIT_MARKER)):
                    found.append(int(child[1:]))
        return sorted(found)

    def _next_version(self, layer: str, name: str) -> int:
        fs, p = self._fs(self.table_path(layer, name))
        if not fs.exists(p):
            return 1
        numbers = [int(s.getPath().getName()[1:]) for s in fs.listStatus(p)
                   if s.getPath().getName().startswith("v") and s.getPath().getName()[1:].isdigit()]
        return max(numbers, default=0) + 1

    def version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.table_path(layer, name)}/v{version:06d}"

    def exists(self, layer: str, name: str) -> bool:
        return bool(self.versions(layer, name))

    # -- read -----------------------------------------------------------------
    def read(self, layer: str, name: str, version: int | None = None, wide: bool = True) -> DataFrame:
        """The current (or a given) committed version of a table.

        Without ``wide``, columns that the version left in a log table are missing.
        """
        if version is None:
            committed = self.versions(layer, name)
            if not committed:
                raise FileNotFoundError(f"table {layer}.{name} has no committed version")
            version = committed[-1]
        path = self.version_path(layer, name, version)
        schema = StructType.fromJson(json.loads(self._read_text(f"{path}/{SCHEMA_FILE}")))
        rows = self.spark.read.schema(schema).parquet(path)
        if not wide or not self._exists(f"{path}/{WIDE_FILE}"):
            return rows
        place = json.loads(self._read_text(f"{path}/{WIDE_FILE}"))
        log = self.read_log(place["layer"], place["name"], StructType.fromJson(place["schema"]))
        # One row for each key, so that Spark can leave out the join when no wide column is taken.
        columns = [c for c in log.columns if c not in place["on"]]
        once = log.groupBy(*place["on"]).agg(*[F.first(c).alias(c) for c in columns])
        return rows.join(once, place["on"], "left").select(*place["columns"])

    # -- write ----------------------------------------------------------------
    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: Sequence[str] | None = None,
                gate: Callable[[DataFrame], None] | None = None, wide: dict | None = None) -> int:
        """Write ``df`` as the next version and commit it; return the version.

        ``wide`` names the log table with the other columns: its ``layer``, ``name`` and ``schema``, the
        columns to join ``on`` (one is ``batch``), and the ``columns`` of the whole table.
        ``gate`` receives the written (uncommitted) version and raises to
        refuse publication; the previous version then stays current.
        """
        version = self._next_version(layer, name)
        path = self.version_path(layer, name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        schema = df.schema
        if partition_by:
            # Partition columns come back last from the directory layout.
            data = [f for f in schema.fields if f.name not in partition_by]
            parts = [schema[c] for c in partition_by]
            schema = StructType(data + parts)
        self._write_text(f"{path}/{SCHEMA_FILE}", schema.json())
        if gate is not None:
            gate(self.spark.read.schema(schema).parquet(path))
        if wide is not None:
            self._write_text(f"{path}/{WIDE_FILE}", json.dumps(wide))
        self._write_text(f"{path}/{COMMIT_MARKER}", "")
        if self.catalog:
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
            query = f"SELECT {columns} FROM parquet.`{path}`"
            if wide is not None:
                on = ", ".join(wide["on"])
                others = ", ".join(f"first({f['name']}) AS {f['name']}" for f in wide["schema"]["fields"]
                                   if f["name"] not in wide["on"])
                query = (f"SELECT {', '.join(wide['columns'])} FROM ({query}) LEFT JOIN (SELECT {on}, {others} FROM "
                         f"parquet.`{self.log_path(wide['layer'], wide['name'])}` GROUP BY {on}) USING ({on})")
            self.publish_view(layer, name, query)
        return version

    def publish_view(self, layer: str, name: str, query: str) -> None:
        """Make ``<layer>.<name>`` a lasting view of a query, in one step; only for a warehouse with names."""
        if self.catalog:
            self.create_layers([layer])
            self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")

    def create_if_absent(self, layer: str, name: str, schema: StructType,
                         partition_by: Sequence[str] | None = None) -> None:
        """Create an empty typed table unless one is already committed."""
        if not self.exists(layer, name):
            self.publish(self.spark.createDataFrame([], schema), layer, name, partition_by)

    # -- version statistics -----------------------------------------------------
    def write_stats(self, layer: str, name: str, stats: dict) -> None:
        """Attach small statistics (for example measured sizes) to the current version."""
        path = self.version_path(layer, name, self.versions(layer, name)[-1])
        self._write_text(f"{path}/_stats.json", json.dumps(stats))

    def stats(self, layer: str, name: str) -> dict | None:
        """Statistics of the current version, if any were written."""
        committed = self.versions(layer, name)
        if not committed:
            return None
        path = f"{self.version_path(layer, name, committed[-1])}/_stats.json"
        return json.loads(self._read_text(path)) if self._exists(path) else None

    # -- append-only logs -------------------------------------------------------
    def log_path(self, layer: str, name: str) -> str:
        return f"{self.table_path(layer, name)}/_log"

    def write_log_batch(self, df: DataFrame, layer: str, name: str, batch: str) -> None:
        """Write one batch of an append-only log table.

        Each batch owns its folder, which a retry of the same batch replaces,
        so re-running a batch never duplicates its rows.
        """
        df.write.mode("overwrite").parquet(f"{self.log_path(layer, name)}/batch={batch}")

    def read_log(self, layer: str, name: str, schema: StructType) -> DataFrame:
        """All batches of a log table, with their ``batch`` label."""
        path = self.log_path(layer, name)
        full = StructType(list(schema.fields) + [StructField("batch", StringType())])
        if not self._exists(path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(path)

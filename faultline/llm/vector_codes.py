"""Compress vectors to a few bytes: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found through a grid of coarse cells. For the first point in a cell, the least and the
greatest distance from the cell's box to every entry are computed. An entry whose least distance is above the
smallest greatest distance is nearest to no point of the box. The others are remembered for the cell, and
only they are compared exactly, for this point and all later ones in the cell.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.llm.storage import stored
from faultline.llm.vectors import finite, matrix, scaled, width

# Edge of a grid cell, in units of the scaled components.
CELL = 32
# Cells that a task remembers for each part; beyond them it starts afresh.
REMEMBERED_CELLS = 1 << 15
# Vectors compared at a time.
ROWS = 4096


class _Cells:
    """The codebook entries of one part that can be nearest, by grid cell."""

    def __init__(self, entries: np.ndarray, cell: int = CELL):
        self.entries, self.cell = entries, cell
        self._known: dict[bytes, bytes] = {}

    def _near(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries no other one dominates across the cell's box."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        greatest = np.zeros_like(least)
        for column, entry in zip(cells.T, self.entries.T):  # a distance to a box is a sum over its components
            lines, line = np.unique(column, return_inverse=True)
            low = lines[:, None] * self.cell
            high = low + self.cell - 1
            least += (np.maximum(np.maximum(low - entry, entry - high), 0) ** 2)[line]
            greatest += (np.maximum(np.abs(low - entry), np.abs(high - entry)) ** 2)[line]
        return least <= greatest.min(axis=1, keepdims=True)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point (of equally near ones the first), and its squared distance."""
        cells = np.ascontiguousarray(points // self.cell)
        names = cells.view(f"V{cells.shape[1] * 8}").ravel()
        _, first, place = np.unique(names, return_index=True, return_inverse=True)
        keys = [names[i].tobytes() for i in first]
        if len(self._known) > REMEMBERED_CELLS:
            self._known.clear()
        new = [i for i, key in enumerate(keys) if key not in self._known]
        if new:
            for i, near in zip(new, np.packbits(self._near(cells[first[new]]), axis=1)):
                self._known[keys[i]] = near.tobytes()
        near = np.frombuffer(b"".join(map(self._known.__getitem__, keys)), np.uint8).reshape(len(keys), -1)
        row, entry = np.nonzero(np.unpackbits(near, axis=1, count=len(self.entries))[place])
        apart = points[row] - self.entries[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        # Entries come in order, so the least of distance and number together is the first of the nearest.
        best = np.minimum.reduceat(distance * len(self.entries) + entry, starts)
        return best % len(self.entries), best // len(self.entries)


@dataclass
class Codebooks:
    """``entries`` by part, number and component."""

    entries: np.ndarray

    def cells(self) -> list[_Cells]:
        return [_Cells(part) for part in self.entries]

    def nearest(self, cells: list[_Cells], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of each row, the numbers of their nearest entries, and the squared distances."""
        parts = rows.reshape(len(rows), len(self.entries), -1)
        found = [own.nearest(parts[:, i]) for i, own in enumerate(cells)]
        return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                  factor: int = 1024) -> DataFrame:
    """``vectors`` with ``scaled``, the components as whole numbers; rows without a finite vector or an id go."""
    kept = vectors.filter(finite(F.col(vector_column)) & F.col(id_column).isNotNull())
    return stored(kept.withColumn("scaled", scaled(F.col(vector_column), factor)).drop(vector_column), "whole-vectors")


def _averages(whole: DataFrame, books: Codebooks, columns: int) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of the parts nearest to it; one without parts stays."""
    parts, size, length = books.entries.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, total = books.cells(), np.zeros((parts, length + 1, size))
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                cut, code, _ = books.nearest(cells, matrix(batch["scaled"].slice(first, ROWS), columns))
                for part in range(parts):
                    total[part, length] += np.bincount(code[:, part], minlength=size)
                    for i in range(length):
                        total[part, i] += np.bincount(code[:, part], cut[:, part, i], size)
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slot, pa.int64()), pa.array(total.ravel()[slot].astype(np.int64))],
                                         ["slot", "total"])
    sums = whole.select("scaled").mapInArrow(summed, "slot long, total long").groupBy("slot").agg(
        F.sum("total").alias("total")).toArrow()  # at most one number for each component of the codebooks
    total = np.zeros(parts * (length + 1) * size, np.int64)
    total[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    total = total.reshape(parts, length + 1, size).transpose(0, 2, 1)
    counts = total[:, :, length:]
    return np.where(counts > 0, total[:, :, :length] // np.maximum(counts, 1), books.entries)


def fit(whole: DataFrame, id_column: str = "vec_id", parts: int = 4, size: int = 256, rounds: int = 4) -> Codebooks:
    """Codebooks of ``size`` entries for each of the equal ``parts`` of all vectors in ``whole``.

    They begin as the vectors with the smallest ids, and move to the means of their parts in every round. A
    table of fewer vectors gives fewer entries. Vectors are filled up with zeros to a length that can be cut.
    """
    columns = -(-max(width(whole, "scaled"), 1) // parts) * parts
    first = whole.select(id_column, "scaled").orderBy(id_column, "scaled").limit(size).select("scaled").toArrow()
    start = matrix(first["scaled"], columns).reshape(-1, parts, columns // parts)
    books = Codebooks(start.transpose(1, 0, 2))
    if len(start):
        for _ in range(rounds):
            books = Codebooks(_averages(whole, books, columns))
    return books


def encode(whole: DataFrame, books: Codebooks) -> DataFrame:
    """``whole`` without its vectors, but with ``code`` (a byte for each part) and ``error``.

    ``error`` is the squared distance from the vector to what its code stands for. Ties go to the entry with
    the lower number, repeated rows are coded alike, and no rows give no rows. Columns of the same names are
    replaced.
    """
    columns = books.entries.shape[0] * books.entries.shape[2]
    others = [c for c in whole.columns if c not in ("scaled", "code", "error")]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = books.cells()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                rows = batch.slice(first, ROWS)
                _, code, distance = books.nearest(cells, matrix(rows["scaled"], columns))
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in others), pa.array([c.tobytes() for c in code.astype(np.uint8)], pa.binary()),
                     pa.array(distance.sum(axis=1))], [*others, "code", "error"])
    schema = whole.select(others).schema.add("code", "binary").add("error", "long")
    return whole.select(*others, "scaled").mapInArrow(coded, schema)

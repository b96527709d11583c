"""Point-in-polygon assignment of events to counties as a grid equi-join.

A bare ``ST_Contains``-style theta join would plan as a nested loop. Instead
(partition-based spatial merge join) every county part is cut into the grid
cells its bounding box covers, and each cell keeps, per ring, only the edges a
point of that cell can meet: edges whose latitude span reaches the cell's row
and that do not lie wholly left of it. A point falls in exactly one cell, so
events join the cell table on (cx, cy) with no duplicates, and the exact
containment test (boundary first, then ray-crossing parity per ring) runs on a
handful of edges.

The cell table depends only on the county geometry, never on the number of
events. It is broadcast when its measured size is under a limit (no shuffle
of the events at all, so a swarm in one county cannot skew anything);
otherwise both sides are shuffled on the cell key and adaptive execution
splits hot cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.functions.geometry import crosses_ray, on_edge, ring_edges

DEFAULT_CELL_DEGREES = 0.25
# Broadcast the cell table when its estimated in-memory size is below this.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
EDGE_BYTES = 48
CELL_ROW_BYTES = 160


def _cell(v: Column, g: float) -> Column:
    return F.floor(v / F.lit(g))


def county_cells(counties: DataFrame, cell_size: float = DEFAULT_CELL_DEGREES) -> DataFrame:
    """Grid cells of every county part with the edges each cell needs.

    Output: cx, cy, cands = array<struct<county_fips, county_name, state_fips,
    rings: array<struct<ring, base, edges>>>>, one candidate per county part
    with a shell edge at or east of the cell (ring 0 is the part's shell);
    ``base`` is the parity of the ring edges every point of the cell crosses.

    Every edge is exploded into the cells that need it: the grid rows its
    latitude span touches, from the part's first grid column up to the column
    of its eastern end. The work is proportional to the output, whatever the
    size of a county, and the grouping shuffles only the county side.
    """
    g = float(cell_size)
    parts = counties.select("county_fips", "county_name", "state_fips",
                            F.posexplode("geom").alias("part_no", "part"))
    xs = F.flatten(F.transform("part", lambda ring: F.transform(ring, lambda v: v[0])))
    rings = (parts.filter(F.size("part") > 0)
             .select("county_fips", "county_name", "state_fips", "part_no",
                     _cell(F.array_min(xs), g).alias("cx0"),
                     F.posexplode("part").alias("ring", "vertices")))
    edges = (rings.filter(F.col("cx0").isNotNull())
             .select("county_fips", "county_name", "state_fips", "part_no", "cx0", "ring",
                     F.explode(ring_edges(F.col("vertices"))).alias("e")))
    e = F.col("e")
    # A zero-length edge (a ring's closing repeat) meets no ray and adds no boundary.
    edges = edges.filter((e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))
    lo_y, hi_y = F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])
    spans = edges.select(
        "county_fips", "county_name", "state_fips", "part_no", "ring", "e",
        F.explode(F.sequence(_cell(lo_y, g), _cell(hi_y, g))).alias("cy"),
        F.sequence(F.col("cx0"), _cell(F.greatest(e["x1"], e["x2"]), g)).alias("cxs"))
    placed = spans.select("county_fips", "county_name", "state_fips", "part_no", "ring", "e", "cy",
                          F.explode("cxs").alias("cx"))
    # An edge that spans the cell's whole row band and lies wholly east of the
    # cell is crossed by the eastward ray of every point in the cell: it adds a
    # constant 1 to the ring's parity and cannot touch such a point, so it is
    # folded into ``base`` instead of being tested per event. The margin keeps
    # the rule exact for points whose cell index was rounded at a cell border.
    eps = g * 1e-9
    band_lo, band_hi = F.col("cy") * g, (F.col("cy") + 1) * g
    constant = ((lo_y <= band_lo - eps) & (hi_y >= band_hi + eps)
                & (F.least(e["x1"], e["x2"]) > (F.col("cx") + 1) * g + eps))
    per_ring = (placed.groupBy("cx", "cy", "county_fips", "county_name", "state_fips", "part_no",
                               "ring")
                .agg(F.collect_list(F.when(~constant, e)).alias("edges"),
                     (F.sum(constant.cast("int")) % 2 == 1).alias("base")))
    per_part = (per_ring.groupBy("cx", "cy", "county_fips", "county_name", "state_fips", "part_no")
                .agg(F.collect_list(F.struct("ring", "base", "edges")).alias("rings"))
                .filter(F.exists("rings", lambda r: r["ring"] == 0)))
    cand = F.struct("county_fips", "county_name", "state_fips", "rings")
    return per_part.groupBy("cx", "cy").agg(F.collect_list(cand).alias("cands"))


@dataclass
class CellTableSize:
    rows: int
    edges: int

    @property
    def bytes(self) -> int:
        return self.rows * CELL_ROW_BYTES + self.edges * EDGE_BYTES


def measure_cells(cells: DataFrame) -> CellTableSize:
    """Rows and edges of a cell table (one small aggregation)."""
    n_edges = F.aggregate(F.transform("cands", lambda c: F.aggregate(
        F.transform(c["rings"], lambda r: F.size(r["edges"]).cast("long")), F.lit(0).cast("long"),
        lambda a, b: a + b)), F.lit(0).cast("long"), lambda a, b: a + b)
    row = cells.agg(F.count(F.lit(1)), F.sum(n_edges)).first()
    return CellTableSize(int(row[0] or 0), int(row[1] or 0))


def _odd_crossings(ring: Column, px: Column, py: Column) -> Column:
    """Parity of the ring's crossings of the point's eastward ray."""
    return F.aggregate(ring["edges"], ring["base"], lambda acc, e: acc != crosses_ray(e, px, py))


def candidate_hits(cands: Column, px: Column, py: Column) -> Column:
    """Per candidate part: whether the point is on its boundary and inside it.

    Inside means strictly inside the shell and outside every hole (odd ray
    crossings of the shell, even ones of each hole).
    """
    return F.transform(F.coalesce(cands, F.array()), lambda c: F.struct(
        c["county_fips"].alias("county_fips"), c["county_name"].alias("county_name"),
        c["state_fips"].alias("state_fips"),
        F.exists(c["rings"], lambda r: F.exists(r["edges"], lambda e: on_edge(e, px, py)))
        .alias("on_b"),
        (F.exists(c["rings"], lambda r: (r["ring"] == 0) & _odd_crossings(r, px, py))
         & ~F.exists(c["rings"], lambda r: (r["ring"] > 0) & _odd_crossings(r, px, py)))
        .alias("inside")))


def containment(hits: Column) -> tuple[Column, Column]:
    """(containing counties, on_boundary) from a column of candidate hits.

    A county contains the point when one of its parts does and the point is
    on no edge or vertex of any of the county's rings.
    """
    inside = F.filter(hits, lambda h: h["inside"] & ~F.exists(
        hits, lambda k: (k["county_fips"] == h["county_fips"]) & k["on_b"]))
    counties = F.array_distinct(F.transform(inside, lambda h: F.struct(
        h["county_fips"].alias("county_fips"), h["county_name"].alias("county_name"),
        h["state_fips"].alias("state_fips"))))
    on_boundary = F.exists(hits, lambda h: h["on_b"])
    return counties, on_boundary


def locate(events: DataFrame, cells: DataFrame, cell_size: float = DEFAULT_CELL_DEGREES,
           keep_unmatched: bool = False, broadcast_cells: bool | None = None,
           broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Events with ``counties`` (array of containing counties) and ``on_boundary``.

    ``events`` needs lon and lat. With ``keep_unmatched`` every event is kept
    (left join), otherwise only events whose cell has candidates.
    """
    g = float(cell_size)
    if broadcast_cells is None:
        broadcast_cells = measure_cells(cells).bytes <= broadcast_bytes
    right = F.broadcast(cells) if broadcast_cells else cells
    keyed = events.withColumn("cx", _cell(F.col("lon"), g)).withColumn("cy", _cell(F.col("lat"), g))
    joined = keyed.join(right, ["cx", "cy"], "left" if keep_unmatched else "inner")
    # Hits are computed once into a column; the two results below only read it.
    hit = joined.select(*events.columns,
                        candidate_hits(F.col("cands"), F.col("lon"), F.col("lat")).alias("hits"))
    counties, on_boundary = containment(F.col("hits"))
    return hit.select(*events.columns, counties.alias("counties"), on_boundary.alias("on_boundary"))


def assign(events: DataFrame, cells: DataFrame, cell_size: float = DEFAULT_CELL_DEGREES,
           **kwargs) -> DataFrame:
    """One row per (event, containing county): the event's columns plus
    county_fips, county_name and state_fips. Events in no county give no row.
    """
    located = locate(events, cells, cell_size, **kwargs)
    # explode_outer plus a filter on the element: a plain explode would let the
    # optimizer add "size(counties) > 0" below the projection, evaluating the
    # whole containment test a second time inside the join condition.
    return (located.select(*events.columns, F.explode_outer("counties").alias("c"))
            .filter(F.col("c").isNotNull())
            .select(*events.columns, "c.county_fips", "c.county_name", "c.state_fips"))

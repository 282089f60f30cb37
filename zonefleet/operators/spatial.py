"""Spatial join of pings to polygon zones.

Catalyst has no spatial index, so the join is written as an equi-join on grid
cells:

1. every zone is exploded onto the grid cells its bounding box touches;
2. cells are grouped into one row each, holding the candidate zones sorted by
   their position in the zone file, so the join never multiplies pings;
3. pings compute their cell with plain arithmetic and join the cell table;
   the exact containment test then runs only against that cell's candidates.

The cell table is broadcast when its estimated size is below a limit checked
when the index is built; above it the join is a regular shuffle join (where
adaptive execution can still split skewed cells).  Zones are validated with
one small action when the index is built, before any ping is read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefleet.functions.geometry import (
    edge_hits,
    hits_boundary,
    is_finite,
    on_boundary,
    ring_edges,
    segment_touches_box,
    strictly_inside,
)

# Upper bound on grid-cell rows; the cell size grows until the index fits.
MAX_INDEX_CELLS = 2_000_000
# Broadcast the cell table only below this estimated size.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


class ZoneError(ValueError):
    """A zone ring is unusable: too few points, a null coordinate or not closed."""


def prepare_zone_polygons(zones: DataFrame) -> DataFrame:
    """Check each ring and add its edge count and bounding box.

    Returns zone_pos, id_zone, valid, edge_count, min_lat, max_lat, min_lng,
    max_lng, followed by the edges (``array<struct<x1,y1,x2,y2>>``) and any
    other input columns.  ``valid`` means at least 4 points, no null
    coordinate and first point equal to the last.
    """
    poly = F.col("polygon")
    n = F.size(poly)
    no_nulls = F.forall(
        poly, lambda p: p.isNotNull() & p["lat"].isNotNull() & p["lng"].isNotNull()
    )
    first, last = F.get(poly, 0), F.get(poly, n - 1)
    closed = (first["lat"] == last["lat"]) & (first["lng"] == last["lng"])
    valid = F.coalesce(poly.isNotNull() & (n >= 4) & no_nulls & closed, F.lit(False))
    lats = F.transform(poly, lambda p: p["lat"])
    lngs = F.transform(poly, lambda p: p["lng"])
    extra = [c for c in zones.columns if c not in ("zone_pos", "id_zone", "polygon")]
    return zones.select(
        "zone_pos",
        "id_zone",
        valid.alias("valid"),
        F.when(poly.isNotNull(), n - 1).cast("int").alias("edge_count"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
        F.array_min(lngs).alias("min_lng"),
        F.array_max(lngs).alias("max_lng"),
        F.when(valid, ring_edges(poly)).alias("edges"),
        "polygon",
        *extra,
    )


def validate_zones(prepared: DataFrame) -> None:
    """Raise ``ZoneError`` if any prepared ring is invalid (runs one small job)."""
    bad = prepared.where(~F.col("valid")).select("zone_pos").limit(10).collect()
    if bad:
        raise ZoneError(f"invalid zone rings at positions {[r.zone_pos for r in bad]}")


@dataclass(frozen=True)
class ZoneIndex:
    """Zones prepared for the cell join.

    ``cells`` holds one row per grid cell touched by some zone's bounding box:

    * ``_zf_full``  -- id of the first zone (in file order) whose interior holds
      the whole cell, or null;
    * ``_zf_first`` -- the zones before that one whose boundary crosses the
      cell, which need the exact point test;
    * ``_zf_cands`` -- every zone meeting the cell, with an ``is_full`` flag,
      for queries that need all containing zones.

    Most pings fall in cells covered by one zone and need no edge test.
    """

    zones: DataFrame
    cells: DataFrame
    cell_size: float
    min_lat: float
    min_lng: float
    max_lat: float
    max_lng: float
    n_cols: int
    broadcast: bool

    def cell_of(self, lat: Column, lng: Column) -> Column:
        """Grid cell of a point, or null outside the zones' overall bounding box."""
        inside = (
            is_finite(lat) & is_finite(lng)
            & (lat >= self.min_lat) & (lat <= self.max_lat)
            & (lng >= self.min_lng) & (lng <= self.max_lng)
        )
        row = F.floor((lat - F.lit(self.min_lat)) / F.lit(self.cell_size))
        col = F.floor((lng - F.lit(self.min_lng)) / F.lit(self.cell_size))
        return F.when(inside, row * F.lit(self.n_cols) + col)

    def cell_table(self) -> DataFrame:
        return F.broadcast(self.cells) if self.broadcast else self.cells


def build_zone_index(zones: DataFrame, validate: bool = True,
                     cells_per_extent: int = 8,
                     payload: tuple[str, ...] = (),
                     max_cells: int = MAX_INDEX_CELLS,
                     max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> ZoneIndex:
    """Validate zones and build the grid-cell table.

    The cell size starts at 1/``cells_per_extent`` of the median zone extent
    and doubles until the index holds at most ``max_cells`` (cell, zone) rows.
    Zones are small and fixed, so this runs a few tiny jobs on the zone table.
    ``payload`` names extra zone columns carried in each cell's candidates.
    """
    all_zones = prepare_zone_polygons(zones)
    prepared = all_zones.where("valid")
    valid = F.col("valid")
    extent = F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lng") - F.col("min_lng"))
    # One small job checks every ring and gathers the statistics of the valid ones.
    stats = all_zones.agg(
        F.count(F.when(~valid, 1)).alias("invalid"),
        F.count(F.when(valid, 1)).alias("n"),
        F.min(F.when(valid, F.col("min_lat"))).alias("min_lat"),
        F.max(F.when(valid, F.col("max_lat"))).alias("max_lat"),
        F.min(F.when(valid, F.col("min_lng"))).alias("min_lng"),
        F.max(F.when(valid, F.col("max_lng"))).alias("max_lng"),
        F.percentile_approx(F.when(valid, extent), 0.5).alias("median_extent"),
        F.avg(F.when(valid, F.col("edge_count"))).alias("avg_edges"),
    ).first()
    if validate and stats["invalid"]:
        validate_zones(all_zones)
    if not stats["n"]:
        raise ZoneError("no zones to index")
    cell_size = (float(stats["median_extent"] or 0.0) / cells_per_extent) or 1.0
    min_lat, max_lat = float(stats["min_lat"]), float(stats["max_lat"])
    min_lng, max_lng = float(stats["min_lng"]), float(stats["max_lng"])

    def span(lo: str, hi: str, origin: float, size: float) -> Column:
        return (F.floor((F.col(hi) - F.lit(origin)) / F.lit(size))
                - F.floor((F.col(lo) - F.lit(origin)) / F.lit(size)) + 1)

    while True:
        total = prepared.agg(F.sum(
            span("min_lat", "max_lat", min_lat, cell_size)
            * span("min_lng", "max_lng", min_lng, cell_size)
        )).first()[0]
        if total <= max_cells:
            break
        cell_size *= 2
    # Divide, then floor, as Spark does for a point's column; // can give one less.
    n_cols = math.floor((max_lng - min_lng) / cell_size) + 1

    def cell_range(lo: str, hi: str, origin: float) -> Column:
        return F.sequence(
            F.floor((F.col(lo) - F.lit(origin)) / F.lit(cell_size)),
            F.floor((F.col(hi) - F.lit(origin)) / F.lit(cell_size)),
        )

    # Cell boxes are padded far beyond rounding error, so a point whose
    # computed cell is c always lies inside c's padded box.
    pad = cell_size * 1e-6
    y0 = F.lit(min_lat) + F.col("_r") * F.lit(cell_size) - F.lit(pad)
    y1 = F.lit(min_lat) + (F.col("_r") + 1) * F.lit(cell_size) + F.lit(pad)
    x0 = F.lit(min_lng) + F.col("_c") * F.lit(cell_size) - F.lit(pad)
    x1 = F.lit(min_lng) + (F.col("_c") + 1) * F.lit(cell_size) + F.lit(pad)
    touches = F.exists("edges", lambda e: segment_touches_box(e, x0, y0, x1, y1))
    centre_inside = strictly_inside(F.col("edges"), (x0 + x1) / 2, (y0 + y1) / 2)

    pairs = (
        prepared
        .select("zone_pos", "id_zone", "edges", *payload,
                F.explode(cell_range("min_lat", "max_lat", min_lat)).alias("_r"),
                cell_range("min_lng", "max_lng", min_lng).alias("_cs"))
        .select("zone_pos", "id_zone", "edges", *payload, "_r", F.explode("_cs").alias("_c"))
        .withColumn("_touch", touches)
        .where(F.col("_touch") | centre_inside)
        .select(
            (F.col("_r") * F.lit(n_cols) + F.col("_c")).alias("_zf_cell"),
            F.struct("zone_pos", "id_zone", (~F.col("_touch")).alias("is_full"), "edges", *payload).alias("_z"),
        )
    )
    cands = F.array_sort(F.collect_list("_z"))
    cells = (
        pairs.groupBy("_zf_cell").agg(cands.alias("_zf_cands"))
        .withColumn("_zf_full_pos", F.array_min(F.transform(
            F.filter("_zf_cands", lambda z: z["is_full"]), lambda z: z["zone_pos"])))
        .select(
            "_zf_cell",
            F.get(F.filter("_zf_cands", lambda z: z["is_full"]), 0)["id_zone"].alias("_zf_full"),
            F.filter("_zf_cands", lambda z: ~z["is_full"] & (
                F.col("_zf_full_pos").isNull() | (z["zone_pos"] < F.col("_zf_full_pos"))
            )).alias("_zf_first"),
            "_zf_cands",
        )
    )
    est_bytes = 2 * int(total) * (64 + 32 * float(stats["avg_edges"] or 4))
    # The cell table is small and used by every join against this index:
    # keep it in executor memory (recomputed from the zones if an executor is lost).
    cells = cells.persist()
    cells.count()
    return ZoneIndex(
        zones=prepared, cells=cells, cell_size=cell_size,
        min_lat=min_lat, min_lng=min_lng, max_lat=max_lat, max_lng=max_lng,
        n_cols=n_cols, broadcast=est_bytes <= max_broadcast_bytes,
    )


def _with_candidates(points: DataFrame, index: ZoneIndex,
                     lat: str = "latitude", lng: str = "longitude", how: str = "inner") -> DataFrame:
    """Points joined with their cell's candidate zones; ``how="left"`` keeps
    points in no indexed cell (with null candidates)."""
    cell = index.cell_of(F.col(lat), F.col(lng))
    return points.withColumn("_zf_cell", cell).join(index.cell_table(), "_zf_cell", how)


def _first_zone_hit(lat: str, lng: str) -> Column:
    """``array(id_zone)`` of the first zone strictly containing the point, or ``array()``."""
    x, y = F.col(lng), F.col(lat)
    partial_ids = F.transform(
        F.filter("_zf_first", lambda z: strictly_inside(z["edges"], x, y)), lambda z: z["id_zone"]
    )
    full = F.when(F.col("_zf_full").isNotNull(), F.array(F.col("_zf_full"))).otherwise(
        F.array().cast("array<bigint>")
    )
    hits = F.when(F.size("_zf_first") > 0, F.concat(partial_ids, full)).otherwise(full)
    return F.slice(F.coalesce(hits, F.array().cast("array<bigint>")), 1, 1)


def _containing(lat: str, lng: str) -> Column:
    x, y = F.col(lng), F.col(lat)
    return F.filter("_zf_cands", lambda z: z["is_full"] | strictly_inside(z["edges"], x, y))


def assign_zones(points: DataFrame, index: ZoneIndex,
                 lat: str = "latitude", lng: str = "longitude", keep_unzoned: bool = True) -> DataFrame:
    """Spatial join: each point gets the id of the first zone (smallest zone_pos)
    that strictly contains it, or null.  One row in, one row out.

    ``id_zone`` is placed after ``ts`` when the input has that column, else last.
    The hit is produced by a generator, so later filters on ``id_zone`` are not
    pushed into (and do not repeat) the containment test.  With
    ``keep_unzoned=False`` points in no zone are dropped.
    """
    cols = [c for c in points.columns if c != "id_zone"]
    order = list(cols)
    order.insert(cols.index("ts") + 1 if "ts" in cols else len(cols), "id_zone")
    joined = _with_candidates(points.select(*cols), index, lat, lng, "left" if keep_unzoned else "inner")
    generate = F.explode_outer if keep_unzoned else F.explode
    return joined.select(*[F.col(c) for c in cols], generate(_first_zone_hit(lat, lng)).alias("id_zone")).select(*order)


def map_to_zone(points: DataFrame, index: ZoneIndex,
                lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Inner form of ``assign_zones``: only points strictly inside some zone."""
    return assign_zones(points, index, lat, lng, keep_unzoned=False)


def zone_memberships(points: DataFrame, index: ZoneIndex,
                     lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Every (point, zone) pair where the zone strictly contains the point.

    Adds ``zone_pos`` and ``id_zone``; a point inside two overlapping zones
    gives two rows, a point in none gives no row.
    """
    cols = [c for c in points.columns if c not in ("zone_pos", "id_zone")]
    joined = _with_candidates(points.select(*cols), index, lat, lng)
    return (
        joined.select(*cols, F.explode(_containing(lat, lng)).alias("_z"))
        .select(*cols, F.col("_z.zone_pos").alias("zone_pos"), F.col("_z.id_zone").alias("id_zone"))
    )


def boundary_hits(points: DataFrame, index: ZoneIndex,
                  lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Points lying exactly on an edge or vertex of at least one zone ring.

    Adds ``boundary_zones`` (rings whose boundary holds the point) and
    ``id_zone`` (the point's first strictly containing zone, or null).
    """
    cols = [c for c in points.columns if c not in ("boundary_zones", "id_zone")]
    x, y = F.col(lng), F.col(lat)
    joined = _with_candidates(points.select(*cols), index, lat, lng)
    partial = F.filter("_zf_cands", lambda z: ~z["is_full"])
    hits = F.transform(partial, lambda z: F.struct(
        z["zone_pos"].alias("zone_pos"), z["id_zone"].alias("id_zone"),
        edge_hits(z["edges"], x, y).alias("h"),
    ))
    with_hits = joined.select(*cols, "_zf_full", "_zf_first", hits.alias("_hits"))
    n_boundary = F.size(F.filter("_hits", lambda h: hits_boundary(h["h"])))
    return (
        with_hits.where(n_boundary > 0)
        .select(*cols, n_boundary.cast("int").alias("boundary_zones"),
                F.get(_first_zone_hit(lat, lng), 0).alias("id_zone"))
    )


__all__ = [
    "ZoneError", "ZoneIndex", "prepare_zone_polygons", "validate_zones", "build_zone_index",
    "assign_zones", "map_to_zone", "zone_memberships", "boundary_hits", "on_boundary",
]

"""Geometry of the zone rings themselves: area, centroid, orientation,
shared boundaries and overlaps.

Candidate zone pairs come from the grid cells of the zone index (an equi-join
on the cell, never a cross join); the exact pair tests then run per pair.
Overlap areas of possibly concave rings are computed with exact rational
arithmetic in a vectorised ``mapInPandas`` helper, one candidate pair per row.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.functions.geometry import orientation_sign
from zonefleet.operators import _polygons
from zonefleet.operators.spatial import ZoneIndex

cloudpickle.register_pickle_by_value(_polygons)


def area_centroid(zones: DataFrame) -> DataFrame:
    """Per zone row: zone_pos, id_zone, area (absolute, square degrees), centroid_lat,
    centroid_lng (area centroid) and counter_clockwise (lat up, lng right).

    The shoelace sums run on coordinates relative to the first vertex, which
    keeps the cancellation error far below the area of small zones.
    """
    poly = F.col("polygon")
    x0, y0 = F.get(poly, 0)["lng"], F.get(poly, 0)["lat"]
    n = F.size(poly)
    rel = F.transform(poly, lambda p: F.struct((p["lng"] - x0).alias("x"), (p["lat"] - y0).alias("y")))
    pairs = F.zip_with(F.slice(rel, 1, n - 1), F.slice(rel, 2, n - 1),
                       lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"),
                                             b["x"].alias("x2"), b["y"].alias("y2")))

    def step(acc: Column, e: Column) -> Column:
        cross = e["x1"] * e["y2"] - e["x2"] * e["y1"]
        return F.struct(
            (acc["a"] + cross).alias("a"),
            (acc["cx"] + (e["x1"] + e["x2"]) * cross).alias("cx"),
            (acc["cy"] + (e["y1"] + e["y2"]) * cross).alias("cy"),
        )

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy"))
    sums = F.aggregate(pairs, zero, step)
    return zones.select("zone_pos", "id_zone", x0.alias("_x0"), y0.alias("_y0"), sums.alias("_s")).select(
        "zone_pos", "id_zone",
        (F.abs(F.col("_s.a")) / 2).alias("area"),
        (F.col("_y0") + F.col("_s.cy") / (3 * F.col("_s.a"))).alias("centroid_lat"),
        (F.col("_x0") + F.col("_s.cx") / (3 * F.col("_s.a"))).alias("centroid_lng"),
        (F.col("_s.a") > 0).alias("counter_clockwise"),
    )


def candidate_pairs(index: ZoneIndex) -> DataFrame:
    """Pairs of zone rows (zone_pos_a < zone_pos_b) whose bounding boxes share a grid cell,
    with both rings' edges: zone_pos_a, id_zone_a, edges_a, zone_pos_b, id_zone_b, edges_b."""
    members = index.cells.select("_zf_cell", F.explode("_zf_cands").alias("_z")).select(
        "_zf_cell", F.col("_z.zone_pos").alias("zone_pos"), F.col("_z.id_zone").alias("id_zone"),
    )
    a = members.select("_zf_cell", F.col("zone_pos").alias("zone_pos_a"), F.col("id_zone").alias("id_zone_a"))
    b = members.select("_zf_cell", F.col("zone_pos").alias("zone_pos_b"), F.col("id_zone").alias("id_zone_b"))
    pairs = (a.join(b, "_zf_cell").where(F.col("zone_pos_a") < F.col("zone_pos_b"))
             .select("zone_pos_a", "id_zone_a", "zone_pos_b", "id_zone_b").distinct())
    ea = index.zones.select(F.col("zone_pos").alias("zone_pos_a"), F.col("edges").alias("edges_a"),
                            F.col("polygon").alias("polygon_a"))
    eb = index.zones.select(F.col("zone_pos").alias("zone_pos_b"), F.col("edges").alias("edges_b"),
                            F.col("polygon").alias("polygon_b"))
    return pairs.join(ea, "zone_pos_a").join(eb, "zone_pos_b")


def _shares_segment(e: Column, f: Column) -> Column:
    """Exact: do segments e and f lie on one line and overlap in positive length?"""
    collinear = (
        (orientation_sign(e["x1"], e["y1"], e["x2"], e["y2"], f["x1"], f["y1"]) == 0)
        & (orientation_sign(e["x1"], e["y1"], e["x2"], e["y2"], f["x2"], f["y2"]) == 0)
    )
    use_x = F.abs(e["x2"] - e["x1"]) >= F.abs(e["y2"] - e["y1"])

    def overlap(a1, a2, b1, b2):
        return F.greatest(F.least(a1, a2), F.least(b1, b2)) < F.least(F.greatest(a1, a2), F.greatest(b1, b2))

    return collinear & F.when(
        use_x, overlap(e["x1"], e["x2"], f["x1"], f["x2"])
    ).otherwise(overlap(e["y1"], e["y2"], f["y1"], f["y2"]))


def adjacent_pairs(index: ZoneIndex) -> DataFrame:
    """Zone pairs whose boundaries share a stretch of positive length:
    zone_pos_a, id_zone_a, zone_pos_b, id_zone_b."""
    pairs = candidate_pairs(index)
    shared = F.exists("edges_a", lambda e: F.exists("edges_b", lambda f: _shares_segment(e, f)))
    return pairs.where(shared).select("zone_pos_a", "id_zone_a", "zone_pos_b", "id_zone_b")


def overlap_pairs(index: ZoneIndex) -> DataFrame:
    """Zone pairs whose interiors overlap in positive area, with that area."""
    pairs = candidate_pairs(index).select("zone_pos_a", "id_zone_a", "zone_pos_b", "id_zone_b",
                                          "polygon_a", "polygon_b")
    schema = T.StructType([
        T.StructField("zone_pos_a", T.LongType()), T.StructField("id_zone_a", T.LongType()),
        T.StructField("zone_pos_b", T.LongType()), T.StructField("id_zone_b", T.LongType()),
        T.StructField("overlap_area", T.DoubleType()),
    ])
    return pairs.mapInPandas(_polygons.overlap_areas, schema).where(F.col("overlap_area") > 0)

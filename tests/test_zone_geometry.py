"""Overlap areas and nearest zones on hand-made rings with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonefleet.operators import _polygons, nearest
from zonefleet.operators.nearest import nearest_zones
from zonefleet.operators.spatial import assign_zones, build_zone_index
from zonefleet.operators.zone_geometry import adjacent_pairs, overlap_pairs

ZONE_SCHEMA = "zone_pos bigint, id_zone bigint, city string, zone_name string, polygon array<struct<lat:double,lng:double>>"


def ring(*xy):
    pts = [{"lat": float(y), "lng": float(x)} for x, y in xy]
    return pts + [pts[0]]


ZONES = [
    (0, 10, "T", None, ring((0, 0), (2, 0), (2, 2), (0, 2))),
    (1, 11, "T", None, ring((1, 1), (3, 1), (3, 3), (1, 3))),            # overlaps 0 in a 1 x 1 square
    (2, 12, "T", None, ring((2, 0), (4, 0), (4, 1), (2, 1))),            # shares an edge with 0, touches 1
    (3, 13, "T", None, ring((0, 0), (0, 2), (2, 2), (2, 0))),            # the same square as 0, clockwise
    (4, 14, "T", None, ring((5, 0), (7, 0), (7, 1), (6, 1), (6, 2), (5, 2))),  # concave L
    (5, 15, "T", None, ring((5.5, 0.5), (6.5, 0.5), (6.5, 1.5), (5.5, 1.5))),  # crosses the L's notch
]


@pytest.fixture(scope="module")
def index(spark):
    return build_zone_index(spark.createDataFrame(ZONES, ZONE_SCHEMA))


def test_overlap_areas(index):
    got = {(r.zone_pos_a, r.zone_pos_b): r.overlap_area for r in overlap_pairs(index).collect()}
    assert got.keys() == {(0, 1), (0, 3), (1, 3), (4, 5)}
    assert got[(0, 1)] == pytest.approx(1.0)
    assert got[(0, 3)] == pytest.approx(4.0)
    assert got[(1, 3)] == pytest.approx(1.0)
    assert got[(4, 5)] == pytest.approx(0.75)


def test_shared_edges(index):
    got = {(r.zone_pos_a, r.zone_pos_b) for r in adjacent_pairs(index).collect()}
    assert (0, 2) in got and (0, 3) in got and (4, 5) not in got


def test_intersection_area_helper_is_exact_on_touching_rings():
    a = ring((0, 0), (1, 0), (1, 1), (0, 1))
    b = ring((1, 0), (2, 0), (2, 1), (1, 1))
    assert _polygons.intersection_area(a, b) == 0.0
    assert _polygons.intersection_area(a, a) == 1.0


def test_nearest_zone_of_points_near_and_far(spark):
    rng = np.random.default_rng(5)
    rings = [ring((0, 0), (1, 0), (1, 1), (0, 1)), ring((1, 0), (2, 0), (2, 1), (1, 1)), ring((30, 0), (60, 30), (30, 1))]
    for x, y, size in np.column_stack([rng.uniform(-40, 40, (30, 2)), rng.uniform(0.05, 2, 30)]):
        rings.append(ring((x, y), (x + size, y + size / 3), (x + size / 2, y + size)))
    zones = [(i, 100 + i, r) for i, r in enumerate(rings)]
    index = build_zone_index(spark.createDataFrame(zones, "zone_pos long, id_zone long, polygon array<struct<lat:double,lng:double>>"))
    places = [*map(tuple, rng.uniform(-60, 60, (150, 2))), (1.0, -0.01), (1.0, 1.0), (1.0, 0.5), (59.0, 1.0), (999.0, 12.0), (-1e300, 5.0), (0.0, 1e18)]
    points = spark.createDataFrame([(i, float(y), float(x)) for i, (x, y) in enumerate(places)], "n int, latitude double, longitude double")
    outside = assign_zones(points, index).where("id_zone is null").drop("id_zone")
    rows = nearest_zones(outside, index).collect()
    assert len(rows) == outside.count() > 100
    for r in rows:
        best = min((math.hypot(*_to_segment(r.longitude, r.latitude, a, b)), i) for i, polygon in enumerate(rings) for a, b in zip(polygon, polygon[1:]))
        assert math.isclose(r.distance_deg, best[0], rel_tol=1e-9, abs_tol=1e-12)
        if abs(r.longitude) < 1e3 and abs(r.latitude) < 1e3:
            assert (r.zone_pos, r.id_zone) == (best[1], 100 + best[1])
    shared = {places[r.n]: (r.zone_pos, r.distance_deg) for r in rows}
    assert shared[1.0, 0.5] == (0, 0.0) and shared[1.0, 1.0] == (0, 0.0) and shared[1.0, -0.01] == (0, 0.01)


def test_scattered_points_share_few_searches(spark, monkeypatch):
    written, write = {}, nearest.written_once
    monkeypatch.setattr(nearest, "written_once", lambda df, label: written.setdefault(label, write(df, label)))
    index = build_zone_index(spark.createDataFrame([(0, 10, ring((0, 0), (1, 0), (1, 1), (0, 1)))], "zone_pos long, id_zone long, polygon array<struct<lat:double,lng:double>>"))
    points = spark.range(20_000).select((F.col("id") % 141 - 170).cast("double").alias("latitude"), (F.col("id") / 141).alias("longitude"))
    assert nearest_zones(points, index).count() == 20_000
    assert all(table.count() < 10_000 for label, table in written.items() if label != "unzoned-points")


def _to_segment(x, y, a, b):
    dx, dy = b["lng"] - a["lng"], b["lat"] - a["lat"]
    t = min(1.0, max(0.0, ((x - a["lng"]) * dx + (y - a["lat"]) * dy) / (dx * dx + dy * dy)))
    return (x - b["lng"], y - b["lat"]) if t == 1 else (x - a["lng"] - t * dx, y - a["lat"] - t * dy)

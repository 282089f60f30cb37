"""Zone assignment against an exact winding-number model on hand-made zones."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from zonefleet.operators.spatial import (
    ZoneError,
    assign_zones,
    boundary_hits,
    build_zone_index,
    map_to_zone,
    prepare_zone_polygons,
    zone_memberships,
)

ZONE_SCHEMA = "zone_pos bigint, id_zone bigint, city string, zone_name string, polygon array<struct<lat:double,lng:double>>"


def ring(*xy):
    pts = [{"lat": float(y), "lng": float(x)} for x, y in xy]
    return pts + [pts[0]]


# Made-up zones: two unit cells sharing an edge, an overlapping rectangle listed
# later with a smaller id, a concave L, a clockwise square, and a slanted quad.
ZONES = [
    (0, 40, "T", "cell a", ring((0, 0), (1, 0), (1, 1), (0, 1))),
    (1, 30, "T", "cell b", ring((1, 0), (2, 0), (2, 1), (1, 1))),
    (2, 5, "T", "overlap", ring((0.5, 0.25), (1.5, 0.25), (1.5, 0.75), (0.5, 0.75))),
    (3, 60, "T", None, ring((3, 0), (5, 0), (5, 1), (4, 1), (4, 2), (3, 2))),
    (4, 70, "T", "clockwise", ring((6, 0), (6, 1), (7, 1), (7, 0))),
    (5, 80, "T", "slanted", ring((8, 0), (11, 1), (10, 3), (8, 2))),
]


def winding_inside(pt, pts) -> int:
    """1 strictly inside, 0 on the boundary, -1 outside; exact in fractions."""
    x, y = (Fraction(v) for v in pt)
    p = [(Fraction(q["lng"]), Fraction(q["lat"])) for q in pts]
    wn = 0
    for (x1, y1), (x2, y2) in zip(p, p[1:]):
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return 0
        if y1 <= y < y2 and c > 0:
            wn += 1
        elif y2 <= y < y1 and c < 0:
            wn -= 1
    return 1 if wn else -1


def model_zone(pt):
    if not all(math.isfinite(v) for v in pt):
        return None
    hits = [(pos, zid) for pos, zid, _, _, poly in ZONES if winding_inside(pt, poly) == 1]
    return min(hits)[1] if hits else None


POINTS = [
    (0.25, 0.5), (0.75, 0.5), (1.25, 0.5), (1.75, 0.9),  # interiors and the overlap
    (1.0, 0.1), (1.0, 0.5),  # on the shared edge: neither cell; overlap holds (1.0, 0.5)
    (0.0, 0.0), (2.0, 1.0), (0.5, 0.25),  # vertices
    (4.5, 1.5), (3.5, 1.5), (3.5, 0.5), (4.0, 1.5), (4.5, 1.0),  # concave L notch and edges
    (6.5, 0.5), (6.0, 0.5), (3.2, 1.0),  # clockwise ring; a point level with a vertex
    (9.5, 0.5), (9.0, 2.5), (9.5, 1.5), (10.5, 2.0),  # slanted edges
    (9.5, 0.5 + 1e-12), (9.5, 0.5 - 1e-12),  # just off a slanted edge
    (float("nan"), 0.5), (float("inf"), 0.5), (0.5, float("nan")), (100.0, 100.0), (-0.0, 0.5),
]


@pytest.fixture(scope="module")
def index(spark):
    return build_zone_index(spark.createDataFrame(ZONES, ZONE_SCHEMA))


def points_df(spark, pts):
    rows = [(f"p{i}", float(y), float(x)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "driver string, latitude double, longitude double")


def test_assign_matches_exact_model(spark, index):
    got = {r.driver: r.id_zone for r in assign_zones(points_df(spark, POINTS), index).collect()}
    want = {f"p{i}": model_zone(p) for i, p in enumerate(POINTS)}
    assert got == want


def test_slanted_edge_point_is_on_boundary(spark, index):
    # (9.5, 0.5) lies exactly on the edge (8,0)-(11,1) in binary doubles.
    assert model_zone((9.5, 0.5)) is None
    rows = boundary_hits(points_df(spark, [(9.5, 0.5)]), index).collect()
    assert [(r.boundary_zones, r.id_zone) for r in rows] == [(1, None)]


def test_map_to_zone_drops_unzoned_and_keeps_repeats(spark, index):
    pts = [(0.25, 0.5), (0.25, 0.5), (1.0, 0.1), (100, 100)]
    out = map_to_zone(points_df(spark, pts), index).collect()
    assert sorted(r.id_zone for r in out) == [40, 40]


def test_memberships_list_every_containing_zone(spark, index):
    out = zone_memberships(points_df(spark, [(0.75, 0.5), (1.0, 0.5)]), index).collect()
    assert sorted((r.driver, r.zone_pos) for r in out) == [("p0", 0), ("p0", 2), ("p1", 2)]


def test_dense_random_points_match_model(spark, index):
    import random

    rng = random.Random(11)
    pts = [(rng.choice([rng.uniform(-0.5, 11.5), rng.randrange(0, 23) / 2]),
            rng.choice([rng.uniform(-0.5, 3.5), rng.randrange(0, 8) / 4])) for _ in range(3000)]
    got = {r.driver: r.id_zone for r in assign_zones(points_df(spark, pts), index).collect()}
    want = {f"p{i}": model_zone(p) for i, p in enumerate(pts)}
    assert got == want


def test_bad_rings_fail_the_load(spark):
    bad = [
        (0, 1, "T", None, [{"lat": 0.0, "lng": 0.0}, {"lat": 1.0, "lng": 0.0}, {"lat": 1.0, "lng": 1.0},
                           {"lat": 0.0, "lng": 1.0}]),  # not closed
        (1, 2, "T", None, ring((0, 0), (1, 0))),  # three points
        (2, 3, "T", None, ring((0, 0), (1, 0), (1, 1)) + [{"lat": None, "lng": 1.0}]),  # null coordinate
        (3, 4, "T", None, ring((0, 0), (1, 0), (1, 1))),  # valid triangle
    ]
    zones = spark.createDataFrame(bad, ZONE_SCHEMA)
    valid = {r.zone_pos: r.valid for r in prepare_zone_polygons(zones).collect()}
    assert valid == {0: False, 1: False, 2: False, 3: True}
    with pytest.raises(ZoneError):
        build_zone_index(zones)


def test_plan_joins_cells_without_python_or_cartesian(spark, index):
    plan = assign_zones(points_df(spark, POINTS), index)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert assign_zones(points_df(spark, POINTS), index).where(F.col("id_zone").isNull()).count() >= 1

"""Planar and spherical geometry as Spark column expressions.

Points are (x, y) = (longitude, latitude) in degrees, treated as planar.  The
containment test is the even-odd rule with boundary points excluded, decided
exactly on the stored doubles:

* every test reduces to the sign of the orientation determinant
  ``(x2-x1)(y-y1) - (y2-y1)(x-x1)``;
* the sign is taken from double arithmetic when it exceeds a forward error
  bound (Shewchuk's orient2d filter, with a generous constant);
* otherwise -- a point within rounding error of an edge's line -- the sign is
  recomputed exactly: coordinates are scaled by a power of two into integers
  and the determinant is evaluated in 38-digit decimals.

No division is used, so ANSI mode never raises on these expressions.  All
functions take and return ``Column`` objects and can be used inside
higher-order functions (``filter``, ``exists``, ``aggregate``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative error bound for the double determinant; 3.3e-16 suffices in theory.
_FILTER_BOUND = 1e-15
EARTH_RADIUS_M = 6371008.8


def _exact_scale_exponent(*values: Column) -> Column:
    """A binary exponent E with every value times 2**(52-E) an exact integer.

    E is one below floor(log2) of the smallest non-zero magnitude, which is at
    most the true exponent of every value; zero values impose no constraint.
    """
    smallest = F.least(*[F.when(v != 0, F.abs(v)) for v in values])
    return F.coalesce(F.floor(F.log2(smallest)) - 1, F.lit(0))


def _scaled_integer(v: Column, exponent: Column) -> Column:
    return (v * F.pow(F.lit(2.0), F.lit(52) - exponent)).try_cast("bigint").cast("decimal(20,0)")


def _exact_orientation_sign(x1, y1, x2, y2, x, y) -> Column:
    ex = _exact_scale_exponent(x1, x2, x)
    ey = _exact_scale_exponent(y1, y2, y)
    X1, X2, X = (_scaled_integer(v, ex) for v in (x1, x2, x))
    Y1, Y2, Y = (_scaled_integer(v, ey) for v in (y1, y2, y))
    det = F.try_subtract(
        F.try_multiply(X2 - X1, Y - Y1),
        F.try_multiply(Y2 - Y1, X - X1),
    )
    return F.signum(det).cast("int")


def orientation_sign(x1, y1, x2, y2, x, y) -> Column:
    """Exact sign (-1, 0, 1) of ``(x2-x1)(y-y1) - (y2-y1)(x-x1)``.

    Positive when (x, y) lies left of the directed line from (x1, y1) to (x2, y2).
    """
    left = (x2 - x1) * (y - y1)
    right = (y2 - y1) * (x - x1)
    det = left - right
    bound = F.lit(_FILTER_BOUND) * (F.abs(left) + F.abs(right))
    return (
        F.when(F.abs(det) > bound, F.signum(det).cast("int"))
        .when((left == 0) & (right == 0), F.lit(0))
        .otherwise(F.coalesce(_exact_orientation_sign(x1, y1, x2, y2, x, y),
                              F.signum(det).cast("int")))
    )


def ring_edges(polygon: Column) -> Column:
    """Edges of a closed ring ``array<struct<lat,lng>>`` as ``array<struct<x1,y1,x2,y2>>``."""
    n = F.size(polygon)
    return F.zip_with(
        F.slice(polygon, 1, n - 1),
        F.slice(polygon, 2, n - 1),
        lambda a, b: F.struct(
            a["lng"].alias("x1"), a["lat"].alias("y1"),
            b["lng"].alias("x2"), b["lat"].alias("y2"),
        ),
    )


def _on_edge(e: Column, x: Column, y: Column, sign: Column) -> Column:
    return (
        (sign == 0)
        & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
    )


def _edge_sign(e: Column, x: Column, y: Column) -> Column:
    return orientation_sign(e["x1"], e["y1"], e["x2"], e["y2"], x, y)


def edge_hits(edges: Column, x: Column, y: Column) -> Column:
    """Fold a ring's edges into an int: bit 1 set when (x, y) lies on an edge,
    bit 0 the parity of edges crossed by the ray from (x, y) towards +x."""
    # Signs first, so each edge's determinant is evaluated once.
    signed = F.transform(edges, lambda e: F.struct(e.alias("e"), _edge_sign(e, x, y).alias("s")))

    def step(acc: Column, es: Column) -> Column:
        e, s = es["e"], es["s"]
        straddles = (e["y1"] > y) != (e["y2"] > y)
        crosses = straddles & ((s > 0) == (e["y2"] > e["y1"]))
        flags = F.when(_on_edge(e, x, y, s), F.lit(2)).otherwise(F.lit(0))
        return acc.bitwiseOR(flags).bitwiseXOR(F.when(crosses, F.lit(1)).otherwise(F.lit(0)))

    return F.aggregate(signed, F.lit(0), step)


def hits_inside(hits: Column) -> Column:
    """``edge_hits`` result meaning strictly inside: odd crossings, on no edge."""
    return hits == 1


def hits_boundary(hits: Column) -> Column:
    """``edge_hits`` result meaning on an edge or vertex."""
    return hits >= 2


def strictly_inside(edges: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is inside the ring by the even-odd rule and on no edge."""
    return hits_inside(edge_hits(edges, x, y))


def on_boundary(edges: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies exactly on an edge or vertex of the ring."""
    return F.exists(edges, lambda e: _on_edge(e, x, y, _edge_sign(e, x, y)))


def segment_touches_box(e: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Conservative test: may the segment ``e`` meet the closed box [x0,x1] x [y0,y1]?

    Exact enough for boxes padded well beyond double rounding: it can only
    answer True for a segment passing within rounding error of the box.
    """
    overlap = (
        (F.greatest(e["x1"], e["x2"]) >= x0) & (F.least(e["x1"], e["x2"]) <= x1)
        & (F.greatest(e["y1"], e["y2"]) >= y0) & (F.least(e["y1"], e["y2"]) <= y1)
    )
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]

    def side(px: Column, py: Column) -> Column:
        return dx * (py - e["y1"]) - dy * (px - e["x1"])

    sides = [side(x0, y0), side(x0, y1), side(x1, y0), side(x1, y1)]
    return overlap & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6371008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def point_segment_distance(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance from (x, y) to the closed segment from (x1, y1) to (x2, y2)."""
    dx, dy = x2 - x1, y2 - y1
    along, length = (x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy
    return (F.when(along <= 0, F.hypot(x - x1, y - y1)).when(along >= length, F.hypot(x - x2, y - y2))
            .otherwise(F.abs(dx * (y - y1) - dy * (x - x1)) / F.sqrt(length)))


def nearest_on_segment(x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """The place (x, y) on the closed segment from (x1, y1) to (x2, y2) that is nearest to (x, y)."""
    dx, dy = x2 - x1, y2 - y1
    along, length = (x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy
    part = F.when(along <= 0, 0.0).when(along >= length, 1.0).otherwise(along / length)
    return F.struct((x1 + part * dx).alias("x"), (y1 + part * dy).alias("y"))

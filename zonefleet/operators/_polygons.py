"""Exact overlap area of two simple rings, run per candidate pair in ``mapInPandas``.

Self-contained (standard library and pandas only) so it is pickled by value.

The area of A intersect B is the boundary integral of x dy over the boundary
of the intersection, which consists of the parts of A's edges inside B, the
parts of B's edges inside A, and the boundary stretches the rings share with
the same direction (counted once).  Both rings are first turned
counter-clockwise; all arithmetic is in exact fractions of the stored doubles.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd



def _ring(points) -> list[tuple[Fraction, Fraction]]:
    pts = [(Fraction(float(p["lng"])), Fraction(float(p["lat"]))) for p in points]
    if len(pts) > 1 and pts[0] == pts[-1]:
        pts = pts[:-1]
    area2 = sum(pts[i][0] * pts[(i + 1) % len(pts)][1] - pts[(i + 1) % len(pts)][0] * pts[i][1]
                for i in range(len(pts)))
    return pts if area2 >= 0 else pts[::-1]


def _edges(ring):
    return [(ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring))]


def _cross(ax, ay, bx, by):
    return ax * by - ay * bx


def _classify(pt, ring) -> int:
    """1 inside, 0 on the boundary, -1 outside (even-odd rule)."""
    x, y = pt
    inside = False
    for (x1, y1), (x2, y2) in _edges(ring):
        c = _cross(x2 - x1, y2 - y1, x - x1, y - y1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return 0
        if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
            inside = not inside
    return 1 if inside else -1


def _cut_params(p, q, other) -> list[Fraction]:
    """Parameters in [0, 1] where edge p->q meets the boundary of ``other``."""
    ts = {Fraction(0), Fraction(1)}
    dx, dy = q[0] - p[0], q[1] - p[1]
    len2 = dx * dx + dy * dy
    for r, s in _edges(other):
        ex, ey = s[0] - r[0], s[1] - r[1]
        d = _cross(dx, dy, ex, ey)
        rx, ry = r[0] - p[0], r[1] - p[1]
        if d != 0:
            t = _cross(rx, ry, ex, ey) / d
            u = _cross(rx, ry, dx, dy) / d
            if 0 <= t <= 1 and 0 <= u <= 1:
                ts.add(t)
        elif _cross(rx, ry, dx, dy) == 0 and len2:
            for w in (r, s):
                t = ((w[0] - p[0]) * dx + (w[1] - p[1]) * dy) / len2
                if 0 <= t <= 1:
                    ts.add(t)
    return sorted(ts)


def _same_direction_on_boundary(a, b, ring) -> bool:
    """Is the segment a->b along an edge of ``ring`` with the same direction?"""
    dx, dy = b[0] - a[0], b[1] - a[1]
    for r, s in _edges(ring):
        ex, ey = s[0] - r[0], s[1] - r[1]
        if _cross(dx, dy, ex, ey) == 0 and _cross(a[0] - r[0], a[1] - r[1], ex, ey) == 0:
            if dx * ex + dy * ey > 0:
                return True
    return False


def _boundary_integral(ring, other, keep_shared: bool) -> Fraction:
    total = Fraction(0)
    for p, q in _edges(ring):
        ts = _cut_params(p, q, other)
        for t0, t1 in zip(ts, ts[1:]):
            if t0 == t1:
                continue
            a = (p[0] + (q[0] - p[0]) * t0, p[1] + (q[1] - p[1]) * t0)
            b = (p[0] + (q[0] - p[0]) * t1, p[1] + (q[1] - p[1]) * t1)
            mid = ((a[0] + b[0]) / 2, (a[1] + b[1]) / 2)
            where = _classify(mid, other)
            if where == 1 or (where == 0 and keep_shared and _same_direction_on_boundary(a, b, other)):
                total += (a[0] + b[0]) / 2 * (b[1] - a[1])
    return total


def intersection_area(points_a, points_b) -> float:
    """Exact area of the intersection of two simple rings, as a double."""
    ra, rb = _ring(points_a), _ring(points_b)
    if len(ra) < 3 or len(rb) < 3:
        return 0.0
    area = _boundary_integral(ra, rb, keep_shared=True) + _boundary_integral(rb, ra, keep_shared=False)
    return float(max(area, Fraction(0)))


def overlap_areas(frames):
    """mapInPandas body: candidate pairs with polygon_a/polygon_b -> overlap_area."""
    for pdf in frames:
        areas = [intersection_area(a, b) for a, b in zip(pdf["polygon_a"], pdf["polygon_b"])]
        yield pd.DataFrame({
            "zone_pos_a": pdf["zone_pos_a"].astype("int64"),
            "id_zone_a": pdf["id_zone_a"].astype("int64"),
            "zone_pos_b": pdf["zone_pos_b"].astype("int64"),
            "id_zone_b": pdf["id_zone_b"].astype("int64"),
            "overlap_area": pd.Series(areas, dtype="float64"),
        })

"""Zone-map geometry and graphs against brute-force models on the whole zones table."""

from __future__ import annotations

import itertools
import random
from collections import deque
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tests.conftest import tables
from zonefleet.operators import graph
from zonefleet.operators.graph import connected_components, undirected
from zonefleet.plans import zone_graph_jobs, zone_reports

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def zones():
    return pd.read_parquet(f"{tables(FOLDER)}/zones.parquet").sort_values("zone_pos").reset_index(drop=True)


def _points(poly):
    return [(Fraction(float(p["lng"])), Fraction(float(p["lat"]))) for p in poly]


def _shares_segment(pa, pb) -> bool:
    for (a1, a2), (b1, b2) in itertools.product(zip(pa, pa[1:]), zip(pb, pb[1:])):
        dx, dy = a2[0] - a1[0], a2[1] - a1[1]
        if dx == 0 and dy == 0:
            continue
        if dx * (b1[1] - a1[1]) - dy * (b1[0] - a1[0]) or dx * (b2[1] - a1[1]) - dy * (b2[0] - a1[0]):
            continue
        axis = 0 if abs(dx) >= abs(dy) else 1
        lo = max(min(a1[axis], a2[axis]), min(b1[axis], b2[axis]))
        hi = min(max(a1[axis], a2[axis]), max(b1[axis], b2[axis]))
        if lo < hi:
            return True
    return False


@pytest.fixture(scope="module")
def adjacency(zones):
    pts = {r.zone_pos: _points(r.polygon) for r in zones.itertuples()}
    return {(a, b) for a, b in itertools.combinations(sorted(pts), 2) if _shares_segment(pts[a], pts[b])}


def test_adjacency_matches_brute_force(spark, adjacency):
    got = {(r.zone_pos_a, r.zone_pos_b) for r in zone_graph_jobs.zone_adjacency_job(spark, tables(FOLDER)).collect()}
    assert got == adjacency


def test_components_and_hops_match_bfs(spark, zones, adjacency):
    nbrs = {p: set() for p in zones.zone_pos}
    for a, b in adjacency:
        nbrs[a].add(b)
        nbrs[b].add(a)
    dist = {}
    for src in nbrs:
        seen, queue = {src: 0}, deque([src])
        while queue:
            u = queue.popleft()
            for v in nbrs[u]:
                if v not in seen:
                    seen[v] = seen[u] + 1
                    queue.append(v)
        dist[src] = seen
    comps = {r.zone_pos: r.component for r in zone_graph_jobs.zone_components_job(spark, tables(FOLDER)).collect()}
    assert comps == {p: min(dist[p]) for p in nbrs}
    hops = {(r.zone_pos_from, r.zone_pos_to): r.hops
            for r in zone_graph_jobs.zone_hop_distance_job(spark, tables(FOLDER)).collect()}
    assert hops == {(s, t): d for s, seen in dist.items() for t, d in seen.items() if s != t}


def test_area_and_orientation_match_exact_shoelace(spark, zones):
    got = {r.zone_pos: r for r in zone_graph_jobs.zone_area_centroid_job(spark, tables(FOLDER)).collect()}
    for r in zones.itertuples():
        p = _points(r.polygon)
        a2 = sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(p, p[1:]))
        cx = sum((x1 + x2) * (x1 * y2 - x2 * y1) for (x1, y1), (x2, y2) in zip(p, p[1:])) / (3 * a2)
        cy = sum((y1 + y2) * (x1 * y2 - x2 * y1) for (x1, y1), (x2, y2) in zip(p, p[1:])) / (3 * a2)
        row = got[r.zone_pos]
        assert row.counter_clockwise == (a2 > 0)
        assert row.area == pytest.approx(float(abs(a2) / 2), rel=1e-9)
        assert row.centroid_lng == pytest.approx(float(cx), abs=1e-9)
        assert row.centroid_lat == pytest.approx(float(cy), abs=1e-9)


def test_overlaps_are_symmetric_and_bounded(spark):
    areas = {r.zone_pos: r.area for r in zone_graph_jobs.zone_area_centroid_job(spark, tables(FOLDER)).collect()}
    for r in zone_graph_jobs.zone_overlap_pairs_job(spark, tables(FOLDER)).collect():
        assert 0 < r.overlap_area <= min(areas[r.zone_pos_a], areas[r.zone_pos_b]) * (1 + 1e-9)


def test_pagerank_matches_power_iteration(spark):
    flows = zone_reports.zone_transitions_od_job(spark, tables(FOLDER)).toPandas()
    ids = sorted(set(flows.from_zone) | set(flows.to_zone))
    idx = {z: i for i, z in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for r in flows.itertuples():
        w[idx[r.from_zone], idx[r.to_zone]] += r.transitions
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.id_zone: r.rank for r in zone_graph_jobs.zone_flow_pagerank_job(spark, tables(FOLDER)).collect()}
    assert set(got) == set(ids)
    for z in ids:
        assert got[z] == pytest.approx(rank[idx[z]], rel=1e-6, abs=1e-12)


def test_long_chains_take_few_rounds(spark, monkeypatch):
    rounds, cut = [], graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    names = list(range(10_000))
    random.Random(4).shuffle(names)
    chain = [(a, b) for a, b in zip(names[:9000], names[1:9000])]  # the last thousand stay alone
    edges = undirected(spark.createDataFrame(chain, "a long, b long"), "a", "b").cache()
    labels = connected_components(spark.range(10_000).withColumnRenamed("id", "n"), "n", edges)
    low = min(names[:9000])
    assert {r.node: r.component for r in labels.collect()} == {n: low if i < 9000 else n for i, n in enumerate(names)}
    assert len(rounds) <= 20

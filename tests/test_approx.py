"""Approximate queries against exact answers and their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

from tests.conftest import tables
from tests.rows import duckdb_rows
from zonefleet.plans import ping_quality, zone_reports
from zonefleet.plans.reference_sql import ZONED

FOLDER = "sf0.01"
CLEAN = ("driver IS NOT NULL AND ts IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")


def _duck(sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("pings", "zones"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables(FOLDER)}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_driver_estimates_within_bound(spark):
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(
        ZONED + "SELECT id_zone, CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT driver) FROM zoned GROUP BY ALL",
        tables(FOLDER)).rows}
    got = {(r.id_zone, r.day): r.drivers_estimate
           for r in zone_reports.approx_distinct_drivers_per_zone_day_job(spark, tables(FOLDER)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= max(0.05 * exact[k], 1) for k in exact)


def test_count_min_estimates_within_bound(spark):
    exact = dict(_duck(f"SELECT driver, count(*) FROM pings WHERE {CLEAN} GROUP BY driver"))
    n = sum(exact.values())
    got = {r.driver: r.pings_estimate for r in ping_quality.approx_driver_ping_counts_job(spark, tables(FOLDER)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.001 * n for d in exact)


def test_gap_percentiles_within_rank_tolerance(spark):
    rows = _duck(f"""
        WITH t AS (SELECT DISTINCT driver, ts FROM pings WHERE {CLEAN}),
        g AS (SELECT driver, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY driver ORDER BY ts))) / 1e6 AS gap FROM t)
        SELECT driver, list(gap ORDER BY gap) FROM g WHERE gap IS NOT NULL GROUP BY driver""")
    gaps = dict(rows)
    got = {r.driver: r for r in ping_quality.approx_gap_percentiles_job(spark, tables(FOLDER)).collect()}
    assert set(got) == set(gaps)
    for driver, values in gaps.items():
        n = len(values)
        assert got[driver].gaps == n
        tol = max(1, math.ceil(0.01 * n))
        for q, value in ((50, got[driver].p50_s), (90, got[driver].p90_s), (99, got[driver].p99_s)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, value, rel_tol=1e-12, abs_tol=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def _rows(df) -> Counter:
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())


def test_sample_is_a_repeatable_subset(spark):
    first = _rows(ping_quality.sample_pings_per_driver_job(spark, tables(FOLDER)))
    again = _rows(ping_quality.sample_pings_per_driver_job(spark, tables(FOLDER)))
    assert first == again
    everything = _rows(ping_quality.drop_null_pings_job(spark, tables(FOLDER)))
    rows = sum(everything.values())
    assert not (first - everything)
    assert 0.5 * 0.01 * rows <= sum(first.values()) <= 1.5 * 0.01 * rows


def test_prefix_filtered_pairs_equal_all_pairs(spark):
    import random

    from zonefleet.plans.zone_reports import shared_cell_pairs

    rng = random.Random(9)
    rows = set()
    for d in range(40):  # made-up drivers; cell (1, 0) is crowded by everyone
        rows.add((f"d{d:02d}", 1, 0))
        for _ in range(rng.randrange(2, 25)):
            rows.add((f"d{d:02d}", rng.randrange(1, 4), rng.randrange(0, 12)))
    occ = spark.createDataFrame(sorted(rows), "driver string, id_zone bigint, minute bigint")
    got = {(r.driver_a, r.driver_b): r.shared_minutes for r in shared_cell_pairs(occ, 5).collect()}
    cells = {}
    for d, z, m in rows:
        cells.setdefault(d, set()).add((z, m))
    want = {}
    for a in cells:
        for b in cells:
            if a < b and len(cells[a] & cells[b]) >= 5:
                want[(a, b)] = len(cells[a] & cells[b])
    assert got == want and want


def test_repeated_rows_share_a_minute_once(spark):
    from zonefleet.plans.zone_reports import shared_cell_pairs

    rows = [(d, 1, m) for d in ("a", "b") for m in range(57, 62)] + [("c", 1, m) for m in range(57, 61)]
    occ = spark.createDataFrame(rows * 2, "driver string, id_zone bigint, minute bigint")
    assert [tuple(r) for r in shared_cell_pairs(occ, 5).collect()] == [("a", "b", 5)]

"""Trips, thinned tracks, minute positions and erased rows against plain sequential models."""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from zonefleet.operators import thinning
from zonefleet.operators.intervals import mark_within
from zonefleet.operators.spatial import assign_zones
from zonefleet.plans import ping_quality, storage_jobs, track_jobs
from zonefleet.plans.common import clean_pings, zone_index
from zonefleet.sources.pings import read_table
from zonefleet.sources.versions import VersionedTable

FOLDER = "sf0.001"


def metres(a, b):
    la, lb = math.radians(a[1]), math.radians(b[1])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


@pytest.fixture(scope="module")
def tracks(spark):
    """Per driver its distinct possible positions (micros, latitude, longitude) in order."""
    found = defaultdict(set)
    for r in clean_pings(spark, tables(FOLDER)).select("driver", F.unix_micros("ts").alias("us"), "latitude", "longitude").collect():
        if abs(r.latitude) <= 90 and abs(r.longitude) <= 180:
            found[r.driver].add((r.us, r.latitude, r.longitude))
    return {d: sorted(points) for d, points in found.items()}


def micros(df, *columns):
    return df.withColumns({c: F.unix_micros(c) for c in columns})


def test_trips_match_a_sequential_walk(spark, tracks):
    stays = defaultdict(list)
    for r in micros(ping_quality.stay_points_job(spark, tables(FOLDER)), "stay_start", "stay_end").collect():
        stays[r.driver].append((r.stay_start, r.stay_end))
    want = {}
    for driver, points in tracks.items():
        trip, before = [], None
        for p in [*points, None]:
            still = p is None or any(a <= p[0] <= b for a, b in stays[driver])
            if trip and (still or p[0] - before[0] > 600_000_000):
                if len(trip) > 1:
                    steps = [metres(a, b) for a, b in zip(trip, trip[1:]) if a[0] < b[0] and metres(a, b) / (b[0] - a[0]) * 1e6 <= 70]
                    want[driver, trip[0][0]] = trip[0], trip[-1], len(trip), sum(steps) / 1000
                trip = []
            if not still:
                trip.append(p)
            before = p
    rows = micros(track_jobs.driver_trips_job(spark, tables(FOLDER)), "trip_start", "trip_end").collect()
    assert len(rows) == len(want) > 50
    ends = spark.createDataFrame(sorted({p[1:] for a, b, *_ in want.values() for p in (a, b)}), "latitude double, longitude double")
    zone = {(r.latitude, r.longitude): r.id_zone for r in assign_zones(ends, zone_index(spark, tables(FOLDER))).collect()}
    for r in rows:
        first, last, n, km = want[r.driver, r.trip_start]
        assert (r.trip_end, r.pings, r.from_zone, r.to_zone) == (last[0], n, zone[first[1:]], zone[last[1:]])
        assert r.distance_km == pytest.approx(km) and r.duration_s == pytest.approx((last[0] - first[0]) / 1e6)


def test_points_within_long_and_nested_intervals(spark):
    t = lambda m: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=m)
    spans = [("a", t(0), t(5000)), ("a", t(10), t(20)), ("a", t(6000), t(6000)), ("b", t(7), t(9))]
    points = [(d, t(m), m) for d in "abc" for m in (-1, 0, 8, 15, 30, 4999, 5000, 5001, 6000, 6001)]
    got = mark_within(spark.createDataFrame(points, "driver string, ts timestamp, m int"),
                      spark.createDataFrame(spans, "driver string, s timestamp, e timestamp"), "driver", "ts", "s", "e", "inside")
    assert {(r.driver, r.m): r.inside for r in got.collect()} == {(d, m): any(k == d and s <= at <= e for k, s, e in spans) for d, at, m in points}


def thin_model(line, most):
    keep = {0, len(line) - 1}
    todo = [(0, len(line) - 1)]
    while todo:
        a, b = todo.pop()
        far = max(((apart(line[i], line[a], line[b]), i) for i in range(a + 1, b)), default=(0, 0))
        if far[0] > most:
            keep.add(far[1])
            todo += [(a, far[1]), (far[1], b)]
    return keep


def apart(p, a, b):
    dx, dy = b[2] - a[2], b[1] - a[1]
    along = min(1, max(0, ((p[2] - a[2]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy or 1)))
    return math.hypot(p[2] - a[2] - along * dx, p[1] - a[1] - along * dy)


@pytest.mark.parametrize("most_rows", [10**6, 60])
def test_thinned_tracks_keep_both_bounds(spark, tracks, monkeypatch, most_rows):
    monkeypatch.setattr(thinning, "MOST_ROWS", most_rows)
    df = track_jobs.thin_driver_tracks_job(spark, tables(FOLDER))
    assert df.columns == ["driver", "ts", "latitude", "longitude"]
    kept = Counter((r.driver, r.ts, r.latitude, r.longitude) for r in micros(df, "ts").collect())
    assert max(kept.values()) == 1
    by_rule = 0
    for driver, points in tracks.items():
        for _, day in groupby(points, lambda p: p[0] // 86_400_000_000):
            line = list(day)
            by_rule += len(thin_model(line, 0.0005))
            left = [i for i, p in enumerate(line) if (driver, *p) in kept]
            assert left[0] == 0 and left[-1] == len(line) - 1
            for a, b in zip(left, left[1:]):
                assert all(apart(p, line[a], line[b]) <= 0.0005 for p in line[a + 1:b])
    assert len(kept) <= 1.05 * by_rule


def test_minute_positions_match_a_walk(spark, tracks):
    rows = micros(track_jobs.driver_minute_positions_job(spark, tables(FOLDER)), "minute").collect()
    got = {(r.driver, r.minute): (r.latitude, r.longitude) for r in rows}
    want, minute = {}, 60_000_000
    for driver, points in tracks.items():
        times = [p[0] for p in points]
        near = {t // minute * minute + k * minute for t in times for k in range(7)}
        for m in near:
            i = bisect_right(times, m) - 1
            if i < 0:
                continue
            p = points[i]
            if p[0] == m:
                want[driver, m] = p[1:]
            elif i + 1 < len(points):
                q = points[i + 1]
                gap = q[0] - p[0]
                if gap <= 5 * minute and metres(p, q) / gap * 1e6 <= 70:
                    part = (m - p[0]) / gap
                    want[driver, m] = p[1] + (q[1] - p[1]) * part, p[2] + (q[2] - p[2]) * part
    assert len(rows) == len(got) and got.keys() == want.keys() and len(want) > 500
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_erasing_a_driver_rewrites_only_files_that_name_it(spark, scratch):
    pings = read_table(spark, tables(FOLDER), "pings")
    driver = pings.where("driver is not null and driver != 'f1ee7000'").first().driver
    other = pings.where(~F.col("driver").eqNullSafe(driver))
    for rows in (pings, other, other):
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/a table%20")
    whole = spark.read.parquet(f"{scratch}/a table%20")
    table = VersionedTable(spark, f"{scratch}/stored")
    table.adopt(f"{scratch}/a table%20")
    sources = {"pings": (table, "batch_file", F.col("driver") == driver)}
    before = table.files()
    report = storage_jobs.erase_rows(sources).collect()
    assert sum(r.rows_erased for r in report) == pings.where(F.col("driver") == driver).count() > 0
    totals = {r.batch_file: r["count"] for r in whole.groupBy("batch_file").count().collect()}
    assert all(r.rows_before == totals[r.source] for r in report)
    assert len(table.retired_files()) == 1 and len(set(table.files()) & set(before)) == 2
    assert whole.where(~F.col("driver").eqNullSafe(driver)).exceptAll(table.read()).isEmpty() and table.read().count() == 3 * other.count()
    files = table.files()
    assert storage_jobs.erase_rows(sources).collect() == [] and table.files() == files


def test_erased_lines_include_malformed_ones(spark, scratch):
    # Made-up lines.
    lines = ["x1,a,b", "x1", "x1\r", '"x1",2', '"x1"\r', "X1,a", " x1,a", "x1 ,a", '"x1,a"', "", "x", "y,x1"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    match = storage_jobs.driver_history("x1")["ping_csv_lines"][1]
    assert [r.line for r in df.where(match).collect()] == lines[:5]


def test_erasure_covers_all_tables(spark):
    rows = storage_jobs.erase_driver_history_job(spark, tables(FOLDER)).collect()
    assert {r.table_name for r in rows} == {"pings", "ping_csv_lines", "session_log"} and all(0 < r.rows_erased <= r.rows_before for r in rows)
    assert len({(r.table_name, r.source) for r in rows}) == len(rows)

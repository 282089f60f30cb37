"""Frequent routes, the unified ping history and restated winners against plain models."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import tables
from zonefleet.operators.routes import frequent_routes, zone_visits
from zonefleet.plans import history_jobs
from zonefleet.plans.common import zone_index, zoned_only
from zonefleet.plans.session_jobs import daily_most_active_drivers
from zonefleet.plans.track_jobs import frequent_zone_routes_job
from zonefleet.sources.pings import read_table

ZONED = "driver string, ts timestamp, latitude double, longitude double, id_zone long"
DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def routes_by_model(pings) -> dict[tuple, tuple[int, int]]:
    """Every stretch of every journey, counted; ``pings`` as (driver, micros, latitude, longitude, zone)."""
    journeys, before = [], None
    for p in sorted(set(pings)):
        if before is None or p[0] != before[0] or p[1] - before[1] > 30 * 60_000_000:
            journeys.append((p[0], [p[4]]))
        elif p[4] != before[4]:
            journeys[-1][1].append(p[4])
        before = p
    drivers, trips = defaultdict(set), defaultdict(int)
    for driver, zones in journeys:
        for a in range(len(zones)):
            for b in range(a + 3, len(zones) + 1):
                if len(set(zones[a:b])) < b - a:
                    break
                drivers[tuple(zones[a:b])].add(driver)
                trips[tuple(zones[a:b])] += 1
    return {r: (len(d), trips[r]) for r, d in drivers.items() if len(d) >= 3}


def as_found(routes) -> dict[tuple, tuple[int, int]]:
    rows = routes.collect()
    found = {tuple(r.route): (r.drivers, r.trips) for r in rows}
    assert len(found) == len(rows)
    return found


def test_routes_match_every_stretch_counted(spark):
    rng = random.Random(5)
    rows = []
    for driver in "abcdeé":
        minute, zone = 0.0, 0
        for _ in range(150):
            minute += rng.choice([0, 1, 5, 30, 30.001, 400])
            zone = rng.choice([zone, (zone + 1) % 7, (zone + 1) % 7, rng.randrange(7)])
            rows.append((driver, DAY + dt.timedelta(minutes=minute), float(rng.randrange(3)), 0.0, zone))
    rows += rows[:40]
    want = routes_by_model([(d, (t - DAY) // dt.timedelta(microseconds=1), y, x, z) for d, t, y, x, z in rows])
    assert max(map(len, want)) >= 5
    assert as_found(frequent_routes(zone_visits(spark.createDataFrame(rows, ZONED)))) == want


def test_no_pings_make_no_routes(spark):
    found = frequent_routes(zone_visits(spark.createDataFrame([], ZONED)))
    assert found.columns == ["route", "drivers", "trips"] and found.count() == 0


def test_routes_of_a_table(spark):
    zoned = zoned_only(spark, tables("sf0.01")).select("driver", F.unix_micros("ts"), "latitude", "longitude", "id_zone")
    assert as_found(frequent_zone_routes_job(spark, tables("sf0.01"))) == routes_by_model(map(tuple, zoned.collect()))


def test_one_history_joins_what_both_sources_hold(spark):
    at = lambda micros: DAY + dt.timedelta(microseconds=micros)
    nan = float("nan")
    feed = [("a", at(1999), 0.0, 1.0), ("a", at(1000), -0.0, 1.0), ("a", at(2000), 0.0, 1.0), ("A", at(1000), nan, 1.0)]
    exports = [("a", at(1000), 0.0, 1.0), ("A", at(1000), nan, 1.0), ("á", at(0), 1.0, 1.0), ("á", at(0), 1.0, 1.0)]
    columns = "driver string, ts timestamp, latitude double, longitude double"
    found = history_jobs.unified_history(spark.createDataFrame(feed, columns), spark.createDataFrame(exports, columns))
    rows = found.select("driver", F.unix_micros("ts") - F.lit(DAY.timestamp() * 1e6).cast("long"), F.col("latitude").cast("string"), "feed_records", "export_records")
    assert sorted(map(tuple, rows.collect())) == [
        ("A", 1000, "NaN", 1, 1), ("a", 1000, "0.0", 2, 1), ("a", 2000, "0.0", 1, 0), ("á", 0, "1.0", 0, 2)]


def test_restated_winners_turn_published_into_final(spark):
    pings, index = read_table(spark, tables("sf0.01"), "pings"), zone_index(spark, tables("sf0.01"))
    on_time = pings.where("unix_micros(received_at) <= (floor(unix_micros(ts) / 86400000000D) + 1) * 86400000000 + 3 * 3600000000")

    def winners(of):
        return {(r.day, r.id_zone): (r.driver, r["count"]) for r in daily_most_active_drivers(of, index, DAY.date(), 14).collect()}

    published, final = winners(on_time), winners(pings)
    rows = history_jobs.restated_zone_winners_job(spark, tables("sf0.01")).collect()
    assert {(r.day, r.id_zone): ((r.published_driver, r.published_count), (r.final_driver, r.final_count)) for r in rows} == {
        k: (published.get(k, (None, None)), v) for k, v in final.items() if published.get(k) != v}
    assert rows and len(rows) == len({(r.day, r.id_zone) for r in rows})

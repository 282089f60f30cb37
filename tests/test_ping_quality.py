"""Ping hygiene operators on made-up rows with odd values."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from zonefleet.plans.ping_quality import coordinate_problem, count_min_estimates, driver_id_case_conflicts
from zonefleet.schemas import PINGS
from zonefleet.sources.pings import dedupe_pings, drop_null_pings

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 3, 8, tzinfo=UTC)


def ping(driver, minute, lat, lng, acc=5.0, recv_minute=None, batch="b1"):
    ts = T0 + dt.timedelta(minutes=minute)
    recv = T0 + dt.timedelta(minutes=recv_minute if recv_minute is not None else minute + 1)
    return (driver, ts, lat, lng, acc, recv, batch)


def test_nulls_dropped_but_odd_values_kept(spark):
    rows = [ping("a", 0, 1.0, 2.0), ping(None, 1, 1.0, 2.0), ping("a", 2, None, 2.0),
            ping("a", 3, float("nan"), 2.0), ping("a", 4, 999.0, float("inf")), ping("a", 5, 0.0, 0.0, acc=None)]
    kept = drop_null_pings(spark.createDataFrame(rows, PINGS)).collect()
    assert len(kept) == 4


def test_first_arrival_wins_with_nan_and_null_in_the_key(spark):
    rows = [
        ping("a", 0, float("nan"), 2.0, acc=None, recv_minute=30, batch="b2"),
        ping("a", 0, float("nan"), 2.0, acc=None, recv_minute=10, batch="b9"),
        ping("a", 0, float("nan"), 2.0, acc=None, recv_minute=10, batch="b3"),
        ping("a", 0, 1.0, 2.0, recv_minute=5, batch="b1"),
        ping("a", 0, 1.0, 2.0, recv_minute=5, batch="b1"),
    ]
    out = dedupe_pings(spark.createDataFrame(rows, PINGS)).collect()
    got = sorted((math.isnan(r.latitude), r.batch_file) for r in out)
    assert got == [(False, "b1"), (True, "b3")]


def test_coordinate_reasons_in_order(spark):
    rows = [(float("nan"), 2.0), (999.0, 2.0), (0.0, 0.0), (45.0, 7.0), (91.0, float("inf")), (-90.0, 180.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    got = [r.reason for r in df.select(coordinate_problem(F.col("latitude"), F.col("longitude")).alias("reason")).collect()]
    assert got == ["non_finite", "out_of_range", "null_island", None, "non_finite", None]


def test_case_conflicts_group_exact_ids(spark):
    rows = [ping(d, i, 1.0, 2.0) for i, d in enumerate(["abc", "ABC", "Abc", "abc", "x", "É1", "é1", "4", None])]
    out = driver_id_case_conflicts(spark.createDataFrame(rows, PINGS)).collect()
    got = {r.driver_lower: (list(r.variants), r.pings) for r in out}
    assert got == {"abc": (["ABC", "Abc", "abc"], 4), "é1": (["É1", "é1"], 2)}


def test_count_min_error_is_bounded(spark):
    rng = random.Random(5)
    keys = ["hot"] * 3000 + [f"k{rng.randrange(400)}" for _ in range(7000)]
    df = spark.createDataFrame([(k,) for k in keys], "driver string")
    est = {r.driver: r.estimate for r in count_min_estimates(df, "driver").collect()}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    assert set(est) == set(exact)
    assert all(0 <= est[k] - exact[k] <= 0.001 * len(keys) for k in exact)

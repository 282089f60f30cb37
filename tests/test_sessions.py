"""Anchored sessions, gap sessions and per-key sequences against small models."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonefleet.operators import _kernels, sessions
from zonefleet.operators.sequence import event_positions, previous_value
from zonefleet.operators.sessions import anchored_sessions, gap_sessions
from zonefleet.plans.flagship import driver_sessions, dominant_zone_sessions, zone_sessions
from zonefleet.schemas import SchemaError

UTC = dt.timezone.utc
BASE = dt.datetime(2019, 3, 3, 12, 0, tzinfo=UTC)
SCHEMA = "driver string, id_zone bigint, ts timestamp"


def at(minutes: float = 0, seconds: float = 0) -> dt.datetime:
    return BASE + dt.timedelta(minutes=minutes, seconds=seconds)


def zoned(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def session_rows(df):
    return Counter((r.driver, r.session_created_at.replace(tzinfo=UTC) if r.session_created_at.tzinfo is None
                    else r.session_created_at, r.id_zone, r["count"]) for r in df.collect())


def model_sessions(times_us: list[int], d_ms: int, inclusive: bool) -> list[tuple[int, int]]:
    """Reference walk: (start_us, count) per session of one key."""
    out: list[list[int]] = []
    for t in sorted(times_us):
        if out and ((t // 1000 - out[-1][0] // 1000 <= d_ms) if inclusive else (t // 1000 - out[-1][0] // 1000 < d_ms)):
            out[-1][1] += 1
        else:
            out.append([t, 1])
    return [tuple(x) for x in out]


def test_minutes_7_13_19_25_give_two_sessions_of_two(spark):
    rows = [("A", 1, at(m)) for m in (7, 13, 19, 25)]
    got = session_rows(zone_sessions(zoned(spark, rows)))
    assert got == Counter({("A", at(7), 1, 2): 1, ("A", at(19), 1, 2): 1})


def test_reference_example_sessions(spark):
    # Fourteen pings of three drivers in four zones on one afternoon.
    times = {
        ("A", 1): ["12:11:23", "12:15:45", "12:35:22", "12:51:08"],
        ("A", 2): ["12:12:56", "12:25:50", "12:32:03", "12:41:08"],
        ("B", 1): ["12:21:09"], ("B", 2): ["12:14:28"],
        ("C", 3): ["13:00:00", "13:01:00"], ("C", 4): ["13:02:00", "13:03:00"],
    }

    def t(hms):
        h, m, s = map(int, hms.split(":"))
        return dt.datetime(2019, 3, 3, h, m, s, tzinfo=UTC)

    rows = [(d, z, t(x)) for (d, z), xs in times.items() for x in xs]
    coded = session_rows(zone_sessions(zoned(spark, rows)))
    want = Counter({
        ("A", t("12:11:23"), 1, 2): 1, ("A", t("12:35:22"), 1, 1): 1, ("A", t("12:51:08"), 1, 1): 1,
        ("A", t("12:12:56"), 2, 1): 1, ("A", t("12:25:50"), 2, 2): 1, ("A", t("12:41:08"), 2, 1): 1,
        ("B", t("12:21:09"), 1, 1): 1, ("B", t("12:14:28"), 2, 1): 1,
        ("C", t("13:00:00"), 3, 2): 1, ("C", t("13:02:00"), 4, 2): 1,
    })
    assert coded == want
    documented = session_rows(dominant_zone_sessions(zoned(spark, rows)))
    assert documented == Counter({
        ("A", t("12:11:23"), 1, 2): 1, ("A", t("12:25:50"), 2, 2): 1, ("A", t("12:41:08"), 2, 1): 1,
        ("A", t("12:51:08"), 1, 1): 1, ("B", t("12:14:28"), 2, 1): 1, ("C", t("13:00:00"), 4, 2): 1,
    })


def test_inclusive_and_exclusive_end(spark):
    rows = [("A", 1, at(0)), ("A", 1, at(10))]
    assert len(zone_sessions(zoned(spark, rows)).collect()) == 1
    assert len(driver_sessions(zoned(spark, rows)).collect()) == 2


def test_millisecond_truncation(spark):
    start = BASE.replace(microsecond=0)
    same = [("A", 1, start), ("A", 1, start + dt.timedelta(seconds=600, microseconds=900))]
    split = [("A", 1, start), ("A", 1, start + dt.timedelta(seconds=600, microseconds=1000))]
    assert len(zone_sessions(zoned(spark, same)).collect()) == 1
    assert len(zone_sessions(zoned(spark, split)).collect()) == 2


def test_repeated_rows_count_and_equal_times_share(spark):
    rows = [("A", 1, at(1))] * 3 + [("A", 1, at(11)), ("A", 1, at(11))]
    got = session_rows(zone_sessions(zoned(spark, rows)))
    assert got == Counter({("A", at(1), 1, 5): 1})


def test_empty_input_keeps_schema(spark):
    out = zone_sessions(zoned(spark, []))
    assert out.columns == ["driver", "session_created_at", "id_zone", "count"]
    assert out.count() == 0


def test_bad_duration_and_schema_are_rejected(spark):
    df = zoned(spark, [("A", 1, at(0))])
    with pytest.raises(ValueError):
        zone_sessions(df, dt.timedelta(minutes=-1))
    with pytest.raises(ValueError):
        driver_sessions(df, dt.timedelta(0))
    with pytest.raises(SchemaError):
        zone_sessions(df.drop("id_zone"))
    with pytest.raises(SchemaError):
        zone_sessions(df.withColumn("ts", F.col("ts").cast("string")))


def test_sessions_cross_chunk_edges_like_the_model(spark):
    # One busy key pinging every 7 s for 30 hours: many chunks, sessions
    # straddling every chunk edge; plus a sparse key.
    rng = random.Random(3)
    start_us = int(dt.datetime(2026, 3, 2, 23, 0, tzinfo=UTC).timestamp() * 1_000_000)
    busy = [start_us + i * 7_000_123 for i in range(30 * 3600 // 7)]
    sparse = sorted(start_us + rng.randrange(0, 30 * 3600 * 10**6) for _ in range(200))
    rows = [("hot", 1, dt.datetime.fromtimestamp(u / 1e6, UTC)) for u in busy]
    rows += [("cold", 1, dt.datetime.fromtimestamp(u / 1e6, UTC)) for u in sparse]
    df = zoned(spark, rows).repartition(7)
    got = Counter((r.driver, int(r.session_created_at.replace(tzinfo=UTC).timestamp() * 1e6 + 0.5) // 1, r["count"])
                  for r in zone_sessions(df).collect())
    want = Counter()
    for key, times in (("hot", busy), ("cold", sparse)):
        for s, c in model_sessions([int(dt.datetime.fromtimestamp(u / 1e6, UTC).timestamp() * 1e6 + 0.5)
                                    for u in times], 600_000, True):
            want[(key, s, c)] += 1
    assert got == want


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("chunk_ms, step", [(7, 1), (50, 3), (50, 40), (3000, 9)])
def test_sessions_over_many_blocks_match_model(spark, monkeypatch, chunk_ms, step, inclusive):
    # Tiny chunks and blocks: sessions run through several of either, and many start anew at their edges.
    monkeypatch.setattr(sessions, "_chunk_millis", lambda _: chunk_ms)
    monkeypatch.setattr(sessions, "BLOCK_BITS", 1)
    rng = random.Random(chunk_ms + step)
    start = 1_772_400_000_000_000
    rows, t = [], 0
    for _ in range(400):
        t += rng.choice([0, 0, 100, 1000 * step, 2000 * step, 5000 * step])
        rows.append((rng.choice("aab"), rng.randint(1, 2), start + t))
    df = spark.createDataFrame(rows, "driver string, id_zone long, us long").withColumn("ts", F.timestamp_micros("us")).repartition(3)
    found = anchored_sessions(df, ["driver"], "ts", dt.timedelta(milliseconds=20), inclusive, by=["id_zone"])
    got = Counter({(r.driver, r.start, r.id_zone): r["count"] for r in found.withColumn("start", F.unix_micros("session_created_at")).collect()})
    want = Counter()
    for driver in "ab":
        own = sorted((us, zone) for d, zone, us in rows if d == driver)
        opened = None
        for us, zone in own:
            age = None if opened is None else us // 1000 - opened // 1000
            if age is None or age > 20 or (age == 20 and not inclusive):
                opened = us
            want[driver, opened, zone] += 1
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "B", "4"]), st.integers(0, 20 * 3600 * 1000)),
                min_size=1, max_size=120),
       st.booleans())
def test_anchored_sessions_match_model(spark, events, inclusive):
    rows = [(d, 7, dt.datetime.fromtimestamp(1_772_400_000 + ms / 1000, UTC)) for d, ms in events]
    df = zoned(spark, rows)
    got = Counter((r.driver, r["count"]) for r in anchored_sessions(
        df, ["driver", "id_zone"], "ts", dt.timedelta(minutes=10), inclusive).collect())
    want = Counter()
    for d in {d for d, _ in events}:
        times = [int(round((1_772_400_000 + ms / 1000) * 1e6)) for dd, ms in events if dd == d]
        for _, c in model_sessions(times, 600_000, inclusive):
            want[(d, c)] += 1
    assert got == want


def test_gap_sessions_and_positions(spark):
    rows = [("d", 1, at(m)) for m in (0, 5, 5, 14, 30, 41, 41)]
    df = zoned(spark, rows)
    gaps = {(r.session_start.replace(tzinfo=UTC), r.pings) for r in gap_sessions(df, "driver").collect()}
    assert gaps == {(at(0), 4), (at(30), 1), (at(41), 2)}
    pos = sorted((r.ts.replace(tzinfo=UTC), r.pos) for r in event_positions(df, "driver", "ts").collect())
    assert [p for _, p in pos] == [1, 2, 2, 4, 5, 6, 6]


def test_previous_value_across_buckets(spark):
    # Pings every 50 minutes for two days cross many six-hour buckets.
    rows = [("d", 1, at(50 * i)) for i in range(60)] + [("e", 1, at(3))]
    df = zoned(spark, rows)
    out = previous_value(df, "driver", "ts", F.col("ts"), "prev").collect()
    for r in out:
        if r.driver == "e" or r.ts.replace(tzinfo=UTC) == at(0):
            assert r.prev is None
        else:
            assert r.ts.replace(tzinfo=UTC) - r.prev.replace(tzinfo=UTC) == dt.timedelta(minutes=50)


def test_duration_sweep_agrees_with_single_runs(spark):
    from zonefleet.plans.session_jobs import session_duration_sweep

    rows = [("A", 1, at(m)) for m in (0, 4, 7, 13, 19, 25, 31, 60, 61)] + [("B", 1, at(m)) for m in (2, 14, 29)]
    df = zoned(spark, rows)
    sweep = {(r.minutes, r.sessions) for r in session_duration_sweep(df, (5, 10, 30)).collect()}
    want = set()
    for m in (5, 10, 30):
        want.add((m, zone_sessions(df, dt.timedelta(minutes=m)).count()))
    assert sweep == want


def test_duration_sweep_gathers_pings_once(spark, monkeypatch):
    from zonefleet.plans.session_jobs import session_duration_sweep

    written, write = [], sessions.written_once
    monkeypatch.setattr(sessions, "written_once", lambda df, label: written.append(label) or write(df, label))
    session_duration_sweep(zoned(spark, [("A", 1, at(0)), ("A", 1, at(7))]), (5, 10, 30)).collect()
    assert written.count("session-chunks") == 1


def test_session_kernels_take_few_events_at_once(monkeypatch):
    monkeypatch.setattr(_kernels, "EVENTS", 5)
    event = lambda ms: {"_us": 1000 * ms, "_last": 1000 * ms, "_n": 1}
    sizes = [2, 3, 9, 0, 4, 1, 1]
    batch = pa.RecordBatch.from_pylist([{"driver": "A", "_chunk": i, "_ev": [event(100 * i + j) for j in range(n)], "_carry": None} for i, n in enumerate(sizes)],
                                       schema=pa.schema([("driver", pa.string()), ("_chunk", pa.int64()), ("_carry", pa.int64()),
                                                         ("_ev", pa.list_(pa.struct([(c, pa.int64()) for c in ("_us", "_last", "_n")])))]))
    parts = list(_kernels.chunk_sessions([batch], ["driver"], [], 100, 10))
    assert len(parts) == 4
    assert [n for p in parts for n in p.column("_n").to_pylist()] == [n for n in sizes if n]


def test_functions_of_chunks_are_joined_in_small_parts():
    """Keys with many steps are handled a few at a time, so a worker's memory doesn't grow with them."""
    rows, steps = 40, 5_000
    since = [_kernels.NEVER, *range(1, steps)]
    step = {"_at": 0, "_from": since, "_to": list(range(0, steps * 1000, 1000))}
    batch = pa.RecordBatch.from_pydict({"driver": [f"d{i}" for i in range(rows)], "_block": list(range(rows)), "_steps": [[step]] * rows, "_carry": pa.array([None] * rows, pa.int64())})
    joined = list(_kernels.join_steps(iter([batch]), ["driver"], "_block"))
    assert max(len(b.column("_from").flatten()) for b in joined) <= _kernels.EVENTS
    assert [x for b in joined for x in b.column("driver").to_pylist()] == [f"d{i}" for i in range(rows)]
    assert all(x == since for b in joined for x in b.column("_from").to_pylist())
    carried = list(_kernels.carried_starts(iter([batch]), ["driver"], "_chunk"))
    assert sum(map(len, carried)) == rows and len(carried) == len(joined) > 1


def test_events_that_list_several_keys_equal_one_event_for_each(spark, monkeypatch):
    monkeypatch.setattr(_kernels, "EVENTS", 50)  # many slices of a batch
    pick = random.Random(5)
    rows = [(pick.choice(["a", "b", None]), at(pick.randrange(300), pick.randrange(3) / 1e3), pick.sample([1, 2, 3, -4], pick.randrange(5))) for _ in range(600)]
    rows += [*rows[:50], ("a", None, [1]), ("c", at(1), [])]
    events = spark.createDataFrame(rows, "driver string, ts timestamp, id_zone array<long>")
    for by in ((), ("city",)):
        some = events.withColumn("city", F.minute("ts") % 2)
        got = anchored_sessions(some, ["driver"], by=by, each="id_zone")
        want = anchored_sessions(some.withColumn("id_zone", F.explode("id_zone")), ["driver", "id_zone"], by=by)
        assert got.columns == want.columns
        assert Counter(got.collect()) == Counter(want.collect()) != Counter()

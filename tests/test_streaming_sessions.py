"""Incremental session maintenance: late pings, retried batches, exact final state."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import tables
from tests.rows import spark_rows
from zonefleet.plans.common import zoned_only
from zonefleet.plans.flagship import zone_sessions
from zonefleet.streaming import sessions
from zonefleet.streaming.sessions import SessionStore, session_updater


def test_updates_by_arrival_equal_batch_sessions(spark, scratch):
    zoned = zoned_only(spark, tables("sf0.01"))
    cut1, cut2 = "2026-03-06", "2026-03-11"
    batches = [
        zoned.where(F.col("received_at") < cut1),
        zoned.where((F.col("received_at") >= cut1) & (F.col("received_at") < cut2)),
        zoned.where(F.col("received_at") >= cut2),
    ]
    store = SessionStore(f"{scratch}/state")
    update = session_updater(store)
    for epoch, batch in enumerate(batches):
        update(batch.select("driver", "id_zone", "ts"), epoch)
    update(batches[2].select("driver", "id_zone", "ts"), 2)  # a retried batch changes nothing
    got = spark_rows(store.current_sessions(spark))
    want = spark_rows(zone_sessions(zoned))
    assert got == want


def test_new_keys_do_not_read_older_days_again(spark, scratch, monkeypatch, capsys):
    recomputed = []
    monkeypatch.setattr(sessions, "zone_sessions", lambda pings, duration: recomputed.append(pings) or zone_sessions(pings, duration))
    store = SessionStore(f"{scratch}/state")
    update = session_updater(store)
    rows = [("a", 1, "2026-03-02 08:00:00"), ("b", 1, "2026-03-09 08:00:00"), ("a", 1, None)]
    for epoch, some in enumerate([rows[:1], rows[1:]]):
        update(spark.createDataFrame(some, "driver string, id_zone long, ts string").withColumn("ts", F.col("ts").cast("timestamp")), epoch)
    assert sorted((r.driver, r["count"]) for r in store.current_sessions(spark).collect()) == [("a", 1), ("b", 1)]
    capsys.readouterr()
    recomputed[1].explain()
    assert ">= 2026-03-09" in capsys.readouterr().out


def test_unchanged_sessions_are_not_written_again(spark, scratch, capsys):
    store = SessionStore(f"{scratch}/state")
    update = session_updater(store)
    for epoch, times in enumerate([["08:00", "09:00", "10:00"], ["10:05"], ["08:55"]]):
        rows = [("a", 1, f"2026-03-02 {t}:00") for t in times]
        update(spark.createDataFrame(rows, "driver string, id_zone long, ts string").withColumn("ts", F.col("ts").cast("timestamp")), epoch)
    written = spark.read.parquet(store.sessions).where("count is not null").groupBy("epoch").count()
    assert {r.epoch: r["count"] for r in written.collect()} == {0: 3, 1: 1, 2: 3}
    current = store.current_sessions(spark).select(F.date_format("session_created_at", "HH:mm"), "count")
    assert sorted(map(tuple, current.collect())) == [("08:00", 1), ("08:55", 2), ("10:00", 2)]
    # Sessions and the marks that replace them are read together.
    capsys.readouterr()
    store.current_sessions(spark).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1

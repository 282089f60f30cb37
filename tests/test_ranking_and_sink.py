"""Winners per zone and the append-only CSV sink."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from zonefleet.operators.ranking import leaderboard, top_driver_per_zone, top_sessions_per_zone
from zonefleet.schemas import SESSIONS, SchemaError
from zonefleet.sources.session_csv import append_csv, read_csv_folder


def t(h, m, s):
    return dt.datetime(2019, 3, 3, h, m, s, tzinfo=dt.timezone.utc)


ROWS = [
    ("A", t(12, 8, 15), 1, 2), ("B", t(12, 10, 34), 1, 2),
    ("A", t(12, 28, 2), 2, 5), ("B", t(12, 31, 51), 2, 4), ("B", t(12, 47, 4), 2, 2), ("B", t(13, 0, 29), 2, 3),
    ("d9", t(14, 0, 0), 3, 7), ("d10", t(14, 1, 0), 3, 7),
    ("Z", t(15, 0, 0), 4, 3), ("Z", t(15, 30, 0), 4, 3), ("Z", t(15, 30, 0), 4, 3), ("y", t(15, 40, 0), 4, 3),
    ("W", t(16, 0, 0), None, 99),
]


@pytest.fixture()
def sessions(spark):
    return spark.createDataFrame(ROWS, SESSIONS)


def test_top_sessions_keep_ties_and_repeats(sessions):
    got = sorted((r.id_zone, r.driver, r.session_created_at.replace(tzinfo=dt.timezone.utc), r["count"])
                 for r in top_sessions_per_zone(sessions).collect())
    assert got == [(1, "B", t(12, 10, 34), 2), (2, "A", t(12, 28, 2), 5), (3, "d9", t(14, 0, 0), 7),
                   (4, "y", t(15, 40, 0), 3)]
    only_z = sessions.where(F.col("driver") != "y")
    got_z = [r.session_created_at.replace(tzinfo=dt.timezone.utc) for r in top_sessions_per_zone(only_z).collect()
             if r.id_zone == 4]
    assert sorted(got_z) == [t(15, 0, 0), t(15, 30, 0), t(15, 30, 0)]


def test_top_driver_is_one_row_per_zone(sessions):
    only_z = sessions.where(F.col("driver") != "y")
    got = {r.id_zone: (r.driver, r.session_created_at.replace(tzinfo=dt.timezone.utc))
           for r in top_driver_per_zone(only_z).collect()}
    assert got == {1: ("B", t(12, 10, 34)), 2: ("A", t(12, 28, 2)), 3: ("d9", t(14, 0, 0)), 4: ("Z", t(15, 0, 0))}


def test_leaderboard(sessions):
    got = [(r.rank, r.driver, r.best_count) for r in leaderboard(sessions).collect() if r.id_zone == 2]
    assert sorted(got) == [(1, "A", 5), (2, "B", 4)]


def test_schema_is_checked(sessions):
    with pytest.raises(SchemaError):
        top_sessions_per_zone(sessions.drop("count"))


def test_append_keeps_earlier_rows_and_writes_headers(spark, sessions, scratch):
    folder = f"{scratch}/out"
    append_csv(sessions.repartition(3), folder)
    append_csv(sessions.limit(2), folder)
    back = read_csv_folder(spark, folder)
    assert back.count() == len(ROWS) + 2
    parts = [p for p in glob.glob(f"{folder}/part-*") if open(p).read()]
    assert parts and all(open(p).readline().strip() == "driver,session_created_at,id_zone,count" for p in parts)
    text = "".join(open(p).read() for p in parts)
    assert "2019-03-03T12:08:15.000Z" in text and "W,2019-03-03T16:00:00.000Z,,99" in text
    assert back.where(F.col("id_zone").isNull()).count() == 1


def test_nested_columns_are_rejected(sessions, scratch):
    with pytest.raises(SchemaError):
        append_csv(sessions.withColumn("tags", F.array(F.lit("x"))), f"{scratch}/bad")


def test_runs_are_appended_once_whenever_the_job_stops(spark, sessions, scratch, monkeypatch):
    from zonefleet.sources import session_csv

    runs, folder, log = {"r1": sessions.limit(3), "r2": sessions.limit(2)}, f"{scratch}/out", f"{scratch}/log"
    assert session_csv.read_runs(spark, folder, log).count() == 0
    session_csv.append_runs({"r1": runs["r1"]}, folder, log)

    def stop_after_writing(rows, path):
        append_csv(rows, path)
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(session_csv, "append_csv", stop_after_writing)
        with pytest.raises(InterruptedError):
            session_csv.append_runs(runs, folder, log)
    assert session_csv.read_runs(spark, folder, log).count() == 3
    session_csv.append_runs(runs, folder, log)
    session_csv.append_runs(runs, folder, log)
    assert session_csv.read_runs(spark, folder, log).count() == 5


def test_many_runs_are_appended_side_by_side(spark, sessions, scratch):
    from zonefleet.sources import session_csv

    folder, log = f"{scratch}/out", f"{scratch}/log"
    runs = spark.range(40).select(F.concat(F.lit("run a/b="), "id").alias("run"), "id").crossJoin(sessions)
    for known in (10, 40, 40):
        session_csv.append_each_run(runs.where(F.col("id") < known).drop("id"), "run", folder, log)
        assert session_csv.read_runs(spark, folder, log).count() == known * len(ROWS)
    assert spark.read.parquet(log).count() == 40
    written = glob.glob(f"{folder}/*/*/part-*")
    assert len({os.path.dirname(p) for p in written}) == 40 and len(glob.glob(f"{folder}/*")) <= 3
    assert all(open(p).readline().strip() == "driver,session_created_at,id_zone,count" for p in written)

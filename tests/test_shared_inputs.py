"""Inputs that a job uses twice are read once; re-runs and samples can be repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from zonefleet.plans import ping_quality, session_jobs, zone_reports
from zonefleet.streaming.feeds import ChangelogTable

FOLDER = "sf0.001"


@pytest.mark.parametrize("job", [session_jobs.most_active_drivers_job, session_jobs.sessions_by_driver_zone_job,
                                 zone_reports.zone_transitions_od_job, ping_quality.order_events_by_key_job])
def test_pings_are_read_once(spark, monkeypatch, job):
    """Each ping passes a counter where the job reads the table."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    from zonefleet.plans import common

    real = common.read_table

    def counted(session, folder, name):
        table = real(session, folder, name)
        return table.mapInArrow(count, table.schema) if name == "pings" else table

    for module in (common, session_jobs, zone_reports, ping_quality):
        if hasattr(module, "read_table"):
            monkeypatch.setattr(module, "read_table", counted)
    job(spark, tables(FOLDER)).collect()
    assert seen.value == real(spark, tables(FOLDER), "pings").count()


def test_day_without_winners_loses_old_ones(spark, scratch):
    day = dt.date(2026, 3, 2)
    row = (day, "made-up", dt.datetime(2026, 3, 2, 8), 7, 3)
    winners = spark.createDataFrame([row, (day + dt.timedelta(days=1), *row[1:])],
                                    "day date, driver string, session_created_at timestamp, id_zone long, count int")
    table = f"{scratch}/winners"
    session_jobs.upsert_days(winners, table, day, 2)
    session_jobs.upsert_days(winners.where(F.lit(False)), table, day, 1)
    assert [r.day for r in session_jobs.read_days(spark, table).collect()] == [day + dt.timedelta(days=1)]


def test_sample_does_not_depend_on_file_splits(spark):
    whole = ping_quality.sample_pings_per_driver_job(spark, tables(FOLDER)).collect()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        split = ping_quality.sample_pings_per_driver_job(spark, tables(FOLDER)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert whole and sorted(map(str, whole)) == sorted(map(str, split))


def test_newest_versions_are_read_in_one_scan(spark, scratch, capsys):
    table = ChangelogTable(f"{scratch}/changes", ["driver", "latitude"])
    nan = float("nan")
    epochs = [[("a", 1.0, 1), ("a", 1.0, 2), (None, nan, 3), ("b", None, 4), ("c", 0.0, 5)],
              [("a", 1.0, 6), ("a", 1.0, 6), (None, nan, 7), ("c", -0.0, 8)],
              [("b", None, 9), ("d", 2.0, 10)]]
    for epoch, rows in enumerate(epochs):
        table.write_epoch(spark.createDataFrame(rows, "driver string, latitude double, pings int"), epoch)
    current = table.current(spark)
    capsys.readouterr()
    current.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert current.columns == ["driver", "latitude", "pings"]
    assert sorted(r.pings for r in current.collect()) == [6, 6, 7, 8, 9, 10]
    assert sorted(r.pings for r in table.current(spark, before_epoch=2).collect()) == [4, 6, 6, 7, 8]

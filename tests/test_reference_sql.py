"""Jobs against their DuckDB reference SQL on whole test tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import tables
from tests.rows import diff, duckdb_rows, spark_rows
from zonefleet.plans.reference_sql import reference_checks

CHECKS = reference_checks()
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CHECKS[name]
    got = spark_rows(job(spark, tables(folder)))
    want = duckdb_rows(sql, tables(folder))
    assert got == want, diff(got, want)


TIME_SENSITIVE = ["late_arrivals_report", "convert_timestamps", "zone_hour_pivot", "daily_zone_winners",
                  "ingest_ping_csv", "append_sessions_csv", "sessions_rollup_city_zone_day"]


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    job, sql = CHECKS[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark_rows(job(spark, tables("sf0.01")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == duckdb_rows(sql, tables("sf0.01"))

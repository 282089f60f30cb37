"""Files that land later, text that must survive a CSV folder, strict documents and cell numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import tables
from zonefleet.operators.spatial import build_zone_index, zone_memberships
from zonefleet.plans.landing_jobs import merge_pending
from zonefleet.schemas import SESSIONS
from zonefleet.sources.pings import dedupe_pings, drop_null_pings, read_table
from zonefleet.sources.session_csv import append_csv, read_csv_folder
from zonefleet.sources.zone_docs import validate_zone_files


def test_files_that_land_after_a_merge_are_merged_too(spark, scratch):
    pings = read_table(spark, tables("sf0.001"), "pings")
    early = pings.where(F.crc32("batch_file") % 2 == 0)
    for landed in (early, pings, pings):
        merge_pending(spark, landed, 2, f"{scratch}/table", f"{scratch}/log", f"{scratch}/work")
    merged = spark.read.parquet(f"{scratch}/table")
    assert merged.count() == dedupe_pings(drop_null_pings(pings)).count()


def test_driver_text_survives_the_csv_folder(spark, scratch):
    names = [" a ", "", 'q"uo,te', "x", None, "\\", "two\nlines", "a\r\nb", "c\rd", "\x01", '\\"x', "\n", ",", "é\\"]  # made up to be hard to quote
    rows = [(n, dt.datetime(2026, 3, 2), i, 1) for i, n in enumerate(names)]
    append_csv(spark.createDataFrame(rows, SESSIONS), f"{scratch}/csv")
    got = {r.id_zone: r.driver for r in read_csv_folder(spark, f"{scratch}/csv").collect()}
    assert got == dict(enumerate(names))


def test_text_around_a_zone_document_makes_it_invalid(spark):
    ring = ",".join(f'{{"lat":{a},"lng":{b}}}' for a, b in ((0, 0), (0, 1), (1, 1), (0, 0)))
    good = f'{{"zones":[{{"id_zone":1,"polygon":[{ring}]}}]}}'
    texts = [good, f"\n{good}\n", good + " x", good + good, good + "}", good + "]", good.replace('"', "'"), good + ',"x":2', good + "," + good]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "file_name string, content string")
    valid = {r.file_name for r in validate_zone_files(rows).collect() if r.valid}
    assert valid == {"0", "1"}


def test_cells_of_different_rows_have_different_numbers(spark):
    def box(lat, lng, size):
        return [(lat, lng), (lat, lng + size), (lat + size, lng + size), (lat + size, lng), (lat, lng)]

    zones = [(i, i, box(*b)) for i, b in enumerate(((0.0, 0.0, 1.0), (0.0, 2.0, 0.8), (0.0, 3.0, 0.8)))]
    index = build_zone_index(spark.createDataFrame(zones, "zone_pos long, id_zone long, polygon array<struct<lat:double,lng:double>>"))
    points = spark.createDataFrame([("d", 0.05 + i / 10, 0.05 + j / 10) for i in range(8) for j in range(40)], "driver string, latitude double, longitude double")
    inside = points.where("longitude < 1 or longitude between 2 and 2.8 or longitude between 3 and 3.8").count()
    assert zone_memberships(points, index).count() == inside


def test_files_are_merged_in_order_of_arrival(spark):
    from zonefleet.plans.landing_jobs import file_groups

    pings = read_table(spark, tables("sf0.001"), "pings")
    arrived = pings.groupBy("batch_file").agg(F.min("received_at").alias("at")).join(file_groups(pings, 4), "batch_file")
    spans = arrived.groupBy("_group").agg(F.min("at").alias("first"), F.max("at").alias("last")).orderBy("_group").collect()
    assert len(spans) == 4 and all(a["last"] < b["first"] for a, b in zip(spans, spans[1:]))

"""The command-line programs, zones from any path, and comparisons of zone documents."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.conftest import tables
from zonefleet.plans import export_jobs, flagship
from zonefleet.plans.common import clean_pings, zone_index, zoned_only
from zonefleet.plans.flagship import load_zones, most_active_drivers
from zonefleet.plans.zone_document_jobs import backtest_zone_documents, zone_document_crosswalk
from zonefleet.operators import sessions
from zonefleet.operators.spatial import assign_zones, build_zone_index
from zonefleet.schemas import PINGS, SESSION_COLUMNS
from zonefleet.sources.pings import read_table
from zonefleet.sources.session_csv import read_csv_folder
from zonefleet.sources.zone_docs import flatten_zone_documents, parse_zone_documents


def box(lat, lng, size=1.0):
    return [{"lat": lat + a, "lng": lng + b} for a, b in ((0, 0), (0, size), (size, size), (size, 0), (0, 0))]


def document(*zones):
    return json.dumps({"zones": [{"id_zone": i, "polygon": ring} for i, ring in zones]})


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def ping(driver, minute, lat, lng):
    t = dt.datetime(2026, 3, 2, 8, minute, tzinfo=dt.timezone.utc)
    return driver, t, lat, lng, 1.0, t, "batch"


@pytest.fixture()
def programs(spark, monkeypatch):
    """The programs end their session; here it goes on for the other tests."""
    monkeypatch.setattr(SparkSession, "stop", lambda self: None)


def test_programs_tell_by_exit_code_whether_they_worked(spark, programs, scratch):
    zones = write(f"{scratch}/zones/upload", document((7, box(0, 0)), (8, box(0, 1))))
    bad = write(f"{scratch}/bad/zones.json", document((7, box(0, 0)[:3])))
    pings = [ping("a", 1, 0.5, 0.5), ping("a", 2, 0.5, 0.5), ping("b", 3, 0.5, 1.5), ping("b", 3, 5.0, 5.0)]
    spark.createDataFrame(pings, PINGS).write.parquet(f"{scratch}/pings")
    lines = [f"{d},{t:%Y-%m-%dT%H:%M:%S}.000Z,{lat},{lng}" for d, t, lat, lng, *_ in pings]
    write(f"{scratch}/exports/one.csv", "\n".join(["driver,timestamp,latitude,longitude", *lines]))
    want = {("a", 7, 2), ("b", 8, 1)}
    for main, source in ((flagship.main, "pings"), (export_jobs.main, "exports")):
        out = f"{scratch}/{source}-out"
        assert main([f"{scratch}/{source}", out, zones]) == 0
        assert {(r.driver, r.id_zone, r["count"]) for r in read_csv_folder(spark, out).collect()} == want
        assert main([f"{scratch}/{source}", f"{out}-2", bad]) == 1 and not os.path.exists(f"{out}-2")
        assert main([f"{scratch}/none", f"{out}-2", zones]) == 1
        assert main([f"{scratch}/{source}", f"{out}-2", f"{scratch}/none"]) == 1


def test_zones_load_from_any_path(spark, scratch):
    write(f"{scratch}/docs/b.txt", document((1, box(0, 0))))
    write(f"{scratch}/docs/a/x", document((2, box(0, 0)), (3, box(0, 5))))
    index = load_zones(spark, f"{scratch}/docs")
    assert sorted((r.zone_pos, r.id_zone) for r in index.zones.collect()) == [(0, 2), (1, 3), (2, 1)]
    table = read_table(spark, tables("sf0.001"), "zones")
    table.write.parquet(f"{scratch}/table")
    assert load_zones(spark, f"{scratch}/table").zones.count() == table.count()


def test_rewritten_zones_are_used_at_once(spark, scratch):
    spark.createDataFrame([ping("a", 1, 0.5, 0.5)], PINGS).write.parquet(f"{scratch}/pings.parquet")
    for lat, found in ((0.0, 1), (3.0, 0), (0.2, 1)):
        zones = [(0, 1, "c", "n", box(lat, 0.0))]
        spark.createDataFrame(zones, "zone_pos long, id_zone long, city string, zone_name string, polygon array<struct<lat:double,lng:double>>"
                              ).write.mode("overwrite").parquet(f"{scratch}/zones.parquet")
        assert zoned_only(spark, scratch).count() == found
    assert zone_index(spark, scratch) is zone_index(spark, scratch)


def test_backtest_equals_one_run_per_document(spark):
    pings, files = (read_table(spark, tables("sf0.001"), t) for t in ("pings", "zone_files"))
    got = Counter(tuple(r) for r in backtest_zone_documents(pings, files).collect())
    zones = flatten_zone_documents(parse_zone_documents(files))
    want = Counter()
    names = sorted(r.file_name for r in zones.select("file_name").distinct().collect())
    assert len(names) > 4
    for name in names[:3]:
        one = most_active_drivers(pings, build_zone_index(zones.where(F.col("file_name") == name)))
        want += Counter((name, *r) for r in one.select(*SESSION_COLUMNS).collect())
    assert want and want == Counter({k: n for k, n in got.items() if k[0] in names[:3]})
    assert backtest_zone_documents(pings, files.where("content is null")).count() == 0


def test_backtest_gathers_a_ping_once_for_all_documents(spark, monkeypatch):
    gathered, gather = [], sessions.time_chunks
    monkeypatch.setattr(sessions, "time_chunks", lambda events, *a: gathered.append(events.count()) or gather(events, *a))
    # Two zones of one document share an id, and another document has that id elsewhere.
    docs = {"a": document((7, box(0, 0)), (7, box(0, 1)), (8, box(0, 0))), "b": document((7, box(0, 0, 3.0))), "c": document((9, box(0, 0)[:3]))}
    files = spark.createDataFrame([(name, dt.datetime(2026, 3, 1), "x", text) for name, text in docs.items()], "file_name string, uploaded_at timestamp, city string, content string")
    places = [("p", 1, 0.5, 0.5), ("p", 2, 0.5, 1.5), ("p", 2, 0.5, 1.5), ("q", 3, 2.5, 2.5), (None, 4, 0.5, 0.5), ("q", 5, 9.0, 9.0)]
    rows = backtest_zone_documents(spark.createDataFrame([ping(*p) for p in places], PINGS), files).collect()
    assert sorted((r.file_name, r.driver, r.id_zone, r["count"]) for r in rows) == [("a", "p", 7, 3), ("b", "p", 7, 3)]
    assert gathered == [4]


def test_crosswalk_counts_pings_in_both_documents(spark):
    pings, files = clean_pings(spark, tables("sf0.001")), read_table(spark, tables("sf0.001"), "zone_files")
    rows = zone_document_crosswalk(pings, files).collect()
    zones = flatten_zone_documents(parse_zone_documents(files))
    first = min((r.file_name, r.previous_file) for r in rows)

    def placed(name):
        return assign_zones(pings.select("driver", "latitude", "longitude"), build_zone_index(zones.where(F.col("file_name") == name)))

    numbered = [placed(n).groupBy("latitude", "longitude", "id_zone").count().collect() for n in first]
    new, old = ({(repr(r.latitude), repr(r.longitude)): r.id_zone for r in side} for side in numbered)
    want = Counter()
    for r in numbered[0]:
        place = repr(r.latitude), repr(r.longitude)
        want[old[place], new[place]] += r["count"]
    del want[None, None]
    assert want == {(r.old_zone, r.new_zone): r.pings for r in rows if (r.file_name, r.previous_file) == first}
    shares = Counter()
    for r in rows:
        if r.old_zone is not None:
            shares[r.file_name, r.old_zone] += r.share
    assert all(v == pytest.approx(1) for v in shares.values())

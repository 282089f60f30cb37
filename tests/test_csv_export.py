"""CSV export parsing: kept records, rejected lines and the per-file audit."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from zonefleet.sources.csv_export import (
    audit_export_files,
    ingest_export_lines,
    quarantine_export_lines,
    read_export_lines,
)

# Made-up export lines covering every rule; "é" marks a non-ASCII driver id.
FILE_A = [
    "driver,timestamp,latitude,longitude",
    "b0a1c2d3,2017-08-31T12:24:25.000Z,-12.25,-76.5",
    "4,2017-08-31T12:24:26.123Z,NaN,-76.9",
    "x1,2017-08-31T12:24:27.000Z,Infinity,-76.9",
    "x2,2017-08-31T12:24:28.000Z,999,-76.9\r",
    '"q1","2017-08-31T12:24:29.000Z","-12.1","-76.9"',
    "dé,2017-08-31T12:24:30.000Z,-12.1,-76.9",
    "x3,error,-12.1,-76.9",
    "x4,2017-08-31T12:24:31Z,-12.1,-76.9",
    "x5,2017-02-30T12:00:00.000Z,-12.1,-76.9",
    "x6,2017-08-31T25:00:00.000Z,-12.1,-76.9",
    "x7,2017-08-31T12:00:00.000Z,-12.1.5,-76.9",
    "x8,2017-08-31T12:00:00.000Z,-12.1",
    "x9,2017-08-31T12:00:00.000Z,-12.1,-76.9,5",
    ",2017-08-31T12:00:00.000Z,-12.1,-76.9",
    'x10,"",-12.1,-76.9',
    "driver,timestamp,latitude,longitude",
    "",
    "b0a1c2d3,2017-08-31T12:24:25.000Z,-12.25,-76.5",
]
FILE_B = ["y1,2017-08-31T13:00:00.000Z,1.0,2.0", "y2,2017-08-31T13:00:01.000Z,1.0,2.0"]  # no header


def lines_df(spark):
    rows = [("exp/a.csv", i + 1, line) for i, line in enumerate(FILE_A)]
    rows += [("exp/sub/b.csv", i + 1, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_kept_records(spark):
    got = sorted((r.driver, r.ts, r.latitude) for r in ingest_export_lines(lines_df(spark)).collect())
    drivers = [d for d, _, _ in got]
    assert drivers == sorted(["b0a1c2d3", "b0a1c2d3", "4", "x1", "x2", "q1", "dé", "y2"])
    lat = {d: v for d, _, v in got}
    assert lat["x1"] == float("inf") and lat["x2"] == 999.0 and lat["4"] != lat["4"]
    first = [t for d, t, _ in got if d == "b0a1c2d3"][0]
    assert first.replace(tzinfo=dt.timezone.utc) == dt.datetime(2017, 8, 31, 12, 24, 25, tzinfo=dt.timezone.utc)


def test_quarantine_and_audit_add_up(spark):
    bad = {r.line_no: r.reason for r in quarantine_export_lines(lines_df(spark)).collect() if r.file_name == "exp/a.csv"}
    assert set(bad) == {8, 9, 10, 11, 12, 13, 14, 15, 16, 17}
    assert bad[17] == "repeated_header" and bad[13] == "field_count" and bad[16] == "empty_field"
    audit = {r.file_name: r for r in audit_export_files(lines_df(spark)).collect()}
    a = audit["exp/a.csv"]
    assert (a.lines, a.header_ok, a.records, a.kept, a.rejected) == (19, True, 17, 7, 10)
    b = audit["exp/sub/b.csv"]
    assert (b.lines, b.header_ok, b.records, b.kept, b.rejected) == (2, False, 1, 1, 0)


def test_folder_reader_gives_the_same_lines(spark, scratch):
    for name, lines in (("exp/a.csv", FILE_A), ("exp/sub/b.csv", FILE_B)):
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in read_export_lines(spark, scratch).collect())
    want = sorted(tuple(r) for r in lines_df(spark).collect())
    assert got == want


def test_large_files_are_read_in_splits(spark, scratch):
    files = {"big.csv": [f"line {i} " + "x" * (i % 90) for i in range(4000)], "sub/odd name%.csv": ["a", "", "", "b\r"], "empty.csv": []}
    os.makedirs(os.path.join(scratch, "sub"))
    for name, lines in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
    key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(key, "20000")
    try:
        got = read_export_lines(spark, scratch)
        assert spark.read.option("recursiveFileLookup", "true").text(scratch).rdd.getNumPartitions() > 8
        one = read_export_lines(spark, os.path.join(scratch, "big.csv"))
    finally:
        spark.conf.unset(key)
    assert sorted(map(tuple, got.collect())) == sorted((n, i, line) for n, lines in files.items() for i, line in enumerate(lines, 1))
    assert sorted(map(tuple, one.collect())) == sorted(("big.csv", i, line) for i, line in enumerate(files["big.csv"], 1))


def test_missing_folder_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        read_export_lines(spark, os.path.join(scratch, "absent")).collect()

"""Zone document validation, flattening, publishing and diffs."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from zonefleet.plans.storage_jobs import publish_zones
from zonefleet.sources.versions import VersionedTable
from zonefleet.sources.zone_docs import (
    ZoneDocumentError,
    flatten_zone_documents,
    parse_zone_documents,
    read_zone_documents,
    zone_set_changes,
)

SQUARE = [{"lat": 0.0, "lng": 0.0}, {"lat": 0.0, "lng": 1.0}, {"lat": 1.0, "lng": 1.0}, {"lat": 0.0, "lng": 0.0}]


def doc(*zones, **extra):
    return json.dumps({"zones": [{"id_zone": i, "polygon": p} for i, p in zones], **extra}, indent=2)


# Made-up uploads: valid ones and one of each kind of damage.
DOCS = {
    "ok.json": doc((1, SQUARE), (1, SQUARE), owner="ops"),
    "truncated.json": doc((1, SQUARE))[:-5],
    "no_key.json": json.dumps({"areas": []}),
    "empty_list.json": json.dumps({"zones": []}),
    "empty.json": "",
    "open.json": doc((1, SQUARE[:-1] + [{"lat": 5.0, "lng": 5.0}])),
    "three.json": doc((1, SQUARE[:3])),
    "null_id.json": doc((None, SQUARE)),
    "null_coord.json": doc((1, [{"lat": None, "lng": 0.0}] + SQUARE[1:])),
    "text_coord.json": doc((1, SQUARE)).replace('"lat": 1.0', '"lat": "1.0"'),
    "trailing_comma.json": doc((1, SQUARE)).replace("]\n}", "],\n}"),
}


def docs_df(spark):
    rows = [(name, dt.datetime(2026, 3, 1, i), "X", text) for i, (name, text) in enumerate(DOCS.items())]
    return spark.createDataFrame(rows, "file_name string, uploaded_at timestamp, city string, content string")


def test_only_well_formed_documents_are_valid(spark):
    got = {r.file_name: (r.valid, r.zone_count) for r in parse_zone_documents(docs_df(spark)).collect()}
    assert got["ok.json"] == (True, 2)
    assert all(v == (False, None) for k, v in got.items() if k != "ok.json")


def test_flatten_keeps_repeated_ids_apart(spark):
    rows = flatten_zone_documents(parse_zone_documents(docs_df(spark))).collect()
    assert [(r.file_name, r.zone_pos, r.id_zone, len(r.polygon)) for r in rows] == [
        ("ok.json", 0, 1, 4), ("ok.json", 1, 1, 4)]


def test_publish_and_diff(spark, scratch):
    moved = [dict(p, lat=p["lat"] + 1) for p in SQUARE]
    rows = [
        ("a.json", dt.datetime(2026, 1, 1), "X", doc((1, SQUARE), (2, SQUARE))),
        ("b.json", dt.datetime(2026, 2, 1), "X", doc((2, moved), (3, SQUARE))),
        ("c.json", dt.datetime(2026, 3, 1), "X", "{broken"),
        ("d.json", dt.datetime(2026, 1, 5), "Y", doc((9, SQUARE))),
    ]
    df = spark.createDataFrame(rows, "file_name string, uploaded_at timestamp, city string, content string")
    table = VersionedTable(spark, f"{scratch}/zones")

    def published(uploads):
        publish_zones(uploads, table, f"{scratch}/rejected")
        return sorted((r.city, r.file_name, r.id_zone) for r in table.read().collect())

    assert published(df.where("file_name = 'c.json'")) == []
    assert published(df.where("file_name <= 'b.json'")) == [("X", "b.json", 2), ("X", "b.json", 3)]
    final = [("X", "b.json", 2), ("X", "b.json", 3), ("Y", "d.json", 9)]
    # Older uploads and repeated ones change nothing.
    assert published(df.where("file_name = 'd.json'")) == published(df.where("file_name = 'a.json'")) == published(df) == final
    assert [r.file_name for r in spark.read.parquet(f"{scratch}/rejected").collect()] == ["c.json"] * 2
    changes = sorted((r.file_name, r.previous_file, r.id_zone, r.change) for r in zone_set_changes(df).collect())
    assert changes == [("b.json", "a.json", 1, "removed"), ("b.json", "a.json", 2, "changed"),
                       ("b.json", "a.json", 3, "added")]


def test_reading_a_bad_document_fails(spark, scratch):
    good, bad = f"{scratch}/good.json", f"{scratch}/bad.json"
    with open(good, "w") as fh:
        fh.write(DOCS["ok.json"])
    with open(bad, "w") as fh:
        fh.write(DOCS["truncated.json"])
    assert read_zone_documents(spark, good).count() == 2
    with pytest.raises(ZoneDocumentError):
        read_zone_documents(spark, bad)

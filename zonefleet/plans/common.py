"""Shared inputs of the report jobs: clean pings, the zone index, zoned pings.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the Parquet
tables ``pings``, ``zones``, ``zone_files``, ``session_log`` and
``ping_csv_lines``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.operators.spatial import ZoneIndex, assign_zones, build_zone_index, map_to_zone
from zonefleet.sources.pings import drop_null_pings, read_table

# The fortnight of events the daily reports cover: 2026-03-02 to 2026-03-15 UTC.
REPORT_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
REPORT_DAYS = 14

_INDEXES: dict[tuple[int, str], tuple[frozenset, ZoneIndex]] = {}


def zone_index(spark: SparkSession, tables_dir: str) -> ZoneIndex:
    """The validated zone index of ``tables_dir``'s zones table.

    Built once per session and again whenever the table's files have changed.
    """
    zones, key = read_table(spark, tables_dir, "zones"), (id(spark), tables_dir)
    files = frozenset(tuple(r) for r in zones.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct().collect())
    known, index = _INDEXES.get(key, (None, None))
    if known != files:
        if index is not None:
            index.cells.unpersist(blocking=True)
        index = build_zone_index(zones)
        _INDEXES[key] = files, index
    return index


def clean_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_null_pings(read_table(spark, tables_dir, "pings"))


def zoned_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pings with their zone or null (assign_zones)."""
    return assign_zones(clean_pings(spark, tables_dir), zone_index(spark, tables_dir))


def zoned_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pings strictly inside a zone (map_to_zone)."""
    return map_to_zone(clean_pings(spark, tables_dir), zone_index(spark, tables_dir))


def in_report_window(ts: str = "ts", start: dt.datetime = REPORT_START,
                     days: int = REPORT_DAYS) -> F.Column:
    end = start + dt.timedelta(days=days)
    return (F.col(ts) >= F.lit(start)) & (F.col(ts) < F.lit(end))

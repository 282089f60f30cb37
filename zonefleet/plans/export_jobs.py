"""Jobs over CSV export files and uploaded zone documents.

The CSV exports arrive as the ``ping_csv_lines`` table (one row per physical
line); ``sources.csv_export.read_export_lines`` gives the same table for a
folder of files, so every job here also runs on files.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import new_run_dir
from zonefleet.operators.sessions import DEFAULT_DURATION
from zonefleet.operators.spatial import ZoneIndex
from zonefleet.plans.common import zone_index
from zonefleet.plans.flagship import load_zones, most_active_drivers
from zonefleet.schemas import SESSION_COLUMNS
from zonefleet.sources.csv_export import (
    audit_export_files,
    ingest_export_lines,
    quarantine_export_lines,
    read_export_lines,
)
from zonefleet.sources.pings import read_table
from zonefleet.sources.session_csv import append_csv, read_csv_folder
from zonefleet.sources.zone_docs import (
    flatten_zone_documents,
    parse_zone_documents,
    validate_zone_files,
    zone_set_changes,
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ping_csv_lines")


def ingest_ping_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pings from the CSV export lines, malformed and empty-field records dropped."""
    return ingest_export_lines(_lines(spark, tables_dir))


def quarantine_bad_csv_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected export lines written to a quarantine table, with the reason."""
    path = f"{new_run_dir(spark, 'csv-quarantine')}/table"
    quarantine_export_lines(_lines(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def csv_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, header check, records read, kept and rejected."""
    return audit_export_files(_lines(spark, tables_dir)).select(
        "file_name", "lines", "header_ok", "records", "kept", "rejected"
    )


def most_active_drivers_from_lines(lines: DataFrame, zones: ZoneIndex, output: str,
                                   duration: dt.timedelta = DEFAULT_DURATION) -> None:
    """The flagship over CSV export lines, appended as CSV to ``output``."""
    pings = ingest_export_lines(lines)
    append_csv(most_active_drivers(pings, zones, duration).select(*SESSION_COLUMNS), output)


def run_csv(spark: SparkSession, input_folder: str, output: str, zones_location: str,
            duration: dt.timedelta = DEFAULT_DURATION) -> None:
    """The job as deployed: CSV export folder in, winners appended to a CSV folder.

    Zones are validated before the input is read; a missing input fails.
    """
    zones = load_zones(spark, zones_location)
    most_active_drivers_from_lines(read_export_lines(spark, input_folder), zones, output, duration)


def most_active_drivers_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship over the CSV exports, read back from the appended CSV folder."""
    zones = zone_index(spark, tables_dir)
    output = f"{new_run_dir(spark, 'most-active-drivers-csv')}/output"
    most_active_drivers_from_lines(_lines(spark, tables_dir), zones, output)
    return read_csv_folder(spark, output)


def load_zone_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation of every uploaded zone document; invalid ones go to a review table."""
    checked = validate_zone_files(read_table(spark, tables_dir, "zone_files"))
    path = new_run_dir(spark, "zone-file-checks")
    checked.write.parquet(f"{path}/checks")
    result = spark.read.parquet(f"{path}/checks")
    result.where(~F.col("valid")).write.parquet(f"{path}/rejected")
    return result


def flatten_zone_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zone of each valid uploaded document."""
    parsed = parse_zone_documents(read_table(spark, tables_dir, "zone_files"))
    return flatten_zone_documents(parsed, keep=["file_name"])


def zone_set_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones added, removed or changed between consecutive documents of each city."""
    return zone_set_changes(read_table(spark, tables_dir, "zone_files"))


def main(argv: list[str] | None = None) -> int:
    """``python -m zonefleet.plans.export_jobs INPUT OUTPUT ZONES [--minutes M]``"""
    import argparse

    parser = argparse.ArgumentParser(description="Most active drivers from CSV exports")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("zones")
    parser.add_argument("--minutes", type=float, default=10.0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("most-active-drivers-csv").getOrCreate()
    try:
        run_csv(spark, args.input, args.output, args.zones, dt.timedelta(minutes=args.minutes))
    except Exception as exc:  # report and signal failure to the scheduler
        print(f"most-active-drivers-csv failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

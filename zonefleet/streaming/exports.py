"""Incremental ingest of CSV export files as they arrive.

Export files land in a folder; the streaming file source reads each new file
whole, and its checkpoint records which files were processed, so a stopped
run restarts with the next unprocessed file.  Kept records are appended with
the exactly-once Parquet sink, each tagged with its source file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonefleet.sources.csv_export import file_lines, ingest_export_lines
from zonefleet.streaming.feeds import append_exactly_once, file_stream


def read_export_feed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines (file_name, line_no, line) of the export files under ``landing``."""
    reader = (file_stream(spark, files_per_trigger).format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    raw = reader.load(landing).select("value", F.col("_metadata.file_path").alias("_path"))
    return file_lines(raw, landing)


def run_export_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      files_per_trigger: int | None = None) -> StreamingQuery:
    """Ingest every export file not yet processed into ``table`` and stop.

    Output columns: driver, ts, latitude, longitude, file_name.
    """
    lines = read_export_feed(spark, landing, files_per_trigger)
    return append_exactly_once(ingest_export_lines(lines, keep_file=True, first_line_no=1), table, checkpoint)

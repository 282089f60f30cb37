"""CSV export files of pings: ``driver,timestamp,latitude,longitude``.

Exports are handled as a table of lines (file_name, line_no, line), either read
from a folder with ``read_export_lines`` or already landed as such a table.
One parser, written with built-in column functions, decides for every line
whether it is a record kept by ingest, skipped, or rejected and why, so the
ingested pings, the quarantine of bad lines and the per-file audit always
agree.

Rules: a file's first line is its header and is skipped whatever it holds;
empty lines are skipped; a trailing carriage return belongs to the line break.
A record is kept when it has exactly four comma-separated fields (a field
wholly wrapped in double quotes is unwrapped), a non-empty driver, a time in
the exact form ``yyyy-MM-ddTHH:mm:ss.SSSZ`` that names a real UTC instant, and
coordinates that are decimal numbers, ``NaN`` or ``Infinity``.  Fields bind by
position; header names are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.timefmt import parse_utc_millis

HEADER = "driver,timestamp,latitude,longitude"
_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+|NaN|Infinity)$"

# One small row per file split is broadcast up to this many.
MAX_BROADCAST_SPLITS = 500_000

KEPT = "kept"
SKIPPED = "skipped"


def _name_under(path: Column, base: str) -> Column:
    """A file's path below ``base``, or its own name when ``base`` is the file."""
    below = re.escape(re.sub(r"^file:", "", base).rstrip("/"))
    inner = F.regexp_extract(path, below + r"/(.*)$", 1)
    return F.url_decode(F.when(inner == "", F.substring_index(path, "/", -1)).otherwise(inner))


def file_lines(files: DataFrame, base: str) -> DataFrame:
    """Split whole files (``value`` text, ``_path`` URI) into lines:
    file_name (relative to ``base``), line_no (1-based), line."""
    body = F.regexp_replace("value", r"\n$", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n"))
    return files.select(_name_under(F.col("_path"), base).alias("file_name"), F.posexplode(lines).alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the file ``path``, or of every file under it: file_name (relative
    to ``path``), line_no (1-based) and line (without its line feed).

    Large files are read in splits by several tasks.  A line's number is its place in its
    split after the lines of the file's splits before it.  As Spark may cut files
    differently when it reads them again, the lines are written once with their places.
    A missing path fails.
    """
    split = ["_path", "_from"]
    raw = written_once(
        spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
            F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_from"), F.monotonically_increasing_id().alias("_at")), "export-lines")
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1))
    splits = written_once(
        raw.groupBy(*split).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
        .select(*split, (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift")), "export-splits")
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return raw.join(splits, split).select(_name_under(F.col("_path"), path).alias("file_name"), (F.col("_at") + F.col("_shift")).alias("line_no"), "line")


def _unquote(field: Column) -> Column:
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(wrapped, F.substring(field, 2, F.length(field) - 2)).otherwise(field)


def first_field(line: Column) -> Column:
    """The first field of a line, well-formed or not."""
    return _unquote(F.regexp_replace(F.substring_index(line, ",", 1), r"\r\z", ""))


def parse_export_lines(lines: DataFrame, first_line_no: int | None = None) -> DataFrame:
    """Add the parse of each line: ``status`` ('kept', 'skipped' or a rejection
    reason) and the typed fields driver, ts, latitude, longitude (null unless kept).

    A file's first line is its smallest line_no, found with a per-file minimum,
    so line numbers need not start at 1; pass ``first_line_no`` when the
    numbering is known (as for streams, where no aggregate is wanted).  The parse is built in steps so each
    field expression is evaluated once and stays small enough for code generation.
    """
    if first_line_no is None:
        first = lines.groupBy("file_name").agg(F.min("line_no").alias("_first_no"))
        numbered = lines.join(first, "file_name", "left")
    else:
        numbered = lines.withColumn("_first_no", F.lit(first_line_no))
    staged = (
        numbered
        .withColumn("_text", F.regexp_replace(F.col("line"), "\r$", ""))
        .withColumn("_fields", F.split("_text", ",", -1))
        .select("*", *[_unquote(F.get("_fields", i)).alias(f"_f{i}") for i in range(4)])
        .withColumn("_ts", parse_utc_millis("_f1"))
    )
    f = [F.col(f"_f{i}") for i in range(4)]
    numbers_ok = f[2].rlike(_NUMBER) & f[3].rlike(_NUMBER)
    status = (
        F.when(F.col("line_no") == F.col("_first_no"), F.lit(SKIPPED))
        .when(F.col("_text") == "", F.lit(SKIPPED))
        .when(F.col("_text") == HEADER, F.lit("repeated_header"))
        .when(F.size("_fields") != 4, F.lit("field_count"))
        .when((f[0] == "") | (f[1] == "") | (f[2] == "") | (f[3] == ""), F.lit("empty_field"))
        .when(F.col("_ts").isNull(), F.lit("bad_timestamp"))
        .when(~numbers_ok, F.lit("bad_number"))
        .otherwise(F.lit(KEPT))
    )
    kept = F.col("status") == KEPT
    return (
        staged.withColumn("status", status)
        .select(
            *lines.columns, "status", "_first_no",
            F.when(kept, f[0]).alias("driver"),
            F.when(kept, F.col("_ts")).alias("ts"),
            F.when(kept, f[2].try_cast("double")).alias("latitude"),
            F.when(kept, f[3].try_cast("double")).alias("longitude"),
        )
    )


def ingest_export_lines(lines: DataFrame, keep_file: bool = False,
                        first_line_no: int | None = None) -> DataFrame:
    """Typed pings of the kept records: driver, ts, latitude, longitude
    (and file_name when ``keep_file``).  Repeated records are kept.

    Records come out of a generator (one element per kept line), so filters
    applied later are not pushed into the parse and do not repeat it.
    """
    cols = ["driver", "ts", "latitude", "longitude"] + (["file_name"] if keep_file else [])
    types = {"driver": "string", "ts": "timestamp", "latitude": "double",
             "longitude": "double", "file_name": "string"}
    empty = F.array().cast("array<struct<" + ",".join(f"{c}:{types[c]}" for c in cols) + ">>")
    kept = F.when(F.col("status") == KEPT, F.array(F.struct(*cols))).otherwise(empty)
    return parse_export_lines(lines, first_line_no).select(F.inline(kept))


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """Record lines that ingest rejects: file_name, line_no, line, reason."""
    parsed = parse_export_lines(lines)
    return parsed.where(~F.col("status").isin(KEPT, SKIPPED)).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def audit_export_files(lines: DataFrame) -> DataFrame:
    """Per file: lines, header_ok, records (lines other than the first and the
    empty ones), kept and rejected."""
    parsed = parse_export_lines(lines)
    is_first = F.col("line_no") == F.col("_first_no")
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return (
        parsed
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.max(F.when(is_first, text == F.lit(HEADER))), F.lit(False)).alias("header_ok"),
            F.sum(F.when(~is_first & (text != ""), 1).otherwise(0)).cast("bigint").alias("records"),
            F.sum(F.when(F.col("status") == KEPT, 1).otherwise(0)).cast("bigint").alias("kept"),
        )
        .withColumn("rejected", F.col("records") - F.col("kept"))
    )

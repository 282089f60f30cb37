"""Ping tables: reading, cleaning and de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED_PING_FIELDS = ("driver", "ts", "latitude", "longitude")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def drop_null_pings(pings: DataFrame, fields=REQUIRED_PING_FIELDS) -> DataFrame:
    """Rows whose driver, time and coordinates are all non-null.

    NaN, infinite, out-of-range and (0, 0) coordinates are kept for later
    stages; ``na.drop`` is not used because it also removes NaN.  The
    ``isNotNull`` predicates are pushed into the Parquet scan.
    """
    cond = None
    for f in fields:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return pings.where(cond)


def dedupe_pings(pings: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """One row per ping (driver, ts, latitude, longitude, accuracy_m equal, with
    null equal to null and NaN equal to NaN): the earliest received_at, ties to
    the smallest batch_file.

    An aggregate with ``min(struct(received_at, batch_file))`` is partially
    aggregated before the shuffle, so repeated deliveries collapse map-side.
    Grouping keys are normalised by Spark, so NaN groups with NaN and null
    with null.  Columns in ``also`` are kept; equal pings must agree in them.
    """
    key = [*also, "driver", "ts", "latitude", "longitude", "accuracy_m"]
    return (
        pings.groupBy(*key)
        .agg(F.min(F.struct("received_at", "batch_file")).alias("_first"))
        .select(*key, "_first.received_at", "_first.batch_file")
    )

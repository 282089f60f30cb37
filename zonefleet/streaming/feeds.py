"""Structured Streaming jobs over the live ping feed.

The feed is a folder where gateways land Parquet files of pings (schema
``PINGS``); the file source picks up new files, and the checkpoint records
which files each micro-batch consumed, so a stopped query restarts where it
left off.

Two sinks give exactly-once results across stops and restarts:

* ``append_exactly_once`` -- the Parquet file sink: a micro-batch's files
  become visible only when its entry is committed in the sink's log;
* ``ChangelogTable`` -- for results that change (aggregates, sessions): each
  micro-batch writes the rows it changed into its own epoch folder, replacing
  that folder if the batch is retried; the current table is the newest row
  version per key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from zonefleet.functions.timefmt import epoch_micros
from zonefleet.schemas import PINGS
from zonefleet.sources.pings import drop_null_pings

FEED_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_WATERMARK = "3 days"


BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, files_per_trigger: int | None = None, bytes_per_trigger: int = BATCH_BYTES) -> DataStreamReader:
    """A reader whose micro-batches take a number of files or, by default, a number of bytes.

    Each micro-batch has a fixed cost, so many small files should share one.
    """
    if files_per_trigger:
        return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)


def read_ping_feed(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming DataFrame of the pings landed under ``landing``."""
    return file_stream(spark, files_per_trigger).schema(PINGS).parquet(landing)


def append_exactly_once(stream: DataFrame, table: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once commits."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(table)


class ChangelogTable:
    """A keyed result table maintained by a streaming query.

    Micro-batch ``e`` writes the rows it changed to ``<path>/epoch=e``
    (overwriting on retry).  ``current`` returns, per key, the rows of the
    newest epoch that wrote the key -- one row per key for aggregates, or a
    whole group of rows (such as a key's sessions) when ``keys`` names a group.
    """

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write_epoch(self, batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def current(self, spark: SparkSession, before_epoch: int | None = None) -> DataFrame:
        """The newest version of every key, optionally as of the epochs before
        ``before_epoch`` (what a retried batch must read, not its own output)."""
        versions = spark.read.parquet(self.path)
        if before_epoch is not None:
            versions = versions.where(F.col("epoch") < before_epoch)
        newest = F.max("epoch").over(Window.partitionBy(*self.keys))
        return versions.withColumn("_newest", newest).where(F.col("epoch") == F.col("_newest")).drop("epoch", "_newest")


def run_changelog(stream: DataFrame, table: ChangelogTable, checkpoint: str,
                  output_mode: str = "update",
                  transform: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Start ``stream`` feeding ``table`` with one epoch folder per micro-batch."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch, epoch_id) if transform else batch
        table.write_epoch(out, epoch_id)

    return (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(sink).start())


def clean_feed(stream: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Pings with no null field, optionally only those with ts at or after ``since``."""
    clean = drop_null_pings(stream)
    return clean.where(F.col("ts") >= F.lit(since)) if since else clean


PING_KEY = ["driver", "ts", "latitude", "longitude", "accuracy_m"]


def first_arrivals(stream: DataFrame, watermark: str = DEFAULT_WATERMARK,
                   since: dt.datetime = FEED_START) -> DataFrame:
    """Per ping (driver, ts, position, accuracy) the earliest delivery seen so far.

    A streaming aggregate of ``min(received_at, batch_file)`` with an event-time
    watermark, so state for a ping is dropped once no later copy can arrive.
    Use with output mode ``update`` and a ``ChangelogTable`` keyed on the ping.
    """
    return (
        clean_feed(stream, since).withWatermark("ts", watermark)
        .groupBy(*PING_KEY)
        .agg(F.min(F.struct("received_at", "batch_file")).alias("_first"))
        .select(*PING_KEY, "_first.received_at", "_first.batch_file")
    )


def late_alerts(stream: DataFrame, min_delay: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """One alert row per clean ping received more than ``min_delay`` after it happened."""
    delay_us = epoch_micros("received_at") - epoch_micros("ts")
    limit_us = int(min_delay / dt.timedelta(microseconds=1))
    return clean_feed(stream).where(delay_us > F.lit(limit_us)).select(
        "driver", "ts", "received_at", (delay_us / 1e6).alias("delay_s"), "batch_file"
    )


def zone_window_counts(zoned_stream: DataFrame, width: str = "5 minutes",
                       watermark: str = DEFAULT_WATERMARK) -> DataFrame:
    """Running zoned-ping counts per zone in event-time windows, updated by late pings."""
    return (
        zoned_stream.withWatermark("ts", watermark)
        .groupBy("id_zone", F.window("ts", width).alias("_w"))
        .agg(F.count(F.lit(1)).alias("pings"))
        .select("id_zone", F.col("_w.start").alias("window_start"), "pings")
    )


__all__ = [
    "read_ping_feed", "append_exactly_once", "ChangelogTable", "run_changelog", "clean_feed",
    "first_arrivals", "late_alerts", "zone_window_counts", "PING_KEY", "FEED_START",
]

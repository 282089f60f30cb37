"""Merging landed batch files into a day-partitioned table of clean, unique pings.

A merge upserts a set of batch files: the clean pings of those files are
combined with the rows already stored for the days they touch, one row per
ping is kept (earliest received_at, then smallest batch_file) and only those
day partitions are replaced.  The upsert is idempotent and order-independent,
so replaying a file changes nothing and merging files one at a time or in
groups gives the same table.  Files are merged in groups that arrived at about
the same time; a merge log records the files merged, so a later run, after a stop
or when more files have landed, merges just the rest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import new_run_dir
from zonefleet.functions.timefmt import epoch_micros, utc_day
from zonefleet.schemas import PING_COLUMNS
from zonefleet.sources.pings import dedupe_pings, drop_null_pings, read_table

DAILY_COLUMNS = ["day"] + PING_COLUMNS

WRITERS_PER_DAY = 8


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def merge_batch_files(spark: SparkSession, table: str, incoming: DataFrame, staging: str) -> None:
    """Upsert the clean pings of ``incoming`` into the day-partitioned ``table``.

    ``staging`` is a scratch folder owned by the caller's run; the merged days
    are written there first because a job cannot overwrite the partitions it
    reads.
    """
    clean = drop_null_pings(incoming).select(*PING_COLUMNS).withColumn("day", utc_day("ts"))
    days = [r.day for r in clean.select("day").distinct().collect()]
    if not days:
        return
    if _exists(spark, table):
        stored = spark.read.parquet(table).where(F.col("day").isin(days)).select(*PING_COLUMNS, "day")
        combined = stored.unionByName(clean)
    else:
        combined = clean
    # Dealt by day and part of the day, equal pings meet and each day is written by few tasks: one shuffle does for both.
    dealt = combined.withColumn("_writer", F.pmod(F.xxhash64("driver", "ts"), F.lit(WRITERS_PER_DAY))).repartition("day", "_writer")
    merged = dedupe_pings(dealt, also=["day", "_writer"]).drop("_writer")
    merged.write.mode("overwrite").partitionBy("day").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table))


def file_groups(pings: DataFrame, groups: int) -> DataFrame:
    """Every batch file with its group, ``_group``: files that arrived together share one.

    A merge rewrites the days that its files touch, and files of one time touch few days.
    """
    arrived = pings.groupBy("batch_file").agg(F.min(epoch_micros("received_at")).alias("_at"))
    cuts = arrived.agg(F.percentile_approx("_at", [g / groups for g in range(1, groups)])).first()[0] if groups > 1 else []
    later = [(F.col("_at") > F.lit(cut)).cast("int") for cut in cuts or []]
    return arrived.select("batch_file", sum(later, F.lit(0)).alias("_group"))


def merge_pending(spark: SparkSession, pings: DataFrame, groups: int, table: str,
                  log: str, work: str) -> None:
    """Merge every batch file that the log does not name yet; safe to re-run after a
    stop at any point, and with files that landed since.

    Files are merged in groups by their time of arrival, and their names are logged
    after the merge, so no list of files passes through the Spark driver.
    """
    pending = file_groups(pings, groups)
    if _exists(spark, log):
        pending = pending.join(spark.read.parquet(log), "batch_file", "left_anti")
    path = f"{work}/pending-{uuid.uuid4().hex[:12]}"
    pending.write.parquet(path)
    pending = spark.read.parquet(path)
    for g in range(groups):
        files = pending.where(F.col("_group") == g).select("batch_file")
        if files.isEmpty():
            continue
        merge_batch_files(spark, table, pings.join(files, "batch_file", "left_semi"), f"{work}/group-{g}")
        files.write.mode("append").parquet(log)


def load_pings_daily_partitions_job(spark: SparkSession, tables_dir: str, groups: int = 6) -> DataFrame:
    """Merge the landed batch files group by group, replay one group, and return the table."""
    pings = read_table(spark, tables_dir, "pings")
    run = new_run_dir(spark, "daily-pings")
    table, log = f"{run}/table", f"{run}/merged_files"
    merge_pending(spark, pings, groups, table, log, f"{run}/work")
    # A restart skips logged files; replaying a group's files without the log
    # shows the upsert itself is idempotent.
    merge_pending(spark, pings, groups, table, log, f"{run}/work")
    first = file_groups(pings, groups).where(F.col("_group") == 0)
    merge_batch_files(spark, table, pings.join(first, "batch_file", "left_semi"), f"{run}/work/replay")
    return spark.read.parquet(table).select(*DAILY_COLUMNS)

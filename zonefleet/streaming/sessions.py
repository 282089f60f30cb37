"""Anchored driver-zone sessions maintained over the live ping feed.

A late or out-of-order ping can re-anchor every later session of its
(driver, zone) key, so sessions cannot be finalised by a watermark.  The
updater keeps the zoned pings it has seen in a day-partitioned table and, per
micro-batch, recomputes the touched keys' sessions from the last session
start that the new pings cannot affect, with the same chunked session
operator as the batch jobs.  Both tables are written per epoch and
replaced when a batch is retried, so results are exactly-once across stops
and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from zonefleet.functions.timefmt import utc_day
from zonefleet.operators.ranking import top_sessions_per_zone
from zonefleet.operators.sessions import DEFAULT_DURATION
from zonefleet.plans.flagship import zone_sessions
from zonefleet.schemas import SESSION_COLUMNS


KEYS = ["driver", "id_zone"]


class SessionStore:
    """Folders of one streaming session job: seen pings, sessions, winners.

    An epoch writes the sessions it recomputed and, per key, a row without a count: the
    key's earlier sessions from that row's time on no longer hold.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.pings = f"{self.root}/zoned_pings"
        self.sessions = f"{self.root}/session_changes"
        self.winners = f"{self.root}/winners"

    def current_sessions(self, spark: SparkSession, before_epoch: int | None = None) -> DataFrame:
        """The sessions that hold, optionally as of the epochs before ``before_epoch``
        (what a retried batch must read, not its own output)."""
        written = spark.read.parquet(self.sessions)
        if before_epoch is not None:
            written = written.where(F.col("epoch") < before_epoch)
        later = Window.partitionBy(*KEYS).orderBy(F.desc("epoch")).rangeBetween(Window.unboundedPreceding, -1)
        cut = F.min(F.when(F.col("count").isNull(), F.col("session_created_at"))).over(later)
        return written.withColumn("_replaced", cut).where(F.col("count").isNotNull() & (
            F.col("_replaced").isNull() | (F.col("session_created_at") < F.col("_replaced")))).select(*SESSION_COLUMNS)

    def write_sessions(self, sessions: DataFrame, cuts: DataFrame, epoch: int) -> None:
        """Replace each key's sessions from its ``_cut`` on."""
        marks = cuts.select("driver", F.col("_cut").alias("session_created_at"), "id_zone", F.lit(None).cast("int").alias("count"))
        sessions.select(*SESSION_COLUMNS).unionByName(marks).write.mode("overwrite").parquet(f"{self.sessions}/epoch={epoch}")

    def latest_winners(self, spark: SparkSession) -> DataFrame:
        """The complete winners table of the newest micro-batch."""
        versions = spark.read.parquet(self.winners)
        newest = versions.select(F.max("epoch")).scalar()
        return versions.where(F.col("epoch") == newest).drop("epoch")


def session_updater(store: SessionStore, duration: dt.timedelta = DEFAULT_DURATION,
                    with_winners: bool = False):
    """``foreachBatch`` function: store the batch's zoned pings, recompute the
    sessions that they can change, and optionally refresh the winners table.

    Only a suffix of each touched key is recomputed.  A new ping at time t can
    change sessions from the key's last session start s <= t onwards, never
    before: the pings before s are unchanged and s stays a start.  So the walk
    restarts at s, or at t when no session starts at or before it: then t is the
    key's beginning.  The stored pings are read only from that day on.
    """
    def update(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        # Dynamic overwrite of this epoch's (epoch, day) partitions: a retried
        # batch replaces exactly what it wrote before.
        (batch.select("driver", "id_zone", "ts").withColumn("epoch", F.lit(epoch_id))
         .withColumn("day", utc_day("ts"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch", "day").parquet(store.pings))
        new = spark.read.parquet(store.pings).where(F.col("epoch") == epoch_id)
        touched = new.where(F.col("ts").isNotNull()).groupBy(*KEYS).agg(F.min("ts").alias("_t_min"))
        if _has_rows(spark, store.sessions):
            before = store.current_sessions(spark, before_epoch=epoch_id).join(touched, KEYS).where("session_created_at <= _t_min")
            last = before.groupBy(*KEYS).agg(F.max("session_created_at").alias("_last"))
            cuts = touched.join(last, KEYS, "left").select(*KEYS, F.coalesce("_last", "_t_min").alias("_cut"))
        else:
            cuts = touched.withColumnRenamed("_t_min", "_cut")
        cuts = cuts.cache()
        # No key needs a ping from before its cut, so older days are never read.
        first_day = cuts.agg(F.min(utc_day("_cut"))).first()[0]
        seen = spark.read.parquet(store.pings).where((F.col("epoch") <= epoch_id) & (F.col("day") >= F.lit(first_day)))
        seen = seen.select("driver", "id_zone", "ts")
        suffix = seen.join(cuts, KEYS).where(F.col("ts") >= F.col("_cut")).select("driver", "id_zone", "ts")
        store.write_sessions(zone_sessions(suffix, duration), cuts, epoch_id)
        cuts.unpersist()
        if with_winners:
            winners = top_sessions_per_zone(store.current_sessions(spark))
            winners.write.mode("overwrite").parquet(f"{store.winners}/epoch={epoch_id}")

    return update


def _has_rows(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def run_session_stream(zoned_stream: DataFrame, store: SessionStore, checkpoint: str,
                       duration: dt.timedelta = DEFAULT_DURATION,
                       with_winners: bool = False) -> StreamingQuery:
    """Process everything available in ``zoned_stream`` (driver, id_zone, ts) and stop."""
    return (
        zoned_stream.select("driver", "id_zone", "ts").writeStream
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(session_updater(store, duration, with_winners))
        .start()
    )

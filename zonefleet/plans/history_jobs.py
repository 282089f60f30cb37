"""Jobs on the whole ping history: one history from all sources, and results that late pings changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.timefmt import MICROS_PER_DAY, MICROS_PER_MILLI, epoch_micros, utc_day, utc_floor
from zonefleet.operators.sessions import DEFAULT_DURATION, anchored_sessions
from zonefleet.operators.spatial import ZoneIndex, map_to_zone
from zonefleet.plans.common import REPORT_DAYS, REPORT_START, clean_pings, in_report_window, zone_index
from zonefleet.sources.csv_export import ingest_export_lines
from zonefleet.sources.pings import drop_null_pings, read_table


def unified_history(feed: DataFrame, exports: DataFrame) -> DataFrame:
    """Each ping once, whichever source delivered it, with its number of records in either.

    Times are cut to milliseconds, as the exports hold no more.  NaN equals NaN and -0.0
    equals 0.0.  Columns: driver, ts, latitude, longitude, feed_records, export_records.
    """
    def records(source: DataFrame, feed_record: int) -> DataFrame:
        return source.select("driver", utc_floor("ts", MICROS_PER_MILLI).alias("ts"), "latitude", "longitude",
                             F.lit(feed_record).alias("_feed"), F.lit(1 - feed_record).alias("_export"))

    return records(feed, 1).unionByName(records(exports, 0)).groupBy("driver", "ts", "latitude", "longitude").agg(
        F.sum("_feed").alias("feed_records"), F.sum("_export").alias("export_records"))


def unified_ping_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live feed and the CSV exports as one ping history, written as a table."""
    exports = ingest_export_lines(read_table(spark, tables_dir, "ping_csv_lines"))
    return written_once(unified_history(clean_pings(spark, tables_dir), exports), "ping-history")


def restated_winners(pings: DataFrame, zones: ZoneIndex, cutoff: dt.timedelta = dt.timedelta(hours=3),
                     duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """Daily zone winners that pings received after the nightly run changed.

    The run for a UTC day knows the pings received up to ``cutoff`` after its end.  One row
    per day and zone whose winner or winning count it got wrong or didn't have: day, id_zone,
    published_driver, published_count, final_driver, final_count.

    Sessions are cut once over all pings; only those of a driver, zone and day with a late
    ping are cut again without it.
    """
    keys = ["day", "driver", "id_zone"]
    known = epoch_micros("received_at") <= (F.unix_date("day") + 1) * F.lit(MICROS_PER_DAY) + F.lit(cutoff // dt.timedelta(microseconds=1))
    zoned = map_to_zone(drop_null_pings(pings).select("driver", "ts", "latitude", "longitude", "received_at"), zones)
    zoned = written_once(zoned.withColumn("day", utc_day("ts")).select(
        *keys, "ts", F.coalesce(known, F.lit(False)).alias("known")), "restated-pings")

    def sessions(events: DataFrame) -> DataFrame:
        return anchored_sessions(events, keys, "ts", duration, inclusive=True).select(*keys, "count")

    def winners(of: DataFrame, name: str) -> DataFrame:
        best = of.groupBy("day", "id_zone").agg(F.max(F.struct("count", "driver")).alias("_best"))
        return best.select("day", "id_zone", F.col("_best.driver").alias(f"{name}_driver"), F.col("_best.count").alias(f"{name}_count"))

    final = written_once(sessions(zoned), "restated-sessions")
    late = written_once(zoned.where(~F.col("known")).select(*keys).distinct(), "late-groups")
    published = final.join(late, keys, "left_anti").unionByName(sessions(zoned.where("known").join(late, keys, "left_semi")))
    same = F.col("published_driver").eqNullSafe(F.col("final_driver")) & F.col("published_count").eqNullSafe(F.col("final_count"))
    return winners(final, "final").join(winners(published, "published"), ["day", "id_zone"], "left").where(~same).select(
        "day", "id_zone", "published_driver", "published_count", "final_driver", "final_count")


def restated_zone_winners_job(spark: SparkSession, tables_dir: str, start: dt.datetime = REPORT_START,
                              days: int = REPORT_DAYS) -> DataFrame:
    """What the nightly runs of the report's days published against what the full feed gives."""
    pings = read_table(spark, tables_dir, "pings").where(in_report_window(start=start, days=days))
    return restated_winners(pings, zone_index(spark, tables_dir))

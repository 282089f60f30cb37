"""Jobs built on anchored sessions and on the append-only session log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import new_run_dir, written_once
from zonefleet.functions.timefmt import seconds_between, utc_day
from zonefleet.operators.sessions import DEFAULT_DURATION, anchored_sessions, cut_sessions, time_chunks
from zonefleet.operators.spatial import map_to_zone
from zonefleet.operators.ranking import best_session_per_group, leaderboard, top_driver_per_zone, top_sessions_per_zone
from zonefleet.plans.common import zone_index, zoned_only
from zonefleet.plans.flagship import (
    dominant_zone_sessions,
    driver_sessions,
    most_active_drivers,
    most_active_drivers_documented,
    zone_sessions,
    zone_sessions_with_end,
)
from zonefleet.schemas import SESSION_COLUMNS
from zonefleet.sources.pings import drop_null_pings, read_table
from zonefleet.sources.session_csv import append_csv, append_each_run, read_csv_folder, read_runs

SESSION_LOG_COLUMNS = SESSION_COLUMNS + ["run_id", "written_at"]


# -- sessions from pings -------------------------------------------------------

def sessions_by_driver_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchored 10-minute sessions (inclusive end) per driver and zone."""
    return zone_sessions(zoned_only(spark, tables_dir))


def sessions_by_driver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchored 10-minute sessions (exclusive end) per driver across zones."""
    return driver_sessions(zoned_only(spark, tables_dir))


def session_dominant_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver session the zone with the most pings and that zone's count."""
    return dominant_zone_sessions(zoned_only(spark, tables_dir))


def _materialise(spark: SparkSession, df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under a fresh run folder and read it back.

    Cuts the lineage: the result is computed once even when it is both
    appended as CSV and returned.
    """
    path = new_run_dir(spark, label)
    df.write.parquet(f"{path}/result")
    return spark.read.parquet(f"{path}/result"), path


def most_active_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: each zone's best driver-zone sessions, appended as CSV."""
    index = zone_index(spark, tables_dir)
    result, run = _materialise(spark, most_active_drivers(read_table(spark, tables_dir, "pings"), index),
                               "most-active-drivers")
    append_csv(result, f"{run}/output")
    return result


def most_active_drivers_documented_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented flagship: exactly one winner per zone, appended as CSV."""
    index = zone_index(spark, tables_dir)
    job = most_active_drivers_documented(read_table(spark, tables_dir, "pings"), index)
    result, run = _materialise(spark, job, "most-active-drivers-documented")
    append_csv(result, f"{run}/output")
    return result


def session_duration_stats_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone: sessions, mean and max duration (last minus first ping), mean pings."""
    sessions = zone_sessions_with_end(zoned_only(spark, tables_dir))
    duration = seconds_between("last_event_at", "session_created_at")
    return sessions.groupBy("id_zone").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(duration).alias("mean_duration_s"),
        F.max(duration).alias("max_duration_s"),
        F.avg("count").alias("mean_count"),
    )


SWEEP_MINUTES = (5, 10, 15, 20, 30)


def session_duration_sweep(zoned: DataFrame, minutes=SWEEP_MINUTES) -> DataFrame:
    """Per zone and candidate session length: sessions, mean and max pings per
    session.  The zoned pings are gathered once and cut anew for each length;
    the results are unioned and aggregated once."""
    sweeps, chunks = None, time_chunks(zoned, ["driver", "id_zone"], longest=dt.timedelta(minutes=max(minutes)))
    for m in minutes:
        part = cut_sessions(chunks, dt.timedelta(minutes=m)).select("id_zone", "count", F.lit(m).alias("minutes"))
        sweeps = part if sweeps is None else sweeps.unionByName(part)
    return sweeps.groupBy("id_zone", "minutes").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("count").alias("mean_pings"),
        F.max("count").alias("max_pings"),
    )


def session_duration_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the choice of session length changes each zone's sessions, to tune it."""
    zoned = zoned_only(spark, tables_dir).select("driver", "id_zone", "ts")
    return session_duration_sweep(zoned)


def sessions_rollup_city_zone_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and pings rolled up by (city, zone, day), (city, day), city and overall.

    One aggregate over grouping sets; the zones' cities (one per id) are a
    small broadcast dimension.
    """
    sessions = zone_sessions(zoned_only(spark, tables_dir))
    cities = read_table(spark, tables_dir, "zones").groupBy("id_zone").agg(F.min("city").alias("city"))
    s = sessions.join(F.broadcast(cities), "id_zone").withColumn("day", utc_day("session_created_at"))
    levels = [["city", "id_zone", "day"], ["city", "day"], ["city"], []]
    return s.groupingSets(levels, "city", "id_zone", "day").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("count").cast("bigint").alias("pings")
    ).select("city", "id_zone", "day", "sessions", "pings")


def daily_most_active_drivers(pings: DataFrame, index, first_day: dt.date, days: int,
                              duration: dt.timedelta = DEFAULT_DURATION) -> DataFrame:
    """The flagship run separately for each UTC day in [first_day, first_day + days).

    Sessions are keyed by (day, driver, zone), so they never cross midnight,
    and winners are chosen per (day, zone): the same rows as running the
    flagship on each day's pings alone, computed in one pass.
    Columns: day, driver, session_created_at, id_zone, count.
    """
    start = dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=days)
    clean = drop_null_pings(pings).where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    zoned = map_to_zone(clean.select("driver", "ts", "latitude", "longitude"), index)
    sessions = anchored_sessions(zoned.withColumn("day", utc_day("ts")), ["day", "driver", "id_zone"],
                                 "ts", duration, inclusive=True)
    s = written_once(sessions.select("day", *SESSION_COLUMNS), "daily-sessions")
    best = s.groupBy("day", "id_zone").agg(F.max(F.struct("count", "driver")).alias("_best"))
    return (
        s.join(best, ["day", "id_zone"])
        .where((F.col("count") == F.col("_best.count")) & (F.col("driver") == F.col("_best.driver")))
        .select("day", *SESSION_COLUMNS)
    )


def upsert_days(result: DataFrame, table: str, first_day: dt.date, days: int) -> None:
    """Replace ``days`` days from ``first_day`` on in the day-partitioned table; other days stay.

    Spark replaces only partitions that get a row, so each day also gets an empty row,
    which ``read_days`` leaves out: a day without winners loses its old ones.
    """
    ran = result.sparkSession.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    (result.unionByName(ran, allowMissingColumns=True).repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """The winners in a table that ``upsert_days`` wrote."""
    return spark.read.parquet(table).where(F.col("driver").isNotNull()).select("day", *SESSION_COLUMNS)


def daily_most_active_drivers_upsert_job(spark: SparkSession, tables_dir: str,
                                         first_day: dt.date = dt.date(2026, 3, 2),
                                         days: int = 14) -> DataFrame:
    """Per-day winners upserted into a day-partitioned table.

    All days are computed in one pass and written with dynamic partition
    overwrite, so only the days computed are replaced; re-running a single day
    (``days=1``) replaces just that day, and a restart gives the same table.
    """
    index = zone_index(spark, tables_dir)
    pings = read_table(spark, tables_dir, "pings")
    table = f"{new_run_dir(spark, 'daily-winners')}/table"
    upsert_days(daily_most_active_drivers(pings, index, first_day, days), table, first_day, days)
    # Re-run the first day on its own to show a day is replaced, not appended.
    upsert_days(daily_most_active_drivers(pings, index, first_day, 1), table, first_day, 1)
    return read_days(spark, table)


# -- the session log -------------------------------------------------------------

def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "session_log")


def top_sessions_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reducer over the log as it is: every session ranked first per zone."""
    return top_sessions_per_zone(_log(spark, tables_dir))


def top_driver_per_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one most active driver per zone from the log."""
    return top_driver_per_zone(_log(spark, tables_dir))


def dedupe_session_log(log: DataFrame) -> DataFrame:
    """One row per (driver, session_created_at, id_zone): the latest written_at,
    ties to the greatest run_id, then the greatest count.  Null zones group together."""
    latest = F.max(F.struct("written_at", "run_id", "count")).alias("_l")
    return log.groupBy("driver", "session_created_at", "id_zone").agg(latest).select(
        "driver", "session_created_at", "id_zone",
        F.col("_l.count").alias("count"), F.col("_l.run_id").alias("run_id"),
        F.col("_l.written_at").alias("written_at"),
    )


def dedupe_session_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log compacted to one row per session, written as a table and read back."""
    compacted = dedupe_session_log(_log(spark, tables_dir))
    path = f"{new_run_dir(spark, 'session-log-compacted')}/table"
    compacted.write.parquet(path)
    return spark.read.parquet(path).select(*SESSION_LOG_COLUMNS)


def daily_zone_winners(log: DataFrame) -> DataFrame:
    sessions = dedupe_session_log(log).where(F.col("id_zone").isNotNull())
    return best_session_per_group(
        sessions.withColumn("day", utc_day("session_created_at")), ["day", "id_zone"]
    ).select("day", "id_zone", "driver", "session_created_at", "count")


def daily_zone_winners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and zone the single most active driver of the compacted log."""
    return daily_zone_winners(_log(spark, tables_dir))


def zone_leaderboard_top3_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone the three drivers with the best single session."""
    return leaderboard(dedupe_session_log(_log(spark, tables_dir)), 3)


def winner_changes_day_over_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones whose daily winner differs from the previous day's winner."""
    winners = daily_zone_winners(_log(spark, tables_dir)).select("id_zone", "day", "driver")
    previous = winners.select(
        "id_zone", F.date_add("day", 1).alias("day"), F.col("driver").alias("previous_driver")
    )
    return (
        winners.join(previous, ["id_zone", "day"])
        .where(F.col("driver") != F.col("previous_driver"))
        .select("id_zone", "day", "previous_driver", "driver")
    )


def reconcile_sessions_with_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every difference between sessions recomputed from pings and the compacted log."""
    computed = zone_sessions(zoned_only(spark, tables_dir)).select(
        "driver", "session_created_at", "id_zone", F.col("count").alias("computed_count")
    )
    logged = dedupe_session_log(_log(spark, tables_dir)).select(
        "driver", "session_created_at", "id_zone", F.col("count").alias("logged_count")
    )
    keys = ["driver", "session_created_at", "id_zone"]
    cond = [computed[k].eqNullSafe(logged[k]) for k in keys]
    both = computed.join(logged, cond, "full_outer").select(
        *[F.coalesce(computed[k], logged[k]).alias(k) for k in keys],
        "computed_count", "logged_count",
    )
    status = (
        F.when(F.col("logged_count").isNull(), "computed_only")
        .when(F.col("computed_count").isNull(), "log_only")
        .when(F.col("computed_count") != F.col("logged_count"), "count_differs")
    )
    return both.withColumn("status", status).where(F.col("status").isNotNull())


def append_sessions_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the log's rows run by run to a fresh CSV folder and read the folder back."""
    log = _log(spark, tables_dir)
    run = new_run_dir(spark, "session-csv")
    append_each_run(log.select(*SESSION_COLUMNS, "run_id"), "run_id", f"{run}/sessions", f"{run}/appended_runs")
    return read_runs(spark, f"{run}/sessions", f"{run}/appended_runs")


__all__ = [name for name in dir() if name.endswith("_job")]

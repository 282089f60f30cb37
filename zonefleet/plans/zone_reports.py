"""Reports over pings placed in zones: assignment, demand, movement, dwell.

Each public ``*_job`` function takes ``(spark, tables_dir)`` and returns a
DataFrame.  Per-driver sequences (previous ping, entries, transitions, dwell)
use the bucketed scans of ``operators.sequence``, so a device with a large
share of all pings is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonefleet.functions.geometry import is_finite
from zonefleet.functions.timefmt import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    floor_div,
    seconds_between,
    utc_day,
    utc_floor,
    utc_hour_of_day,
)
from zonefleet.operators.sequence import previous_value
from zonefleet.operators.spatial import boundary_hits, prepare_zone_polygons, validate_zones, zone_memberships
from zonefleet.plans.common import (
    REPORT_DAYS,
    REPORT_START,
    clean_pings,
    in_report_window,
    zone_index,
    zoned_all,
    zoned_only,
)
from zonefleet.sources.pings import read_table

ASSIGNED_COLUMNS = ["driver", "ts", "id_zone", "latitude", "longitude",
                    "accuracy_m", "received_at", "batch_file"]


def assign_zones_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean ping with the id of its first strictly containing zone, or null."""
    return zoned_all(spark, tables_dir).select(*ASSIGNED_COLUMNS)


def map_to_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pings strictly inside some zone, tagged with that zone's id."""
    return zoned_only(spark, tables_dir).select(*ASSIGNED_COLUMNS)


def points_in_polygon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (clean ping, zone) pair where the zone strictly contains the ping."""
    pings = clean_pings(spark, tables_dir).select("driver", "ts", "latitude", "longitude")
    return zone_memberships(pings, zone_index(spark, tables_dir)).select(
        "driver", "ts", "latitude", "longitude", "zone_pos", "id_zone"
    )


def prepare_zone_polygons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published ring's validity, edge count and bounding box; fails on a bad ring."""
    prepared = prepare_zone_polygons(read_table(spark, tables_dir, "zones"))
    validate_zones(prepared)
    return prepared.select("zone_pos", "id_zone", "valid", "edge_count",
                           "min_lat", "max_lat", "min_lng", "max_lng")


def boundary_pings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pings lying exactly on some zone's edge or vertex."""
    pings = clean_pings(spark, tables_dir).select("driver", "ts", "latitude", "longitude")
    return boundary_hits(pings, zone_index(spark, tables_dir)).select(
        "driver", "ts", "latitude", "longitude", "boundary_zones", "id_zone"
    )


def most_active_driver_by_total_pings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone the driver with the most zoned pings, ties to the greatest driver."""
    per_driver = zoned_only(spark, tables_dir).groupBy("id_zone", "driver").agg(
        F.count(F.lit(1)).alias("pings")
    )
    return per_driver.groupBy("id_zone").agg(F.max(F.struct("pings", "driver")).alias("_b")).select(
        "id_zone", F.col("_b.driver").alias("driver"), F.col("_b.pings").alias("pings")
    )


def zone_hourly_ping_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoned pings and distinct drivers per zone and UTC clock hour."""
    return zoned_only(spark, tables_dir).groupBy(
        "id_zone", utc_floor("ts", MICROS_PER_HOUR).alias("hour")
    ).agg(F.count(F.lit(1)).alias("pings"), F.countDistinct("driver").alias("drivers"))


def zone_peak_concurrency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone the five-minute slot with the most distinct drivers (earliest on ties)."""
    slots = zoned_only(spark, tables_dir).select(
        "id_zone", "driver", utc_floor("ts", 5 * MICROS_PER_MINUTE).alias("slot")
    ).distinct()
    per_slot = slots.groupBy("id_zone", "slot").agg(F.count(F.lit(1)).alias("drivers"))
    best = F.max(F.struct("drivers", (-epoch_micros("slot")).alias("_neg"), "slot")).alias("_b")
    return per_slot.groupBy("id_zone").agg(best).select(
        "id_zone", F.col("_b.slot").alias("peak_slot_start"), F.col("_b.drivers").alias("peak_drivers")
    )


def zone_hour_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zone with the count of its zoned pings in each UTC hour of day."""
    hours = list(range(24))
    pivot = (
        zoned_only(spark, tables_dir)
        .select("id_zone", utc_hour_of_day("ts").alias("_h"))
        .groupBy("id_zone").pivot("_h", hours).count()
    )
    return pivot.select(
        "id_zone", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint").alias(f"h{h:02d}") for h in hours]
    )


def tumbling_window_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each driver's zoned pings per zone in clock-aligned 10-minute windows."""
    return zoned_only(spark, tables_dir).groupBy(
        "driver", "id_zone", utc_floor("ts", 10 * MICROS_PER_MINUTE).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("count"))


def approx_distinct_drivers_per_zone_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers per zone and UTC day (HyperLogLog++, ~1% error)."""
    return zoned_only(spark, tables_dir).groupBy("id_zone", utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("driver", rsd=0.01).cast("bigint").alias("drivers_estimate")
    )


def shared_cell_pairs(occupancy: DataFrame, min_shared: int) -> DataFrame:
    """Pairs of drivers that occupy at least ``min_shared`` common cells, with their number.

    ``occupancy`` holds the cells of each driver in columns driver, id_zone and minute, a
    count of minutes; repeated rows count once.  The minutes of an hour are bits of one
    number, so two drivers meet once per zone and hour and not once per minute, and every
    meeting is counted where it is found.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("minute", F.lit(60)).cast("int"))
    hours = occupancy.groupBy("driver", "id_zone", floor_div(F.col("minute"), 60).alias("_hour")).agg(F.bit_or(bit).alias("_minutes"))
    a = hours.withColumnsRenamed({"driver": "driver_a", "_minutes": "_a"})
    b = hours.withColumnsRenamed({"driver": "driver_b", "_minutes": "_b"})
    both = F.bit_count(F.col("_a").bitwiseAND(F.col("_b")))
    met = a.join(b, ["id_zone", "_hour"]).where((F.col("driver_a") < F.col("driver_b")) & (both > 0))
    shared = met.groupBy("driver_a", "driver_b").agg(F.sum(both).alias("shared_minutes"))
    return shared.where(F.col("shared_minutes") >= min_shared)


def co_located_driver_pairs_job(spark: SparkSession, tables_dir: str,
                                min_shared: int = 5) -> DataFrame:
    """Pairs of drivers sharing at least ``min_shared`` (zone, minute) cells."""
    occ = zoned_only(spark, tables_dir).select(
        "driver", "id_zone", floor_div(epoch_micros("ts"), MICROS_PER_MINUTE).alias("minute")
    )
    return shared_cell_pairs(occ, min_shared).select("driver_a", "driver_b", "shared_minutes")


def _hourly_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zoned pings per (zone, UTC hour) inside the report fortnight (non-zero hours only)."""
    return (
        zoned_only(spark, tables_dir).where(in_report_window())
        .groupBy("id_zone", utc_floor("ts", MICROS_PER_HOUR).alias("hour"))
        .agg(F.count(F.lit(1)).alias("pings"))
    )


def zone_volume_anomalies_job(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Zone-hours far above the zone's usual volume at that hour of day.

    Mean and population standard deviation per (zone, hour of day) run over
    all 14 days with missing hours counted as zero, computed from sums of the
    non-zero hours (no zero-filled grid is built).  The variance numerator
    ``14*sum(x^2) - sum(x)^2`` is exact in integers.
    """
    counts = _hourly_window_counts(spark, tables_dir).withColumn("_hod", utc_hour_of_day("hour"))
    days = REPORT_DAYS
    stats = counts.groupBy("id_zone", "_hod").agg(
        F.sum("pings").alias("_s"), F.sum(F.col("pings") * F.col("pings")).alias("_ss")
    ).withColumn("_num", F.lit(days) * F.col("_ss") - F.col("_s") * F.col("_s"))
    mean = F.col("_s") / F.lit(float(days))
    std = F.sqrt(F.col("_num").cast("double")) / F.lit(float(days))
    return (
        counts.join(stats, ["id_zone", "_hod"])
        .where(F.col("_num") > 0)
        .select("id_zone", "hour", "pings", mean.alias("mean"), std.alias("std"))
        .withColumn("z", (F.col("pings") - F.col("mean")) / F.col("std"))
        .where(F.col("z") > threshold)
    )


def zone_demand_forecast_job(spark: SparkSession, tables_dir: str, train_days: int = 12) -> DataFrame:
    """Hourly zoned ping forecast for the two days after the training fortnight part.

    Model: per zone and hour of day, the average of the mean over all training
    days and the mean over training days of the same kind (weekday or weekend),
    missing hours counted as zero.  Output rows cover every zone with a ping in
    the fortnight and every hour of the forecast days.
    """
    counts = _hourly_window_counts(spark, tables_dir)
    train_end = REPORT_START + dt.timedelta(days=train_days)
    forecast_end = REPORT_START + dt.timedelta(days=REPORT_DAYS)
    weekend = F.dayofweek(utc_day("hour")).isin(1, 7)
    n_weekend = sum(1 for i in range(train_days)
                    if (REPORT_START + dt.timedelta(days=i)).weekday() >= 5)
    n_weekday = train_days - n_weekend
    train = counts.where(F.col("hour") < F.lit(train_end)).withColumn("_we", weekend)
    per_hod = train.groupBy("id_zone", utc_hour_of_day("hour").alias("_hod")).agg(
        F.sum("pings").alias("_all"),
        F.sum(F.when(F.col("_we"), F.col("pings")).otherwise(0)).alias("_weekend"),
    )
    zones = counts.select("id_zone").distinct()
    grid = zones.select(
        "id_zone",
        F.explode(F.sequence(F.lit(train_end), F.lit(forecast_end - dt.timedelta(hours=1)),
                             F.expr("INTERVAL 1 HOUR"))).alias("hour"),
    ).withColumn("_hod", utc_hour_of_day("hour")).withColumn("_we", weekend)
    all_mean = F.coalesce(F.col("_all"), F.lit(0)) / F.lit(float(train_days))
    kind_sum = F.when(F.col("_we"), F.col("_weekend")).otherwise(F.col("_all") - F.col("_weekend"))
    kind_days = F.when(F.col("_we"), F.lit(float(max(n_weekend, 1)))).otherwise(F.lit(float(max(n_weekday, 1))))
    kind_mean = F.coalesce(kind_sum, F.lit(0)) / kind_days
    return grid.join(per_hod, ["id_zone", "_hod"], "left").select(
        "id_zone", "hour", ((all_mean + kind_mean) / 2).alias("forecast")
    )


def unzoned_hotspots_job(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` grid cells (0.01 degree) holding the most clean unzoned pings."""
    lat, lng = F.col("latitude"), F.col("longitude")
    valid = (
        F.col("id_zone").isNull() & is_finite(lat) & is_finite(lng)
        & lat.between(-90, 90) & lng.between(-180, 180)
    )
    cells = (
        zoned_all(spark, tables_dir).where(valid)
        .groupBy((F.floor(lat * 100) / 100).alias("cell_lat"), (F.floor(lng * 100) / 100).alias("cell_lng"))
        .agg(F.count(F.lit(1)).alias("pings"))
    )
    ranked = cells.orderBy(F.desc("pings"), "cell_lat", "cell_lng").limit(top)
    w = Window.orderBy(F.desc("pings"), "cell_lat", "cell_lng")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "cell_lat", "cell_lng", "pings")


def driver_daily_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and UTC day: pings, zoned pings, distinct zones, first and last ping."""
    return (
        zoned_all(spark, tables_dir).where(in_report_window())
        .groupBy("driver", utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count("id_zone").alias("zoned_pings"),
            F.countDistinct("id_zone").alias("distinct_zones"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


_SEQ_ORDER = ["ts", "latitude", "longitude"]


def _with_previous_zone(zoned: DataFrame, order: list[str]) -> DataFrame:
    fields = order + ([] if "id_zone" in order else ["id_zone"])
    value = F.struct(*[F.col(c) for c in fields])
    return previous_value(zoned, "driver", "ts", value, "_prev", order=order)


def zone_entry_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An event each time a driver's ping sequence enters a zone."""
    seq = _with_previous_zone(zoned_all(spark, tables_dir).select("driver", "ts", "latitude", "longitude", "id_zone"),
                              _SEQ_ORDER)
    prev_zone = F.col("_prev.id_zone")
    entry = F.col("id_zone").isNotNull() & (F.col("_prev").isNull() | ~prev_zone.eqNullSafe(F.col("id_zone")))
    return seq.where(entry).select("driver", "ts", "id_zone", prev_zone.alias("prev_zone"))


def zone_transitions_od_job(spark: SparkSession, tables_dir: str,
                            max_gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Zone-to-zone moves between consecutive zoned pings at most ``max_gap`` apart."""
    order = _SEQ_ORDER + ["id_zone"]
    seq = _with_previous_zone(zoned_only(spark, tables_dir).select("driver", "ts", "latitude", "longitude", "id_zone"),
                              order)
    gap_us = int(max_gap / dt.timedelta(microseconds=1))
    moves = seq.where(
        F.col("_prev").isNotNull() & (F.col("_prev.id_zone") != F.col("id_zone"))
        & (epoch_micros("ts") - epoch_micros("_prev.ts") <= F.lit(gap_us))
    )
    return moves.groupBy(F.col("_prev.id_zone").alias("from_zone"), F.col("id_zone").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("driver").alias("drivers")
    )


def driver_home_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver the zone where its first ping of the day falls most often."""
    firsts = zoned_all(spark, tables_dir).groupBy("driver", utc_day("ts").alias("day")).agg(
        F.min(F.struct("ts", "latitude", "longitude", "id_zone")).alias("_f")
    ).where(F.col("_f.id_zone").isNotNull())
    days = firsts.groupBy("driver", F.col("_f.id_zone").alias("id_zone")).agg(F.count(F.lit(1)).alias("days"))
    return days.groupBy("driver").agg(
        F.max(F.struct("days", (-F.col("id_zone")).alias("_neg"), "id_zone")).alias("_b")
    ).select("driver", F.col("_b.id_zone").alias("id_zone"), F.col("_b.days").alias("days"))


def driver_zone_dwell_time_job(spark: SparkSession, tables_dir: str,
                               max_gap: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Seconds each driver spent per zone and UTC day, from consecutive pings in the
    same zone at most ``max_gap`` apart (credited to the earlier ping's day)."""
    seq = _with_previous_zone(zoned_all(spark, tables_dir).select("driver", "ts", "latitude", "longitude", "id_zone"),
                              _SEQ_ORDER)
    gap_us = int(max_gap / dt.timedelta(microseconds=1))
    pairs = seq.where(
        F.col("id_zone").isNotNull() & (F.col("_prev.id_zone") == F.col("id_zone"))
        & (epoch_micros("ts") - epoch_micros("_prev.ts") <= F.lit(gap_us))
    )
    return (
        pairs.groupBy("driver", "id_zone", utc_day("_prev.ts").alias("day"))
        .agg(F.sum(seconds_between("ts", "_prev.ts")).alias("dwell_s"))
        .where(F.col("dwell_s") > 0)
    )


def zone_peak_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone the UTC hour of day in which most driver-zone sessions start."""
    from zonefleet.plans.flagship import zone_sessions

    sessions = zone_sessions(zoned_only(spark, tables_dir))
    per_hour = sessions.groupBy("id_zone", utc_hour_of_day("session_created_at").alias("peak_hour")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return per_hour.groupBy("id_zone").agg(
        F.max(F.struct("sessions", (-F.col("peak_hour")).alias("_neg"), "peak_hour")).alias("_b")
    ).select("id_zone", F.col("_b.peak_hour").alias("peak_hour"), F.col("_b.sessions").alias("sessions"))


__all__ = [name for name in dir() if name.endswith("_job")] + ["ASSIGNED_COLUMNS"]

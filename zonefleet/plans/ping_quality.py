"""Ping hygiene and per-driver movement reports.

Each public ``*_job`` function takes ``(spark, tables_dir)``.  Per-driver
orderings use the bucketed scans of ``operators.sequence`` (balanced even for
a device holding a large share of all pings); stay points need an ordered
scan, run per independent segment of a driver in one sorted ``mapInArrow`` pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.config import written_once
from zonefleet.functions.geometry import haversine_m, is_finite
from zonefleet.functions.timefmt import (
    MICROS_PER_HOUR,
    epoch_micros,
    format_utc_millis,
    parse_utc_millis,
    seconds_between,
    utc_day,
)
from zonefleet.operators import _kernels
from zonefleet.operators.sequence import event_positions, previous_value, running_max_by_key
from zonefleet.operators.sessions import gap_sessions
from zonefleet.plans.common import clean_pings, in_report_window
from zonefleet.schemas import PING_COLUMNS
from zonefleet.sources.pings import dedupe_pings, drop_null_pings, read_table

cloudpickle.register_pickle_by_value(_kernels)


def drop_null_pings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings with a non-null driver, time and coordinates; all seven columns."""
    return clean_pings(spark, tables_dir).select(*PING_COLUMNS)


def dedupe_pings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pings with repeated deliveries removed (first arrival kept), written as a table."""
    return written_once(dedupe_pings(clean_pings(spark, tables_dir)).select(*PING_COLUMNS), "unique-pings")


def coordinate_problem(lat: F.Column, lng: F.Column) -> F.Column:
    """'non_finite', 'out_of_range', 'null_island' or null for a usable position."""
    return (
        F.when(~is_finite(lat) | ~is_finite(lng), "non_finite")
        .when(~lat.between(-90, 90) | ~lng.between(-180, 180), "out_of_range")
        .when((lat == 0) & (lng == 0), "null_island")
    )


def invalid_coordinate_pings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean pings whose coordinates cannot be a real position, with the reason, as a quarantine table."""
    reason = coordinate_problem(F.col("latitude"), F.col("longitude"))
    return written_once(clean_pings(spark, tables_dir).select(
        "driver", "ts", "latitude", "longitude", reason.alias("reason")
    ).where(F.col("reason").isNotNull()), "quarantined-pings")


def late_arrivals_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: pings, arrivals over 1 h and 24 h late, and the largest delay."""
    delay_us = epoch_micros("received_at") - epoch_micros("ts")
    return (
        clean_pings(spark, tables_dir).where(in_report_window())
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("pings"),
            F.count(F.when(delay_us > F.lit(MICROS_PER_HOUR), 1)).alias("late_1h"),
            F.count(F.when(delay_us > F.lit(24 * MICROS_PER_HOUR), 1)).alias("late_24h"),
            (F.max(delay_us) / 1e6).alias("max_delay_s"),
        )
    )


def clock_skew_drivers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers with pings received before they happened: count and largest lead."""
    ahead_us = epoch_micros("ts") - epoch_micros("received_at")
    return (
        clean_pings(spark, tables_dir).where(F.col("received_at") < F.col("ts"))
        .groupBy("driver")
        .agg(F.count(F.lit(1)).alias("skewed_pings"), (F.max(ahead_us) / 1e6).alias("max_ahead_s"))
    )


def batch_file_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch file: rows, rows with nulls, exact repeats and time ranges."""
    pings = read_table(spark, tables_dir, "pings")
    has_null = (F.col("driver").isNull() | F.col("ts").isNull()
                | F.col("latitude").isNull() | F.col("longitude").isNull())
    distinct_rows = pings.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy("batch_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(has_null, F.col("_n")).otherwise(0)).alias("null_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_repeats"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"),
        F.min("received_at").alias("min_received_at"), F.max("received_at").alias("max_received_at"),
    )


def convert_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ping times as UTC text with milliseconds, and that text parsed back."""
    text = format_utc_millis("ts")
    return clean_pings(spark, tables_dir).select(
        "driver", "ts", text.alias("ts_text"), parse_utc_millis(text).alias("ts_round_trip")
    )


def track_points(pings: DataFrame) -> DataFrame:
    """Distinct possible positions per driver and time: driver, ts, latitude, longitude."""
    lat, lng = F.col("latitude"), F.col("longitude")
    valid = is_finite(lat) & is_finite(lng) & lat.between(-90, 90) & lng.between(-180, 180)
    return pings.where(valid).select("driver", "ts", "latitude", "longitude").distinct()


def movement_sequence(points: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Track points with the one before as ``_prev`` (with the columns ``also``), and the
    seconds and metres from it as ``_dt_s`` and ``_dist_m``."""
    order = ["ts", "latitude", "longitude"]
    seq = previous_value(points, "driver", "ts", F.struct(*order, *also), "_prev", order=order)
    dist = haversine_m(F.col("_prev.latitude"), F.col("_prev.longitude"), F.col("latitude"), F.col("longitude"))
    return seq.withColumn("_dt_s", seconds_between("ts", "_prev.ts")).withColumn("_dist_m", dist)


def speed_outliers_job(spark: SparkSession, tables_dir: str, max_speed: float = 70.0) -> DataFrame:
    """Consecutive pings of a driver implying more than ``max_speed`` m/s."""
    seq = movement_sequence(track_points(clean_pings(spark, tables_dir)))
    return (
        seq.where(F.col("_prev").isNotNull() & (F.col("_dt_s") > 0))
        .select("driver", "ts", F.col("_prev.ts").alias("prev_ts"), F.col("_dist_m").alias("distance_m"),
                (F.col("_dist_m") / F.col("_dt_s")).alias("speed_mps"))
        .where(F.col("speed_mps") > max_speed)
    )


def driver_daily_distance_job(spark: SparkSession, tables_dir: str, max_speed: float = 70.0,
                              max_gap_s: float = 300.0) -> DataFrame:
    """Distance per driver and UTC day from plausible consecutive pings."""
    seq = movement_sequence(track_points(clean_pings(spark, tables_dir).where(in_report_window())))
    counted = (
        F.col("_prev").isNotNull() & (utc_day("ts") == utc_day("_prev.ts"))
        & (F.col("_dt_s") > 0) & (F.col("_dt_s") <= max_gap_s)
        & (F.col("_dist_m") / F.col("_dt_s") <= max_speed)
    )
    return seq.groupBy("driver", utc_day("ts").alias("day")).agg(
        (F.sum(F.when(counted, F.col("_dist_m")).otherwise(0.0)) / 1000).alias("distance_km")
    )


def driver_id_case_conflicts(pings: DataFrame) -> DataFrame:
    """Groups of driver ids equal after lower-casing but distinct as exact text:
    driver_lower, variants (sorted exact ids), pings (rows of those ids).

    Rows are first counted per exact id (partially aggregated), so the group
    step handles one row per id."""
    per_id = pings.where(F.col("driver").isNotNull()).groupBy("driver").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_id.groupBy(F.lower("driver").alias("driver_lower"))
        .agg(F.sort_array(F.collect_list("driver")).alias("variants"), F.sum("_n").alias("pings"))
        .where(F.size("variants") >= 2)
    )


def driver_id_case_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver ids that differ only in letter case, with all their pings."""
    return driver_id_case_conflicts(read_table(spark, tables_dir, "pings"))


def heavy_hitter_drivers_job(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` drivers by clean pings, with their share of all clean pings."""
    counts = clean_pings(spark, tables_dir).groupBy("driver").agg(F.count(F.lit(1)).alias("pings"))
    total = counts.select(F.sum("pings")).scalar()
    ranked = counts.orderBy(F.desc("pings"), "driver").limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("pings"), "driver")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "driver", "pings",
        (F.col("pings") / total).alias("share"),
    )


def count_min_estimates(df: DataFrame, key: str, epsilon: float = 0.001, depth: int = 8,
                        seed: int = 7) -> DataFrame:
    """Per distinct ``key`` an over-estimate of its row count from a count-min sketch.

    The sketch has ``depth`` rows of ``4e/epsilon`` counters; each row hashes
    the key with its own seed.  Counters are a partially aggregated group-by
    with a fixed number of groups, so memory does not grow with the keys.
    With N rows, every estimate is at most the true count plus epsilon*N
    except with probability about (1/4)**depth per key.
    """
    import math

    width = int(math.ceil(4 * math.e / epsilon))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")
    slot = F.pmod(F.xxhash64(F.col(key), F.col("_row") + F.lit(seed)), F.lit(width))
    counters = df.select(key, rows).groupBy("_row", slot.alias("_slot")).agg(F.count(F.lit(1)).alias("_c"))
    keys = df.select(key).distinct().select(key, rows).withColumn("_slot", slot)
    return (
        keys.join(counters, ["_row", "_slot"], "left")
        .groupBy(key).agg(F.min(F.coalesce(F.col("_c"), F.lit(0))).alias("estimate"))
    )


def approx_driver_ping_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver an estimate of its clean pings from a count-min sketch."""
    pings = clean_pings(spark, tables_dir).select("driver")
    return count_min_estimates(pings, "driver").select("driver", F.col("estimate").alias("pings_estimate"))


def _distinct_time_gaps(pings: DataFrame) -> DataFrame:
    times = pings.select("driver", "ts").distinct()
    seq = previous_value(times, "driver", "ts", F.col("ts"), "_prev_ts")
    return seq.where(F.col("_prev_ts").isNotNull()).withColumn("gap_s", seconds_between("ts", "_prev_ts"))


def approx_gap_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver the approximate 50th, 90th and 99th percentile gap between pings."""
    gaps = _distinct_time_gaps(clean_pings(spark, tables_dir))
    pct = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], 10000)
    return gaps.groupBy("driver").agg(F.count(F.lit(1)).alias("gaps"), pct.alias("_p")).select(
        "driver", "gaps", F.col("_p")[0].alias("p50_s"), F.col("_p")[1].alias("p90_s"), F.col("_p")[2].alias("p99_s")
    )


def sample_pings_per_driver_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                                seed: int = 42) -> DataFrame:
    """Each clean ping kept independently with probability ``fraction``.

    Sampling every row at the same rate is a stratified sample with equal
    fractions per driver, without listing the drivers on the Spark driver.  A row's
    chance depends on the seed and its place in its file, not on how files are split.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    pings = read_table(spark, tables_dir, "pings").where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30)))
    return drop_null_pings(pings).select(*PING_COLUMNS)


def order_events_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean ping's position in its driver's event-time order (ties share)."""
    pings = clean_pings(spark, tables_dir).select("driver", "ts")
    return event_positions(pings, "driver", "ts", "pos").select("driver", "ts", "pos")


def sessions_by_inactivity_gap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity sessions per driver ending after 10 minutes without a ping."""
    return gap_sessions(clean_pings(spark, tables_dir), "driver", "ts", dt.timedelta(minutes=10)).select(
        "driver", "session_start", "session_end", "pings"
    )


def idle_gaps_job(spark: SparkSession, tables_dir: str,
                  min_gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Silences longer than ``min_gap`` between consecutive ping times of a driver."""
    gaps = _distinct_time_gaps(clean_pings(spark, tables_dir))
    return gaps.where(F.col("gap_s") > min_gap.total_seconds()).select(
        "driver", F.col("_prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_s"
    )


def stay_points(pings: DataFrame, radius_deg: float = 0.002,
                min_duration: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Runs of a driver's pings within ``radius_deg`` of the run's first ping
    lasting at least ``min_duration``.

    Each run's anchor depends on where the previous run ended, so runs are
    found by an ordered scan.  The scan is split at jumps: when consecutive
    pings are more than twice the radius apart, the later one cannot be within
    the radius of any anchor the earlier one belongs to, so it always opens a
    run.  Those points cut each driver into independent segments (found with
    the bucketed scans of ``operators.sequence``), which are shuffled and
    scanned in parallel by a vectorised ``mapInArrow`` pass.
    """
    lat, lng = F.col("latitude"), F.col("longitude")
    order = ["ts", "latitude", "longitude"]
    pts = pings.where(is_finite(lat) & is_finite(lng)).select("driver", "ts", "latitude", "longitude")
    seq = previous_value(pts, "driver", "ts", F.struct(*order), "_prev", order=order)
    jump = F.sqrt(F.pow(lat - F.col("_prev.latitude"), 2) + F.pow(lng - F.col("_prev.longitude"), 2))
    # The margin keeps the cut safe against rounding in the distance.
    opens = F.col("_prev").isNull() | (jump > F.lit(2 * radius_deg * (1 + 1e-9)))
    marked = seq.withColumn("_open", F.when(opens, F.struct(*order))).drop("_prev")
    segmented = running_max_by_key(marked, "driver", "ts", "_open", "_seg", order=order)
    seg_us = epoch_micros(F.col("_seg.ts"))
    pts = segmented.select(
        "driver", seg_us.alias("_seg_us"), F.col("_seg.latitude").alias("_seg_lat"),
        F.col("_seg.longitude").alias("_seg_lng"),
        epoch_micros("ts").alias("_us"), lat.alias("_lat"), lng.alias("_lng"),
    )
    keys = ["driver", "_seg_us", "_seg_lat", "_seg_lng"]
    ordered = pts.repartition(*keys).sortWithinPartitions(*keys, "_us", "_lat", "_lng")
    schema = T.StructType([
        T.StructField("driver", T.StringType()),
        T.StructField("_seg_us", T.LongType()), T.StructField("_seg_lat", T.DoubleType()),
        T.StructField("_seg_lng", T.DoubleType()),
        T.StructField("_start", T.LongType()), T.StructField("_end", T.LongType()),
        T.StructField("_lat", T.DoubleType()), T.StructField("_lng", T.DoubleType()),
        T.StructField("_n", T.LongType()),
    ])
    runs = ordered.mapInArrow(lambda it: _kernels.anchored_runs(it, keys, radius_deg), schema)
    min_us = int(min_duration / dt.timedelta(microseconds=1))
    return runs.where(F.col("_end") - F.col("_start") >= min_us).select(
        "driver",
        F.timestamp_micros("_start").alias("stay_start"), F.timestamp_micros("_end").alias("stay_end"),
        F.col("_lat").alias("anchor_lat"), F.col("_lng").alias("anchor_lng"), F.col("_n").alias("pings"),
    )


def stay_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where drivers stood still for at least five minutes."""
    return stay_points(clean_pings(spark, tables_dir))


__all__ = [name for name in dir() if name.endswith("_job")] + ["stay_points", "count_min_estimates"]

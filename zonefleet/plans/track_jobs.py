"""Jobs on the tracks of drivers: trips, routes, thinned tracks and positions at full minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.timefmt import epoch_micros, seconds_between, utc_day
from zonefleet.operators.intervals import mark_within
from zonefleet.operators.routes import frequent_routes, zone_visits
from zonefleet.operators.sequence import running_max_by_key
from zonefleet.operators.spatial import ZoneIndex, assign_zones
from zonefleet.operators.thinning import thin_tracks
from zonefleet.plans.common import clean_pings, zone_index, zoned_only
from zonefleet.plans.ping_quality import movement_sequence, stay_points, track_points

MINUTE_US = 60_000_000
ORDER = ["ts", "latitude", "longitude"]


def driver_trips(pings: DataFrame, zones: ZoneIndex, max_gap_s: float = 600.0, max_speed: float = 70.0) -> DataFrame:
    """Cut each driver's track into trips between stops.

    Pings within a stay (``stay_points``) belong to no trip.  Any other ping continues the
    trip of the one before it if that is moving too and at most ``max_gap_s`` older.
    Trips of one ping are left out.  Columns: driver, trip_start, trip_end, duration_s,
    from_zone, to_zone, pings and distance_km, which leaves out steps that take no time or
    imply more than ``max_speed`` m/s.
    """
    still = mark_within(track_points(pings), stay_points(pings), "driver", "ts", "stay_start", "stay_end", "still")
    seq = movement_sequence(still, also=("still",)).where(~F.col("still"))
    starts = F.col("_prev").isNull() | F.col("_prev.still") | (F.col("_dt_s") > max_gap_s)
    real = ~starts & (F.col("_dt_s") > 0) & (F.col("_dist_m") / F.col("_dt_s") <= max_speed)
    opened = seq.select("driver", *ORDER, F.when(starts, F.struct(*ORDER)).alias("_open"), F.when(real, F.col("_dist_m")).otherwise(0.0).alias("_m"))
    trips = running_max_by_key(opened, "driver", "ts", "_open", "_trip", order=ORDER)
    found = trips.groupBy("driver", "_trip").agg(
        F.max(F.struct(*ORDER)).alias("_end"), F.count(F.lit(1)).alias("pings"), (F.sum("_m") / 1000).alias("distance_km")).where(F.col("pings") > 1)
    for end, name in (("_trip", "from_zone"), ("_end", "to_zone")):
        placed = found.withColumns({"_lat": F.col(f"{end}.latitude"), "_lng": F.col(f"{end}.longitude")})
        found = assign_zones(placed, zones, "_lat", "_lng").withColumnRenamed("id_zone", name).drop("_lat", "_lng")
    return found.select("driver", F.col("_trip.ts").alias("trip_start"), F.col("_end.ts").alias("trip_end"),
                        seconds_between("_end.ts", "_trip.ts").alias("duration_s"), "from_zone", "to_zone", "pings", "distance_km")


def driver_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trip table of all drivers, written as a table."""
    return written_once(driver_trips(clean_pings(spark, tables_dir), zone_index(spark, tables_dir)), "driver-trips")


def frequent_zone_routes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes through three or more zones that at least three drivers take."""
    return frequent_routes(zone_visits(zoned_only(spark, tables_dir)))


def thin_driver_tracks_job(spark: SparkSession, tables_dir: str, max_error_deg: float = 0.0005) -> DataFrame:
    """Each driver's daily track, thinned to the pings that keep its shape, written as a table."""
    points = track_points(clean_pings(spark, tables_dir)).withColumn("_day", F.unix_date(utc_day("ts")))
    return written_once(thin_tracks(points, ["driver", "_day"], max_error_deg).drop("_day"), "thinned-tracks")


def minute_positions(pings: DataFrame, max_gap_s: float = 300.0, max_speed: float = 70.0) -> DataFrame:
    """Where every driver was at each full minute: driver, minute, latitude, longitude.

    Between two pings the position moves evenly, if they are at most ``max_gap_s`` apart
    and imply at most ``max_speed`` m/s; a ping at the full minute counts by itself.
    """
    seq = written_once(movement_sequence(track_points(pings)), "minute-tracks")
    after = F.struct(F.col("ts"), F.col("latitude"), F.col("longitude"))
    pairs = seq.where(F.col("_prev").isNotNull() & (F.col("_dt_s") > 0)).select(
        "driver", F.col("_prev").alias("p"), after.alias("q"),
        ((F.col("_dt_s") <= max_gap_s) & (F.col("_dist_m") / F.col("_dt_s") <= max_speed)).alias("near"))
    last = seq.groupBy("driver").agg(F.max(after).alias("p")).select("driver", "p", F.col("p").alias("q"), F.lit(False).alias("near"))
    p_us, q_us = epoch_micros("p.ts"), epoch_micros("q.ts")
    first = p_us + F.pmod(-p_us, F.lit(MINUTE_US))
    between = F.when(F.col("near") & (first < q_us), F.sequence(first, q_us - 1, F.lit(MINUTE_US))).when(first == p_us, F.array(p_us))
    part = (F.col("m") - p_us) / F.greatest(q_us - p_us, F.lit(1))

    def at(c: str):
        return (F.col(f"p.{c}") + (F.col(f"q.{c}") - F.col(f"p.{c}")) * part).alias(c)

    return pairs.unionByName(last).select("driver", "p", "q", F.explode(between).alias("m")).select(
        "driver", F.timestamp_micros("m").alias("minute"), at("latitude"), at("longitude"))


def driver_minute_positions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every driver's position at each full minute."""
    return minute_positions(clean_pings(spark, tables_dir))

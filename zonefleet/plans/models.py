"""Learned and scored views of driver behaviour.

* ``driver_activity_clusters`` -- k-means over each driver's weekly activity
  profile (share of zoned pings per UTC hour of week and per city);
* ``gps_spoof_scores`` -- per-driver location-spoofing signals from movement;
* ``zone_travel_times`` -- travel time between zones by hour of day from
  observed consecutive zoned pings, with fallbacks for sparse pairs.

All features are built with DataFrame aggregates; model fitting uses Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import cut_lineage
from zonefleet.functions.timefmt import MICROS_PER_HOUR, epoch_micros, floor_div, seconds_between, utc_hour_of_day
from zonefleet.operators.sequence import previous_value
from zonefleet.plans.common import REPORT_START, clean_pings, zoned_only
from zonefleet.plans.ping_quality import movement_sequence, track_points
from zonefleet.sources.pings import read_table


def _hour_of_week(ts: str) -> F.Column:
    # 1970-01-01 was a Thursday; shift so that 0 is Monday 00:00 UTC.
    return F.pmod(floor_div(epoch_micros(ts), MICROS_PER_HOUR) + F.lit(72), F.lit(168)).cast("int")


def activity_profiles(zoned: DataFrame, zones: DataFrame) -> DataFrame:
    """Per driver: pings and the share of its zoned pings per hour of week and per city."""
    cities = zones.groupBy("id_zone").agg(F.min("city").alias("city"))
    names = sorted(r.city for r in cities.select("city").distinct().collect())
    tagged = zoned.join(F.broadcast(cities), "id_zone").withColumn("_how", _hour_of_week("ts"))
    hours = tagged.groupBy("driver").pivot("_how", list(range(168))).count()
    city = tagged.groupBy("driver").pivot("city", names).count()
    totals = tagged.groupBy("driver").agg(F.count(F.lit(1)).alias("pings"))
    profile = totals.join(hours, "driver").join(city, "driver")
    feats = [F.coalesce(F.col(str(h)), F.lit(0)) / F.col("pings") for h in range(168)]
    feats += [F.coalesce(F.col(f"`{c}`"), F.lit(0)) / F.col("pings") for c in names]
    return profile.select("driver", "pings", F.array(*feats).alias("profile"))


def driver_activity_clusters(zoned: DataFrame, zones: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """driver, cluster, pings, peak_hour_of_week: k-means clusters of activity profiles."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    # k-means scans its input once per iteration: materialise the profiles first.
    profiles = cut_lineage(activity_profiles(zoned, zones).withColumn("features", array_to_vector("profile")))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak = F.array_position(F.col("profile"), F.array_max(F.slice("profile", 1, 168))) - 1
    return model.transform(profiles).select(
        "driver", F.col("cluster").cast("int"), "pings", peak.cast("int").alias("peak_hour_of_week")
    )


def driver_activity_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers grouped by their weekly pattern of activity across hours and cities."""
    return driver_activity_clusters(zoned_only(spark, tables_dir), read_table(spark, tables_dir, "zones"))


def gps_spoof_scores(pings: DataFrame, max_speed: float = 70.0) -> DataFrame:
    """Per driver spoofing signals and a score in [0, 1].

    Signals: share of consecutive position pairs implying more than
    ``max_speed`` m/s (teleports), share of pings at a position the driver
    already reported at another time (replayed fixes), share of pings at
    (0, 0) and share received before they happened (clock tampering).
    """
    seq = movement_sequence(track_points(pings))
    moves = seq.groupBy("driver").agg(
        F.count(F.when(F.col("_prev").isNotNull() & (F.col("_dt_s") > 0), 1)).alias("pairs"),
        F.count(F.when((F.col("_dt_s") > 0) & (F.col("_dist_m") / F.col("_dt_s") > max_speed), 1)).alias("jumps"),
    )
    positions = pings.groupBy("driver", "latitude", "longitude").agg(
        F.countDistinct("ts").alias("_times")
    ).groupBy("driver").agg(F.sum(F.col("_times") - 1).alias("replayed"))
    base = pings.groupBy("driver").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when((F.col("latitude") == 0) & (F.col("longitude") == 0), 1)).alias("null_island"),
        F.count(F.when(F.col("received_at") < F.col("ts"), 1)).alias("clock_ahead"),
    )
    out = base.join(moves, "driver", "left").join(positions, "driver", "left").fillna(0)
    jump_rate = F.col("jumps") / F.greatest(F.col("pairs"), F.lit(1))
    replay_rate = F.col("replayed") / F.col("pings")
    island_rate = F.col("null_island") / F.col("pings")
    ahead_rate = F.col("clock_ahead") / F.col("pings")
    score = F.least(F.lit(1.0), 0.4 * F.least(F.lit(1.0), jump_rate * 10) + 0.3 * replay_rate
                    + 0.2 * F.least(F.lit(1.0), island_rate * 10) + 0.1 * ahead_rate)
    return out.select(
        "driver", "pings", "pairs", "jumps", jump_rate.alias("jump_rate"), replay_rate.alias("replay_rate"),
        island_rate.alias("null_island_rate"), ahead_rate.alias("clock_ahead_rate"), score.alias("score"),
    )


def gps_spoof_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-driver location-spoofing score from movement patterns."""
    return gps_spoof_scores(clean_pings(spark, tables_dir))


def travel_observations(zoned: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Moves between consecutive zoned pings in different zones at most ``max_gap`` apart:
    from_zone, to_zone, depart_ts, hour (UTC hour of departure), seconds."""
    order = ["ts", "latitude", "longitude", "id_zone"]
    seq = previous_value(zoned.select("driver", *order), "driver", "ts", F.struct(*order), "_prev", order=order)
    gap_us = int(max_gap / dt.timedelta(microseconds=1))
    moves = seq.where(
        F.col("_prev").isNotNull() & (F.col("_prev.id_zone") != F.col("id_zone"))
        & (epoch_micros("ts") - epoch_micros("_prev.ts") <= F.lit(gap_us))
    )
    return moves.select(
        F.col("_prev.id_zone").alias("from_zone"), F.col("id_zone").alias("to_zone"),
        F.col("_prev.ts").alias("depart_ts"), utc_hour_of_day("_prev.ts").alias("hour"),
        seconds_between("ts", "_prev.ts").alias("seconds"),
    )


PRIORS = (0.0, 10.0, 50.0, 200.0, 1000.0, 1e12)


def zone_travel_times(observations: DataFrame, prior: float = 50.0) -> DataFrame:
    """Predicted travel seconds for every hour of each observed (from_zone, to_zone).

    Each level's median is shrunk towards the level above it in proportion to
    its support: pair = (n * pair median + prior * overall median) / (n + prior),
    and the hour level likewise towards the pair estimate; hours without
    observations get the pair estimate.
    """
    median = F.percentile_approx("seconds", 0.5, 10000)
    overall = observations.select(median.cast("double")).scalar()
    by_pair = observations.groupBy("from_zone", "to_zone").agg(
        median.alias("_pair_s"), F.count(F.lit(1)).alias("_pair_n"))
    by_hour = observations.groupBy("from_zone", "to_zone", "hour").agg(
        median.alias("_hour_s"), F.count(F.lit(1)).alias("_hour_n"))
    pair = (F.col("_pair_n") * F.col("_pair_s") + F.lit(prior) * overall) / (F.col("_pair_n") + F.lit(prior))
    hours = by_pair.select("from_zone", "to_zone", pair.alias("_pair_est"),
                           F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    n = F.coalesce(F.col("_hour_n"), F.lit(0))
    hour = (n * F.coalesce(F.col("_hour_s"), F.lit(0.0)) + F.lit(prior) * F.col("_pair_est")) / (n + F.lit(prior))
    return hours.join(by_hour, ["from_zone", "to_zone", "hour"], "left").select(
        "from_zone", "to_zone", "hour",
        F.when(n > 0, hour).otherwise(F.col("_pair_est")).cast("double").alias("predicted_s"),
        n.cast("bigint").alias("observations"),
    )


def _mae(model: DataFrame, held_out: DataFrame, fallback) -> float:
    scored = held_out.join(model, ["from_zone", "to_zone", "hour"], "left").select(
        F.abs(F.coalesce(F.col("predicted_s"), fallback) - F.col("seconds")).alias("_err"))
    return scored.agg(F.avg("_err")).first()[0] or 0.0


def fit_travel_times(observations: DataFrame, validation_start) -> DataFrame:
    """Choose the shrinkage by the error on observations from ``validation_start``
    on (fitted on those before), then refit on all observations."""
    early = observations.where(F.col("depart_ts") < F.lit(validation_start)).cache()
    late = observations.where(F.col("depart_ts") >= F.lit(validation_start)).cache()
    fallback = early.select(F.percentile_approx("seconds", 0.5, 10000).cast("double")).scalar()
    errors = {p: _mae(zone_travel_times(early, p), late, fallback) for p in PRIORS}
    best = min(PRIORS, key=lambda p: (errors[p], -p))
    early.unpersist()
    late.unpersist()
    return zone_travel_times(observations, best)


def zone_travel_time_model_job(spark: SparkSession, tables_dir: str, train_days: int = 12,
                               validation_days: int = 2) -> DataFrame:
    """Travel-time model between zones by hour, trained on the first ``train_days``
    days with the shrinkage chosen on the last ``validation_days`` of them."""
    train_end = REPORT_START + dt.timedelta(days=train_days)
    obs = travel_observations(zoned_only(spark, tables_dir))
    train = obs.where((F.col("depart_ts") >= F.lit(REPORT_START)) & (F.col("depart_ts") < F.lit(train_end)))
    return fit_travel_times(train, train_end - dt.timedelta(days=validation_days))

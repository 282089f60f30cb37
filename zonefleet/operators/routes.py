"""Routes that several drivers take, found zone by zone.

A route is a series of zones visited one directly after another.  Every part of a
frequent route is frequent too, so a route of n + 1 zones is looked for only where two
frequent ones of n zones overlap.  Each round is a join of single visits, spread evenly
even if one driver makes most of them, and handles fewer of them than the last.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.timefmt import epoch_micros
from zonefleet.operators.sequence import previous_value

ORDER = ["ts", "latitude", "longitude", "id_zone"]


def zone_visits(zoned: DataFrame, max_gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """The first ping of each visit to a zone and that of the visit before it.

    Consecutive pings in one zone are one visit; a gap above ``max_gap`` ends the journey,
    so the next visit has none before it.  Columns: driver, visit and before, both structs
    of ts, latitude, longitude and id_zone.  Repeated pings change nothing.
    """
    points = zoned.select("driver", *ORDER).distinct()
    place = F.struct(*ORDER)
    gap_us = epoch_micros("ts") - epoch_micros("_prev.ts")
    goes_on = F.coalesce(gap_us <= F.lit(max_gap // dt.timedelta(microseconds=1)), F.lit(False))
    starts = (previous_value(points, "driver", "ts", place, "_prev", order=ORDER).withColumn("_goes_on", goes_on)
              .where(~F.col("_goes_on") | (F.col("_prev.id_zone") != F.col("id_zone"))).drop("_prev"))
    linked = previous_value(starts, "driver", "ts", place, "_before", order=ORDER)
    return linked.select("driver", place.alias("visit"), F.when(F.col("_goes_on"), F.col("_before")).alias("before"))


def frequent_routes(visits: DataFrame, min_drivers: int = 3, min_zones: int = 3) -> DataFrame:
    """Routes of at least ``min_zones`` different zones that at least ``min_drivers`` drivers took.

    ``visits`` are those of ``zone_visits``.  Columns: route (zone ids in travel order),
    drivers and trips (how often it occurs).  Takes one round for each zone of the longest route.
    """
    runs = visits.select("driver", "visit", "before", F.array("visit.id_zone").alias("route"))
    found, zones = [], 1
    while True:
        runs = written_once(runs, "route-runs")
        per_driver = runs.groupBy("route", "driver").agg(F.count(F.lit(1)).alias("trips"))
        frequent = written_once(per_driver.groupBy("route").agg(
            F.count(F.lit(1)).alias("drivers"), F.sum("trips").alias("trips")).where(F.col("drivers") >= min_drivers), "frequent-routes")
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found, frequent)
        if zones >= min_zones:
            found.append(frequent)
        runs = runs.join(frequent.select("route"), "route", "left_semi")
        heads = runs.select("driver", F.col("visit").alias("before"), F.col("route").alias("head"))
        last = F.element_at("route", -1)
        runs = runs.where(F.col("before").isNotNull()).join(heads, ["driver", "before"]).where(F.col("head")[0] != last).select(
            "driver", "visit", "before", F.concat("head", F.array(last)).alias("route"))
        zones += 1

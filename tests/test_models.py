"""Models and scores: held-out accuracy and behaviour on made-up drivers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from zonefleet.functions.timefmt import MICROS_PER_HOUR, utc_floor
from zonefleet.plans import models, zone_reports
from zonefleet.plans.common import zoned_only


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_previous_day_baseline(spark, folder):
    forecast = zone_reports.zone_demand_forecast_job(spark, tables(folder)).toPandas()
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    zoned = zoned_only(spark, tables(folder)).where(
        (F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + dt.timedelta(days=14))))
    actual = zoned.groupBy("id_zone", utc_floor("ts", MICROS_PER_HOUR).alias("hour")).count().toPandas()
    counts = {(r.id_zone, r.hour.replace(tzinfo=None)): r["count"] for _, r in actual.iterrows()}
    err_model = err_base = 0.0
    for _, r in forecast.iterrows():
        hour = r.hour.replace(tzinfo=None)
        truth = counts.get((r.id_zone, hour), 0)
        base_hour = dt.datetime(2026, 3, 13, hour.hour)
        err_model += abs(r.forecast - truth)
        err_base += abs(counts.get((r.id_zone, base_hour), 0) - truth)
    assert len(forecast) == 48 * actual.id_zone.nunique()
    assert (forecast.forecast >= 0).all()
    assert err_model <= err_base


def test_shrunk_travel_times_beat_raw_medians_on_held_out_days(spark):
    obs = models.travel_observations(zoned_only(spark, tables("sf0.1")))
    split = dt.datetime(2026, 3, 14, tzinfo=dt.timezone.utc)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    train = obs.where((F.col("depart_ts") >= F.lit(start)) & (F.col("depart_ts") < F.lit(split)))
    test = obs.where(F.col("depart_ts") >= F.lit(split)).toPandas()
    overall = train.approxQuantile("seconds", [0.5], 0.0001)[0]

    def mae(model):
        pred = {(r.from_zone, r.to_zone, r.hour): r.predicted_s for r in model.toPandas().itertuples()}
        return sum(abs(pred.get((r.from_zone, r.to_zone, r.hour), overall) - r.seconds)
                   for r in test.itertuples()) / len(test)

    fitted = models.zone_travel_time_model_job(spark, tables("sf0.1"))
    raw = models.zone_travel_times(train, prior=0.0)
    assert len(test) > 0
    assert mae(fitted) <= mae(raw)


def test_spoof_score_flags_a_teleporting_device(spark):
    base = dt.datetime(2026, 3, 3, 8, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(60):  # made-up devices: one drives normally, one jumps 50 km every minute
        t = base + dt.timedelta(minutes=i)
        rows.append(("steady", t, 44.5 + i * 0.0005, 8.8, 5.0, t, "f"))
        rows.append(("jumpy", t, 44.5 + (i % 2) * 0.45, 8.8, 5.0, t, "f"))
    pings = spark.createDataFrame(rows, "driver string, ts timestamp, latitude double, longitude double, "
                                        "accuracy_m float, received_at timestamp, batch_file string")
    scores = {r.driver: r for r in models.gps_spoof_scores(pings).collect()}
    assert scores["jumpy"].jumps == 59 and scores["steady"].jumps == 0
    assert scores["jumpy"].score > scores["steady"].score


def test_activity_clusters_cover_every_driver_once(spark):
    out = models.driver_activity_clusters_job(spark, tables("sf0.01")).collect()
    drivers = [r.driver for r in out]
    assert len(drivers) == len(set(drivers)) == zoned_only(spark, tables("sf0.01")).select("driver").distinct().count()
    assert {r.cluster for r in out} <= set(range(4))

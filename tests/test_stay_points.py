"""Stay points on a whole table against a sequential reference walk."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq

from tests.conftest import tables
from zonefleet.plans import ping_quality


def model_stays(path: str, radius: float = 0.002, min_s: float = 300.0):
    t = pq.read_table(path)
    ok = pc.and_(pc.and_(pc.is_valid(t["driver"]), pc.is_valid(t["ts"])),
                 pc.and_(pc.is_valid(t["latitude"]), pc.is_valid(t["longitude"])))
    df = t.filter(ok).to_pandas()
    df = df[df.latitude.map(math.isfinite) & df.longitude.map(math.isfinite)]
    out = []
    for driver, g in df.sort_values(["driver", "ts", "latitude", "longitude"]).groupby("driver", sort=False):
        rows = list(g[["ts", "latitude", "longitude"]].itertuples(index=False))
        i = 0
        while i < len(rows):
            a = rows[i]
            k = i + 1
            while k < len(rows) and math.sqrt((rows[k].latitude - a.latitude) ** 2
                                              + (rows[k].longitude - a.longitude) ** 2) <= radius:
                k += 1
            if (rows[k - 1].ts - a.ts).total_seconds() >= min_s:
                out.append((driver, a.ts.to_pydatetime().astimezone(dt.timezone.utc), a.latitude, a.longitude, k - i))
            i = k
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stay_points_match_sequential_walk(spark, folder):
    got = sorted((r.driver, r.stay_start.replace(tzinfo=dt.timezone.utc), r.anchor_lat, r.anchor_lng, r.pings)
                 for r in ping_quality.stay_points_job(spark, tables(folder)).collect())
    assert got == model_stays(f"{tables(folder)}/pings.parquet")

"""Zone assignment under time-versioned zone documents against a brute-force model."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.test_zone_files_table import model_zones
from zonefleet.plans import zone_graph_jobs


def inside(pt, ring) -> bool:
    x, y = (Fraction(v) for v in pt)
    p = [(Fraction(lng), Fraction(lat)) for lat, lng in ring]
    crossings = 0
    for (x1, y1), (x2, y2) in zip(p, p[1:]):
        c = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if c == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return False
        if (y1 > y) != (y2 > y) and (c > 0) == (y2 > y1):
            crossings += 1
    return crossings % 2 == 1


def _f(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_point_in_time_assignment_matches_model(spark):
    folder = tables("sf0.001")
    docs = pd.read_parquet(f"{folder}/zone_files.parquet")
    valid = [r for r in docs.itertuples() if r.city is not None and model_zones(r.content) is not None]
    by_city = {}
    for r in valid:
        by_city.setdefault(r.city, []).append(r)

    def in_force(t):
        out = []
        for rows in by_city.values():
            live = [r for r in rows if r.uploaded_at <= t]
            if live:
                out.append(max(live, key=lambda r: (r.uploaded_at, r.file_name)))
        return out

    zones = {r.file_name: model_zones(r.content) for r in valid}
    table = pq.read_table(f"{folder}/pings.parquet")
    valid_rows = pc.and_(pc.and_(pc.is_valid(table["driver"]), pc.is_valid(table["ts"])),
                         pc.and_(pc.is_valid(table["latitude"]), pc.is_valid(table["longitude"])))
    pings = table.filter(valid_rows).to_pandas()
    want = {}
    for r in pings.itertuples():
        best = None
        if math.isfinite(r.latitude) and math.isfinite(r.longitude):
            for doc in in_force(r.ts):
                for pos, (zid, ring) in enumerate(zones[doc.file_name]):
                    lats = [a for a, _ in ring]
                    lngs = [b for _, b in ring]
                    if not (min(lats) <= r.latitude <= max(lats) and min(lngs) <= r.longitude <= max(lngs)):
                        continue
                    if inside((r.longitude, r.latitude), ring):
                        key = (doc.uploaded_at, doc.file_name, -pos)
                        if best is None or key > best[0]:
                            best = (key, doc.file_name, zid)
        k = (r.driver, r.ts.to_pydatetime().astimezone(dt.timezone.utc), _f(r.latitude), _f(r.longitude))
        want.setdefault(k, []).append((best[1], best[2]) if best else (None, None))
    got = {}
    for r in zone_graph_jobs.point_in_time_zone_assignment_job(spark, folder).collect():
        k = (r.driver, r.ts.replace(tzinfo=dt.timezone.utc), _f(r.latitude), _f(r.longitude))
        got.setdefault(k, []).append((r.file_name, r.id_zone))
    g = {k: sorted(v, key=repr) for k, v in got.items()}
    w = {k: sorted(v, key=repr) for k, v in want.items()}
    bad = [(k, g.get(k), w.get(k)) for k in set(g) | set(w) if g.get(k) != w.get(k)]
    assert not bad, (len(bad), bad[:5])
    assert any(fn for v in want.values() for fn, _ in v)


def test_without_valid_documents_every_zone_is_null(spark, tmp_path):
    source = tables("sf0.001")
    spark.read.parquet(f"{source}/pings.parquet").limit(50).write.parquet(f"{tmp_path}/pings.parquet")
    # The documents are cut short on purpose, so that none is valid.
    spark.read.parquet(f"{source}/zone_files.parquet").withColumn("content", F.lit('{"zones": [')).write.parquet(f"{tmp_path}/zone_files.parquet")
    rows = zone_graph_jobs.point_in_time_zone_assignment_job(spark, str(tmp_path)).collect()
    assert rows and all(r.file_name is None and r.id_zone is None for r in rows)

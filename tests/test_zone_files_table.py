"""Zone-document jobs on the uploaded documents table against a strict JSON model."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from tests.conftest import tables
from zonefleet.plans import export_jobs, storage_jobs


def _reject_constant(name):
    raise ValueError(f"non-numeric constant {name}")


def model_zones(content: str):
    """The zones of a valid document, or None when the document is invalid."""
    try:
        doc = json.loads(content, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return None
    zones = doc.get("zones") if isinstance(doc, dict) else None
    if not isinstance(zones, list) or not zones:
        return None
    out = []
    for z in zones:
        if not isinstance(z, dict) or not isinstance(z.get("id_zone"), int) or isinstance(z.get("id_zone"), bool):
            return None
        poly = z.get("polygon")
        if not isinstance(poly, list) or len(poly) < 4:
            return None
        pts = []
        for p in poly:
            if not isinstance(p, dict):
                return None
            lat, lng = p.get("lat"), p.get("lng")
            if not all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in (lat, lng)):
                return None
            pts.append((float(lat), float(lng)))
        if pts[0] != pts[-1]:
            return None
        out.append((z["id_zone"], pts))
    return out


@pytest.fixture(scope="module")
def docs():
    return pd.read_parquet(f"{tables('sf0.01')}/zone_files.parquet")


def test_validation_matches_strict_json(spark, docs):
    got = {r.file_name: (r.valid, r.zone_count) for r in export_jobs.load_zone_files_job(spark, tables("sf0.01")).collect()}
    want = {}
    for r in docs.itertuples():
        zones = model_zones(r.content)
        want[r.file_name] = (zones is not None, len(zones) if zones is not None else None)
    assert got == want
    assert any(v for v, _ in want.values()) and not all(v for v, _ in want.values())


def test_flatten_and_publish_match_model(spark, docs):
    flat = {(r.file_name, r.zone_pos): (r.id_zone, [(p.lat, p.lng) for p in r.polygon])
            for r in export_jobs.flatten_zone_files_job(spark, tables("sf0.01")).collect()}
    want = {}
    for r in docs.itertuples():
        for pos, (zid, pts) in enumerate(model_zones(r.content) or []):
            want[(r.file_name, pos)] = (zid, pts)
    assert flat == want
    valid = [r for r in docs.itertuples() if r.city is not None and model_zones(r.content) is not None]
    latest = {}
    for r in valid:
        key = (r.uploaded_at, r.file_name)
        if r.city not in latest or key > latest[r.city][0]:
            latest[r.city] = (key, r.file_name)
    published = {(r.city, r.file_name, r.zone_pos) for r in storage_jobs.publish_zone_set_job(spark, tables("sf0.01")).collect()}
    assert published == {(city, f, pos) for city, (_, f) in latest.items()
                         for pos in range(len(model_zones(docs.set_index("file_name").loc[f, "content"])))}


def test_diff_matches_model(spark, docs):
    valid = sorted(((r.city, r.uploaded_at, r.file_name, model_zones(r.content)) for r in docs.itertuples()
                    if r.city is not None and model_zones(r.content) is not None), key=lambda t: t[:3])
    want = set()
    for prev, cur in zip(valid, valid[1:]):
        if prev[0] != cur[0]:
            continue
        old, new = {}, {}
        for zid, pts in prev[3]:
            old.setdefault(zid, pts)
        for zid, pts in cur[3]:
            new.setdefault(zid, pts)
        for zid in set(old) | set(new):
            change = "added" if zid not in old else "removed" if zid not in new else (
                "changed" if old[zid] != new[zid] else None)
            if change:
                want.add((cur[0], cur[2], prev[2], zid, change))
    got = {tuple(r) for r in export_jobs.zone_set_diff_job(spark, tables("sf0.01")).collect()}
    assert got == want

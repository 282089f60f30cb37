"""Ordered scans per key over several buckets of time."""

from __future__ import annotations

import datetime as dt

import pytest

from zonefleet.operators.sequence import event_positions, previous_value, running_max_by_key

START = dt.datetime(2026, 3, 2)
ROWS = [("a", 0, 5), ("a", 1, None), ("a", 30, 2), ("a", 30, 3), ("a", 90, 9), ("b", 40, None), ("b", 41, 1), (None, 1, 7), (None, 50, 4), ("c", None, 8), ("c", 2, 6)]


@pytest.fixture()
def rows(spark):
    data = [(k, None if h is None else START + dt.timedelta(hours=h), v) for k, h, v in ROWS]
    return spark.createDataFrame(data, "key string, ts timestamp, v int")


def found(df, column):
    hour = {None: None}
    return {(r.key, hour.get(r.ts, r.ts and (r.ts - START).total_seconds() / 3600), r.v): r[column] for r in df.collect()}


def test_values_cross_buckets(rows):
    before = found(previous_value(rows, "key", "ts", "v", "p", order=["ts", "v"]), "p")
    assert len(before) == len(ROWS)
    assert [before[k] for k in ROWS[:7]] == [None, 5, None, 2, 3, None, None]
    assert before["c", 2, 6] == 8
    highest = found(running_max_by_key(rows, "key", "ts", "v", "m", order=["ts", "v"]), "m")
    assert [highest[k] for k in ROWS[:7]] == [5, 5, 5, 5, 9, None, 1]
    assert highest["c", 2, 6] == 8
    place = found(event_positions(rows, "key", "ts"), "pos")
    assert [place[k] for k in ROWS[:7]] == [1, 2, 3, 3, 5, 1, 2]


@pytest.mark.parametrize("scan", [
    lambda df: previous_value(df, "key", "ts", "v", "x"), lambda df: running_max_by_key(df, "key", "ts", "v", "x"), lambda df: event_positions(df, "key", "ts")])
def test_rows_are_shuffled_once(rows, scan):
    """A join with the table of buckets would shuffle all rows again where that table is large."""
    assert "Join" not in scan(rows)._jdf.queryExecution().optimizedPlan().toString()

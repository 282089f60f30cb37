"""Thin the points of many tracks while keeping their shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.geometry import point_segment_distance
from zonefleet.functions.timefmt import epoch_micros
from zonefleet.operators import _kernels

cloudpickle.register_pickle_by_value(_kernels)

MOST_ROWS = 2_000_000  # points of one line that a task handles
_POINT = ["_us", "_lat", "_lng"]


def _halve(line: DataFrame, keys: list[str], max_error: float) -> DataFrame:
    """Cut each line at its farthest point, if that is too far, else leave only its ends.

    ``line`` has the keys, the point and the line's ends _a and _b.  The cuts, at most one per
    ``MOST_ROWS`` rows, are broadcast, so the rows of a long line stay where they are.
    """
    p = F.struct(*_POINT)
    away = point_segment_distance(F.col("_lng"), F.col("_lat"), *[F.col(f"{end}.{c}") for end in ("_a", "_b") for c in ("_lng", "_lat")])
    cuts = line.groupBy(*keys, "_a", "_b").agg(F.max_by(p, away).alias("_cut"), F.max(away).alias("_far"))
    cut = line.join(F.broadcast(cuts), [*keys, "_a", "_b"])
    whole = F.array(F.struct("_a", "_b"))
    left, right = F.struct("_a", F.col("_cut").alias("_b")), F.struct(F.col("_cut").alias("_a"), "_b")
    # The point of the cut ends one part and begins the other.
    parts = (F.when(F.col("_far") <= max_error, F.when((p == F.col("_a")) | (p == F.col("_b")), whole))
             .when(p < F.col("_cut"), F.array(left)).when(p > F.col("_cut"), F.array(right)).otherwise(F.array(left, right)))
    return cut.select(*keys, *_POINT, F.inline(parts))


def thin_tracks(points: DataFrame, keys: Sequence[str], max_error: float, ts: str = "ts", lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """The points that keep each track's shape: *keys, ts, latitude, longitude.

    A track is the distinct points of one key in order of time, then latitude and
    longitude; coordinates must be finite.  It keeps its ends and, between two kept
    neighbours, the point farthest from the segment that joins them (planar) while that is
    more than ``max_error`` away.  Every task thins whole tracks.  A track too long for
    that is first cut at its farthest points, level by level, which is the same rule.
    """
    keys, most = list(keys), max_error * (1 - 1e-9)  # leaves room for rounding
    rows = written_once(points.select(*keys, epoch_micros(ts).alias("_us"), F.col(lat).alias("_lat"), F.col(lng).alias("_lng")).distinct(), "track-points")
    p = F.struct(*_POINT)
    line = [*keys, "_a", "_b"]
    long = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(p).alias("_a"), F.max(p).alias("_b")).where(F.col("_n") > MOST_ROWS)
    marked = written_once(rows.join(F.broadcast(long.drop("_n")), keys, "left"), "track-lines")
    short = [marked.where(F.col("_a").isNull())]
    waiting = marked.where(F.col("_a").isNotNull())
    while not waiting.isEmpty():
        parts = written_once(_halve(waiting, keys, most), "track-lines")
        long = parts.groupBy(*line).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > MOST_ROWS)
        sized = parts.join(F.broadcast(long), line, "left")
        short.append(sized.where(F.col("_n").isNull()).select(marked.columns))
        waiting = sized.where(F.col("_n").isNotNull()).select(marked.columns)
    ready = short[0]
    for more in short[1:]:
        ready = ready.unionByName(more)
    begin = [F.coalesce(F.col(f"_a.{c}"), F.lit(0)).alias(f"_a{c}") for c in _POINT]
    groups = [*keys, *[f"_a{c}" for c in _POINT]]
    ready = ready.select(*keys, *begin, *_POINT).repartition(*groups).sortWithinPartitions(*groups, *_POINT)
    kept = ready.mapInArrow(lambda it: _kernels.thinned(it, groups, most), ready.schema).select(*keys, *_POINT)
    if len(short) > 1:
        kept = kept.distinct()
    return kept.select(*keys, F.timestamp_micros("_us").alias(ts), F.col("_lat").alias(lat), F.col("_lng").alias(lng))

"""Join points in time with intervals of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefleet.operators.sequence import running_max_by_key


def mark_within(points: DataFrame, intervals: DataFrame, key: str, ts: str, start: str, end: str, out: str) -> DataFrame:
    """Add ``out``: whether ``ts`` lies in one of the key's closed intervals [start, end].

    Both tables become one time line per key.  A point is inside when the latest end of the
    intervals that have begun isn't before it.  So no pair of a point and an interval is
    formed, however long the intervals are or how many of them overlap.
    """
    begun = intervals.select(F.col(key), F.col(start).alias(ts), F.col(end).alias("_end"), F.lit(0).alias("_kind"))
    line = points.withColumn("_kind", F.lit(1)).unionByName(begun, allowMissingColumns=True)
    reached = running_max_by_key(line, key, ts, "_end", "_reach", order=[ts, "_kind"])
    inside = F.coalesce(F.col("_reach") >= F.col(ts), F.lit(False))
    return reached.where(F.col("_kind") == 1).select(*points.columns, inside.alias(out))

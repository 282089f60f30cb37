"""Per-key ordered scans that stay balanced when one key is huge.

A window partitioned by the key alone sends all of a key's rows to one task.
These helpers partition by (key, time bucket) instead.  What a bucket needs to know of
those before it comes from a small per-bucket table and joins the bucket as one more row:

* ``previous_value``   -- the value of the previous row in (key, order) order;
* ``running_max_by_key`` -- running maximum of a column along the key's order;
* ``event_positions``  -- 1 + number of the key's rows with a strictly smaller time.

Each needs one shuffle of the rows on (key, bucket) plus a shuffle of one row
per bucket and task; a join would shuffle all rows again once the bucket table is too
large to broadcast.  The rows are written to the shared work folder first, so that
their input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.functions.timefmt import MICROS_PER_HOUR, epoch_micros, floor_div

DEFAULT_BUCKET_MICROS = 6 * MICROS_PER_HOUR


def _bucketed(df: DataFrame, ts: str, bucket_micros: int, label: str) -> DataFrame:
    return written_once(df, label).withColumn("_zf_b", floor_div(epoch_micros(ts), bucket_micros))


def _with_carried(rows: DataFrame, carried: DataFrame, key: str) -> DataFrame:
    """``rows`` and the rows that open their buckets, told apart by ``_zf_own``."""
    known = carried.where(F.col(key).isNotNull() & F.col("_zf_b").isNotNull()).withColumn("_zf_own", F.lit(False))
    return rows.withColumn("_zf_own", F.lit(True)).unionByName(known, allowMissingColumns=True)


def previous_value(df: DataFrame, key: str, ts: str, value: Column | str, out: str,
                   order: Sequence[str] | None = None,
                   bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key, ordered by
    ``order`` (default: ``ts``; ``ts`` must come first); null for the first row.

    ``order`` should be a total order over the columns ``value`` reads, so
    that ties cannot change the result.
    """
    order = list(order or [ts])
    value = F.col(value) if isinstance(value, str) else value
    d = _bucketed(df, ts, bucket_micros, "previous-values")
    last = d.groupBy(key, "_zf_b").agg(F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_zf_last"))
    before = last.select(key, "_zf_b", F.lag("_zf_last").over(Window.partitionBy(key).orderBy("_zf_b")).alias("_zf_last"))
    carried = before.where(F.col("_zf_last").isNotNull()).select("_zf_last.*", "_zf_b")
    w = Window.partitionBy(key, "_zf_b").orderBy("_zf_own", *order)
    return _with_carried(d, carried, key).withColumn(out, F.lag(value).over(w)).where("_zf_own").drop("_zf_b", "_zf_own")


def running_max_by_key(df: DataFrame, key: str, ts: str, value: str, out: str,
                       order: Sequence[str] | None = None,
                       bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out``: maximum of ``value`` over the key's rows up to and including
    this one in ``order`` (default ``ts``; ``ts`` must come first), nulls ignored."""
    order = list(order or [ts])
    d = _bucketed(df, ts, bucket_micros, "running-maxima")
    per_bucket = d.groupBy(key, "_zf_b").agg(F.max(value).alias("_zf_max"))
    wb = (Window.partitionBy(key).orderBy("_zf_b")
          .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(key, "_zf_b", F.max("_zf_max").over(wb).alias(value)).where(F.col(value).isNotNull())
    w = (Window.partitionBy(key, "_zf_b").orderBy("_zf_own", *order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return _with_carried(d, carried, key).withColumn(out, F.max(value).over(w)).where("_zf_own").drop("_zf_b", "_zf_own")


def event_positions(df: DataFrame, key: str, ts: str, out: str = "pos",
                    bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Add ``out``: 1 + the number of the key's rows with a strictly smaller ``ts``.

    Rows with equal times share a position (SQL ``rank``).
    """
    d = _bucketed(df, ts, bucket_micros, "event-positions")
    sizes = d.groupBy(key, "_zf_b").agg(F.count(F.lit(1)).alias("_zf_n"))
    wb = Window.partitionBy(key).orderBy("_zf_b").rowsBetween(Window.unboundedPreceding, -1)
    # The row that opens a bucket has a rank too, so it carries one position less.
    carried = sizes.select(key, "_zf_b", (F.coalesce(F.sum("_zf_n").over(wb), F.lit(0)) - 1).alias("_zf_off"))
    bucket = Window.partitionBy(key, "_zf_b").orderBy("_zf_own", ts)
    position = F.rank().over(bucket) + F.coalesce(F.first("_zf_off").over(bucket), F.lit(0))
    return _with_carried(d, carried, key).withColumn(out, position.cast("bigint")).where("_zf_own").drop("_zf_b", "_zf_own", "_zf_off")

"""Sessions over per-key event time lines.

``anchored_sessions`` implements the project's session rule: a key's earliest
event opens a session, later events join while their time minus the session's
first event -- both truncated to whole milliseconds -- is within the duration
(inclusive or exclusive end), and the first event beyond opens the next one.
Such sessions are neither gap sessions (``session_window``) nor clock-aligned
windows (``window``), and no window frame can express them, because each start
depends on the previous one.

Plan (see ``_kernels`` for what runs on each chunk):

* events are counted per key and millisecond, partly before the shuffle, so a key
  holding a large share of all events shrinks to at most its distinct times;
* the counts are gathered by (key, time chunk) into one sorted array per chunk;
* each chunk is summarised as a step function from the session open when it begins
  to the one open when it ends.  Functions of neighbouring chunks are composed into
  blocks, blocks are evaluated in order per key, then chunks in order per block: a
  tree, in which no task sees more of a key than a row of small functions;
* with the session carried into it known, every chunk is cut into sessions on its
  own, and the parts of sessions that cross chunks are added up.

The chunks are written once to the shared work folder, as two passes read them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonefleet.config import written_once
from zonefleet.functions.timefmt import MICROS_PER_MILLI, epoch_micros, floor_div
from zonefleet.operators import _kernels

cloudpickle.register_pickle_by_value(_kernels)

DEFAULT_DURATION = dt.timedelta(minutes=10)
BLOCK_BITS = 6  # 64 chunks a block


def duration_millis(duration: dt.timedelta, inclusive: bool) -> int:
    """Duration truncated to whole milliseconds, validated for the end rule."""
    d_ms = int(duration / dt.timedelta(milliseconds=1))
    if duration < dt.timedelta(0):
        raise ValueError("session duration must not be negative")
    if not inclusive and d_ms <= 0:
        raise ValueError("an exclusive session end needs a positive duration")
    return d_ms


def _chunk_millis(d_ms: int) -> int:
    # Long enough that few sessions cross a chunk edge, short enough to split hot keys.
    return max(6 * d_ms, 3_600_000)


@dataclass(frozen=True)
class TimeChunks:
    """Events counted per key and millisecond, gathered by key and chunk of the time line."""

    table: DataFrame
    keys: list[str]
    by: list[str]
    types: dict[str, str]
    millis: int


def time_chunks(events: DataFrame, keys: Sequence[str], ts: str = "ts",
                longest: dt.timedelta = DEFAULT_DURATION, by: Sequence[str] = ()) -> TimeChunks:
    """Gather events for ``cut_sessions``, once for all sessions of up to ``longest``."""
    keys, by, chunk_ms = list(keys), list(by), _chunk_millis(duration_millis(longest, True))
    not_null = F.col(ts).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    us, ms = epoch_micros(ts), floor_div(F.col("_us"), MICROS_PER_MILLI)
    counted = (events.where(not_null).select(*keys, *by, us.alias("_us")).withColumn("_ms", ms)
               .groupBy(*keys, *by, "_ms").agg(F.min("_us").alias("_us"), F.max("_us").alias("_last"), F.count(F.lit(1)).alias("_n")))
    event = F.struct("_us", "_last", "_n", *[F.col(b) for b in by])
    chunks = written_once(
        counted.groupBy(*keys, floor_div(F.col("_ms"), chunk_ms).alias("_chunk")).agg(F.array_sort(F.collect_list(event)).alias("_ev")), "session-chunks")
    return TimeChunks(chunks, keys, by, {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in events.schema.fields}, chunk_ms)


def chunks_of_each(chunks: TimeChunks, each: str) -> TimeChunks:
    """The chunks with the values in the events' lists ``each`` as one more key.

    Events are dealt out within their chunk, so rows are counted, shuffled and stored once,
    however many values they list.
    """
    keys, schema = chunks.keys, chunks.table.schema
    events = T.ArrayType(T.StructType([f for f in schema["_ev"].dataType.elementType if f.name != each]))
    out = T.StructType([*[schema[k] for k in keys], T.StructField(each, T.LongType()), schema["_chunk"], T.StructField("_ev", events)])
    table = chunks.table.mapInArrow(lambda it: _kernels.chunks_of_each(it, keys, each), out)
    return TimeChunks(table, [*keys, each], [b for b in chunks.by if b != each], chunks.types | {each: f"`{each}` bigint"}, chunks.millis)


def cut_sessions(chunks: TimeChunks, duration: dt.timedelta = DEFAULT_DURATION, inclusive: bool = True) -> DataFrame:
    """The anchored sessions of gathered events; columns as in ``anchored_sessions``."""
    d_ms = duration_millis(duration, inclusive)
    reach, keys, by, sql, chunk_ms = d_ms if inclusive else d_ms - 1, chunks.keys, chunks.by, chunks.types, chunks.millis
    key_sql = ", ".join(sql[k] for k in keys)
    chunks = chunks.table

    def functions(df: DataFrame, at: str, *group) -> DataFrame:
        step = F.struct(F.col(at).alias("_at"), "_from", "_to")
        return df.groupBy(*keys, *group).agg(F.array_sort(F.collect_list(step)).alias("_steps"))

    steps_sql = "_from array<long>, _to array<long>"
    steps = chunks.select(*keys, "_chunk", "_ev").mapInArrow(
        lambda it: _kernels.chunk_steps(it, keys, chunk_ms, reach), f"{key_sql}, _chunk long, {steps_sql}")
    blocks = written_once(functions(steps, "_chunk", F.shiftright("_chunk", BLOCK_BITS).alias("_block")), "session-blocks")
    joined = blocks.mapInArrow(lambda it: _kernels.join_steps(it, keys, "_block"), f"{key_sql}, _block long, {steps_sql}")
    into_block = functions(joined, "_block").withColumn("_carry", F.lit(None).cast("long")).mapInArrow(
        lambda it: _kernels.carried_starts(it, keys, "_block"), f"{key_sql}, _block long, _carry long")
    into_chunk = blocks.join(into_block, [*keys, "_block"]).mapInArrow(
        lambda it: _kernels.carried_starts(it, keys, "_chunk"), f"{key_sql}, _chunk long, _carry long")

    by_sql = "".join(f", {sql[b]}" for b in by)
    parts = chunks.join(into_chunk, [*keys, "_chunk"]).mapInArrow(
        lambda it: _kernels.chunk_sessions(it, keys, by, chunk_ms, reach), f"{key_sql}, _start long{by_sql}, _n long, _last long")
    return parts.groupBy(*keys, "_start", *by).agg(F.sum("_n").alias("_n"), F.max("_last").alias("_last")).select(
        *keys, F.timestamp_micros("_start").alias("session_created_at"), *by,
        F.col("_n").cast("int").alias("count"), F.timestamp_micros("_last").alias("last_event_at"))


def anchored_sessions(events: DataFrame, keys: Sequence[str], ts: str = "ts",
                      duration: dt.timedelta = DEFAULT_DURATION, inclusive: bool = True,
                      by: Sequence[str] = (), each: str | None = None) -> DataFrame:
    """Cut each key's events into anchored sessions.

    Returns one row per (keys, session, *by): the key columns,
    ``session_created_at`` (the exact time of the session's first event),
    the ``by`` columns, ``count`` (events, int) and ``last_event_at``.
    With ``by`` empty that is one row per session.
    Repeated events count each time; equal times always share a session.
    Events with a null key or time are ignored.
    ``each`` names a column with a list of longs: an event counts for every value in it,
    and the value is one more key.
    """
    duration_millis(duration, inclusive)
    if each:
        return cut_sessions(chunks_of_each(time_chunks(events, keys, ts, duration, [*by, each]), each), duration, inclusive)
    return cut_sessions(time_chunks(events, keys, ts, duration, by), duration, inclusive)


def gap_sessions(events: DataFrame, key: str, ts: str = "ts",
                 gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Inactivity sessions: a new session starts when the previous event of the
    key is more than ``gap`` earlier (exact microseconds).

    Returns key, session_start, session_end, pings.  Per key the distinct
    times are ordered with the bucketed two-level scan of ``sequence``, so a
    hot key is not processed by a single task.
    """
    from zonefleet.operators.sequence import previous_value, running_max_by_key

    gap_us = int(gap / dt.timedelta(microseconds=1))
    per_ts = events.groupBy(key, ts).agg(F.count(F.lit(1)).alias("_n"))
    with_prev = previous_value(per_ts, key, ts, ts, "_prev_ts")
    opened = with_prev.withColumn(
        "_open",
        F.when(F.col("_prev_ts").isNull()
               | (epoch_micros(ts) - epoch_micros("_prev_ts") > F.lit(gap_us)), F.col(ts)),
    )
    starts = running_max_by_key(opened, key, ts, "_open", "_session_start")
    return starts.groupBy(key, F.col("_session_start").alias("session_start")).agg(
        F.max(ts).alias("session_end"),
        F.sum("_n").alias("pings"),
    )


def tumbling_counts(events: DataFrame, keys: Sequence[str], ts: str = "ts",
                    width: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Event counts per key in clock-aligned windows [k*width, (k+1)*width) from the epoch."""
    from zonefleet.functions.timefmt import utc_floor

    step = int(width / dt.timedelta(microseconds=1))
    return events.groupBy(*keys, utc_floor(ts, step).alias("window_start")).agg(
        F.count(F.lit(1)).alias("count")
    )

"""Vectorised per-partition kernels run inside ``mapInArrow``.

This module only imports numpy, pandas and pyarrow, and is pickled by value,
so Python workers do not need the package installed.  Every kernel reads
Arrow batches of a partition that Spark has already hash-partitioned and
sorted, detects its groups as runs of equal key values, and carries the one
group that may straddle a batch boundary over to the next batch.  Memory is
bounded by one batch plus one group.

Anchored sessions
-----------------
A key's first event opens a session; later events join it while their
distance from the session's *first* event is within the duration; the first
event beyond opens the next session.  Each start depends on the previous one,
so a key cannot be cut anywhere without knowing the session open at the cut.
What a chunk of the time line does to that session is a step function: from the
start of the session carried in, to the start of the session carried out.

* ``chunks_of_each`` deals a chunk's events out to the values that they list;
* ``chunk_steps`` computes each chunk's step function, all chunks at once;
* ``join_steps`` composes the functions of neighbouring chunks into one;
* ``carried_starts`` evaluates a row of functions in order, which gives the
  session carried into each;
* ``chunk_sessions`` cuts each chunk into sessions, given the one carried in.

A function has as many steps as the chunk has distinct milliseconds within one
duration of its start, and fewer where sessions fall into step again.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

NEVER = np.iinfo(np.int64).min  # no session carried in
SAME = NEVER + 1  # the session carried in goes on
EVENTS = 1 << 16  # handled at once


def _group_starts(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    n = len(pdf)
    change = np.zeros(n, dtype=bool)
    if n:
        change[0] = True
    for c in cols:
        v = pdf[c].to_numpy()
        if n > 1:
            change[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(change)


def complete_groups(batches: Iterator[pa.RecordBatch],
                    cols: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield (frame, group start offsets) holding only whole groups of ``cols``."""
    pending: pd.DataFrame | None = None
    for batch in batches:
        pdf = batch.to_pandas()
        if pending is not None and len(pending):
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if not len(pdf):
            continue
        starts = _group_starts(pdf, cols)
        last = starts[-1]
        pending = pdf.iloc[last:].reset_index(drop=True)
        if last > 0:
            yield pdf.iloc[:last].reset_index(drop=True), starts[:-1]
    if pending is not None and len(pending):
        yield pending, _group_starts(pending, cols)


def _millis(us: np.ndarray) -> np.ndarray:
    return np.floor_divide(us, 1000)


def _lists(values: list[np.ndarray], ends: np.ndarray) -> list[pa.Array]:
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]


def _bounded(batches: Iterator[pa.RecordBatch], column: str = "_ev", inner: str = "") -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most ``EVENTS`` events, or values of their ``inner`` lists, or one row each.

    Spark bounds a batch by its rows, but a busy key has rows of very many events.  Freed
    memory goes back to the system at the end, since workers live on into later stages.
    """
    for batch in batches:
        offsets, low = np.asarray(batch.column(column).offsets), 0
        if inner:
            offsets = np.asarray(batch.column(column).values.field(inner).offsets)[offsets]
        while low < len(batch):
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + EVENTS, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


class _Chunks:
    """The events of a batch of chunks on one axis, where no session reaches another chunk."""

    def __init__(self, batch: pa.RecordBatch, chunk_ms: int, reach: int):
        events = batch.column("_ev")
        self.offsets = np.asarray(events.offsets, np.int64) - events.offsets[0].as_py()
        self.events = events.flatten()
        self.us = np.asarray(self.events.field("_us"), np.int64)
        self.row = np.repeat(np.arange(len(events)), np.diff(self.offsets))
        self.width, self.reach = chunk_ms + reach + 1, reach
        self.begin = np.asarray(batch.column("_chunk"), np.int64) * chunk_ms
        self.axis = _millis(self.us) - self.begin[self.row] + self.row * self.width
        self.end = self.offsets[self.row + 1]
        self.next = np.searchsorted(self.axis, self.axis + reach, side="right")

    def first_beyond(self, start_ms: np.ndarray) -> np.ndarray:
        """Per chunk the first event that a session started at ``start_ms`` doesn't reach."""
        before = np.clip(start_ms - self.begin, -self.reach - 1, -1)
        return np.searchsorted(self.axis, before + np.arange(len(self.begin)) * self.width + self.reach, side="right")


def chunks_of_each(batches, key_cols, each):
    """Input: keys, _chunk and _ev, whose events have a list ``each``.  Output: keys, ``each``, _chunk
    and _ev: for every value in a chunk's lists the events that list it, in the same order."""
    for batch in _bounded(batches, inner=each):
        chunks = batch.column("_ev")
        events = chunks.flatten()
        lists = events.field(each)
        event = np.repeat(np.arange(len(events)), np.diff(lists.offsets))
        row = np.repeat(np.arange(len(chunks)), np.diff(chunks.offsets))[event]
        value = np.asarray(lists.flatten(), np.int64)
        order = np.lexsort((value, row))
        event, row, value = event[order], row[order], value[order]
        first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (value[1:] != value[:-1]))[:len(row)])
        fields = [f.name for f in events.type if f.name != each]
        listed = pa.StructArray.from_arrays([events.field(f).take(pa.array(event)) for f in fields], names=fields)
        rows, offsets = pa.array(row[first]), pa.array(np.append(first, len(row)).astype(np.int32))
        yield pa.RecordBatch.from_arrays([*[batch.column(k).take(rows) for k in key_cols], pa.array(value[first]), batch.column("_chunk").take(rows),
                                          pa.ListArray.from_arrays(offsets, listed)], names=[*key_cols, each, "_chunk", "_ev"])


def chunk_steps(batches, key_cols, chunk_ms, reach):
    """Input: keys, _chunk and _ev, the chunk's events sorted by _us (micros).  Output: keys,
    _chunk, _from and _to: a session carried in that started at _from[i] (millis) or later,
    but before _from[i + 1], is followed by one started at _to[i] (micros) when the chunk ends."""
    for batch in _bounded(batches):
        c = _Chunks(batch, chunk_ms, reach)
        place = np.arange(len(c.us))
        last = np.where(c.next < c.end, c.next, place)
        while len(last) and (last[last] != last).any():
            last = last[last]
        # Step j of a chunk: its first j events belong to the session carried in.
        reached = np.searchsorted(c.axis, np.arange(len(c.begin)) * c.width + reach, side="left")
        count = reached - c.offsets[:-1] + 1
        row = np.repeat(np.arange(len(count)), count)
        j = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = c.offsets[row] + j
        inside = at < c.offsets[row + 1]
        to = np.full(len(row), SAME)
        to[inside] = c.us[last[at[inside]]]
        since = np.full(len(row), NEVER)
        since[j > 0] = _millis(c.us[at[j > 0] - 1]) - reach
        # Events of one millisecond are reached together: only the last of their steps holds.
        whole = np.append((since[1:] != since[:-1]) | (row[1:] != row[:-1]), True)
        since, to, row = since[whole], to[whole], row[whole]
        new = np.append(True, (to[1:] != to[:-1]) | (row[1:] != row[:-1]))
        ends = np.cumsum(np.bincount(row[new], minlength=len(count)))
        yield pa.RecordBatch.from_arrays([*map(batch.column, key_cols), batch.column("_chunk"), *_lists([since[new], to[new]], ends)],
                                         names=[*key_cols, "_chunk", "_from", "_to"])


def _follow(since: np.ndarray, to: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sessions (micros) that follow those started at ``start``."""
    millis = np.where(start == NEVER, NEVER, _millis(start))
    found = to[np.searchsorted(since, millis, side="right") - 1]
    return np.where(found == SAME, start, found)


def _functions(batch: pa.RecordBatch):
    """Per row its list of (_at, _from, _to)."""
    lists = batch.column("_steps")
    ends, steps = np.asarray(lists.offsets), lists.values
    at = np.asarray(steps.field("_at"))
    since, to = steps.field("_from"), steps.field("_to")
    edge = np.asarray(since.offsets)
    since, to = np.asarray(since.values, np.int64), np.asarray(to.values, np.int64)
    for low, high in zip(ends[:-1], ends[1:]):
        yield at[low:high], [(since[a:b], to[a:b]) for a, b in zip(edge[low:high], edge[low + 1:high + 1])]


def join_steps(batches, key_cols, at):
    """Input: keys, ``at`` and _steps, functions sorted by _at.  Output: keys, ``at``, _from, _to of their composition."""
    for batch in _bounded(batches, "_steps", "_from"):
        all_since, all_to, sizes = [], [], []
        for _, functions in _functions(batch):
            since, to = functions[0]
            for later_since, later_to in functions[1:]:
                if to[-1] == SAME:  # sessions old enough to end differently, in the steps of the later function
                    tail = max(0, int(np.searchsorted(later_since, since[-1], side="right")) - 1)
                    since = np.concatenate([since, later_since[tail + 1:]])
                    to = np.concatenate([_follow(later_since, later_to, to[:-1]), later_to[tail:]])
                else:
                    to = _follow(later_since, later_to, to)
                new = np.append(True, to[1:] != to[:-1])
                since, to = since[new], to[new]
            all_since.append(since)
            all_to.append(to)
            sizes.append(len(since))
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (all_since, all_to)]
        yield pa.RecordBatch.from_arrays([*map(batch.column, key_cols), batch.column(at), *_lists(flat, np.cumsum(sizes))],
                                         names=[*key_cols, at, "_from", "_to"])


def carried_starts(batches, key_cols, at):
    """Input: keys, _steps and _carry, the session (micros) carried into the first function or null.
    Output: keys, ``at`` and _carry for each function."""
    for batch in _bounded(batches, "_steps", "_from"):
        rows, places, carried = [], [], []
        first = np.asarray(batch.column("_carry").fill_null(NEVER), np.int64)
        for i, (place, functions) in enumerate(_functions(batch)):
            start = first[i]
            for p, (since, to) in zip(place, functions):
                rows.append(i)
                places.append(p)
                carried.append(start)
                start = _follow(since, to, np.array([start]))[0]
        carried = np.array(carried, np.int64)
        yield pa.RecordBatch.from_arrays([*[batch.column(c).take(pa.array(rows, pa.int64())) for c in key_cols], pa.array(places, pa.int64()),
                                          pa.array(carried, mask=carried == NEVER)], names=[*key_cols, at, "_carry"])


def chunk_sessions(batches, key_cols, by, chunk_ms, reach):
    """Input: keys, _chunk, _ev (events with _us, _last, _n and the ``by`` columns) and _carry.
    Output: keys, _start (micros), ``by``, _n and _last, for each part of a session in a chunk."""
    for batch in _bounded(batches):
        c = _Chunks(batch, chunk_ms, reach)
        if not len(c.us):
            continue
        carry = np.asarray(batch.column("_carry").fill_null(NEVER), np.int64)
        own = np.where(carry == NEVER, c.offsets[:-1], c.first_beyond(np.where(carry == NEVER, 0, _millis(carry))))
        opener = np.zeros(len(c.us), bool)
        at = own[own < c.offsets[1:]]
        while len(at):
            opener[at] = True
            at = c.next[at][c.next[at] < c.end[at]]
        place = np.arange(len(c.us))
        start = np.where(place < own[c.row], carry[c.row], c.us[np.maximum.accumulate(np.where(opener, place, 0))])
        n, last = (np.asarray(c.events.field(f), np.int64) for f in ("_n", "_last"))
        if not by:
            first = np.flatnonzero(np.append(True, (c.row[1:] != c.row[:-1]) | (start[1:] != start[:-1])))
            place, n, last = first, np.add.reduceat(n, first), np.maximum.reduceat(last, first)
        rows = pa.array(c.row[place])
        yield pa.RecordBatch.from_arrays([*[batch.column(k).take(rows) for k in key_cols], pa.array(start[place]), *[c.events.field(b) for b in by],
                                          pa.array(n), pa.array(last)], names=[*key_cols, "_start", *by, "_n", "_last"])


def anchored_runs(batches, key_cols, radius):
    """Runs of events staying within ``radius`` (planar) of the run's first event.

    Input sorted by (*key_cols, _us, _lat, _lng), whole keys per partition run.
    Output per run: keys, _start, _end (micros), _lat, _lng (anchor), _n.
    """
    radius = float(radius)
    for pdf, starts in complete_groups(batches, list(key_cols)):
        ends = np.append(starts[1:], len(pdf))
        us = pdf["_us"].to_numpy(dtype=np.int64)
        lat = pdf["_lat"].to_numpy(dtype=np.float64)
        lng = pdf["_lng"].to_numpy(dtype=np.float64)
        rows = {c: [] for c in ["_row", "_start", "_end", "_lat", "_lng", "_n"]}
        for s, e in zip(starts, ends):
            i = s
            while i < e:
                # Scan ahead in growing blocks for the first event beyond the radius.
                stop, lo, step = e, i + 1, 64
                while lo < e:
                    hi = min(e, lo + step)
                    dist = np.sqrt((lat[lo:hi] - lat[i]) ** 2 + (lng[lo:hi] - lng[i]) ** 2)
                    beyond = np.flatnonzero(dist > radius)
                    if len(beyond):
                        stop = lo + int(beyond[0])
                        break
                    lo, step = hi, step * 2
                rows["_row"].append(i)
                rows["_start"].append(us[i])
                rows["_end"].append(us[stop - 1])
                rows["_lat"].append(lat[i])
                rows["_lng"].append(lng[i])
                rows["_n"].append(stop - i)
                i = stop
        out = pdf.iloc[rows["_row"]][list(key_cols)].reset_index(drop=True)
        for c in ["_start", "_end", "_lat", "_lng", "_n"]:
            out[c] = np.asarray(rows[c])
        out["_start"] = out["_start"].astype(np.int64)
        out["_end"] = out["_end"].astype(np.int64)
        out["_n"] = out["_n"].astype(np.int64)
        yield pa.RecordBatch.from_pandas(out, preserve_index=False)


def farthest_kept(x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray, most: float) -> np.ndarray:
    """Which points of the lines first[i]..last[i] stay so that none left out is more than
    ``most`` from the segment between its kept neighbours.

    All segments are handled together, level by level: the point farthest from each is
    kept if it is too far, and cuts the segment in two.
    """
    keep = np.zeros(len(x), bool)
    keep[first] = keep[last] = True
    while True:
        open_ = last - first > 1
        first, last = first[open_], last[open_]
        if not len(first):
            return keep
        n = last - first - 1
        begin = np.cumsum(n) - n
        s = np.repeat(np.arange(len(n)), n)
        at = first[s] + 1 + np.arange(len(s)) - begin[s]
        dx, dy = x[last] - x[first], y[last] - y[first]
        px, py = x[at] - x[first][s], y[at] - y[first][s]
        length = dx * dx + dy * dy
        along = np.clip((px * dx[s] + py * dy[s]) / np.where(length > 0, length, 1)[s], 0, 1)
        away = np.hypot(px - along * dx[s], py - along * dy[s])
        farthest = np.maximum.reduceat(away, begin)
        found = np.flatnonzero(away == farthest[s])
        cut = at[found[np.unique(s[found], return_index=True)[1]]]
        far = farthest > most
        first, cut, last = first[far], cut[far], last[far]
        keep[cut] = True
        first, last = np.concatenate([first, cut]), np.concatenate([cut, last])


def thinned(batches, key_cols, most):
    """Rows of each group of ``key_cols`` (sorted by time) that keep its line _lng, _lat within ``most``."""
    for pdf, starts in complete_groups(batches, list(key_cols)):
        keep = farthest_kept(pdf["_lng"].to_numpy(), pdf["_lat"].to_numpy(), starts, np.append(starts[1:], len(pdf)) - 1, most)
        yield pa.RecordBatch.from_pandas(pdf[keep], preserve_index=False)

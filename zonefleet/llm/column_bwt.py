"""Find byte strings that occurred before by building a suffix order column by column.

All texts of a shard grow together, from their last byte to their first: each
round inserts one suffix per text into the collection's Burrows-Wheeler transform
and updates the lengths of common prefixes next to it (Bauer, Cox and Rosone's
construction for many strings).  Shards are small, so the columns stay in memory;
each round reads and writes them in sequence.

As every round moves all suffixes so far, texts are first narrowed to the stretches in
which a string can repeat, and of equal stretches one enters the order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from zonefleet.llm.repeats import Repeats, drop_repeats
from zonefleet.llm.windows import _byte_values, run_hashes

LONGEST = 255  # common prefixes are counted up to here


def _least(common: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of common[low:high] for each pair; ``common`` has one entry to spare."""
    if not len(low):
        return np.zeros(0, "i8")
    order = np.argsort(low, kind="stable")
    pairs = np.stack([low[order], high[order]], axis=1).ravel()
    out = np.empty(len(low), "i8")
    out[order] = np.minimum.reduceat(common, pairs)[::2]
    return out


def suffix_columns(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position of each suffix in sorted order, common prefix with the one before).

    Suffixes end with their text.  Positions are those of the suffix's first byte;
    the empty suffixes, one per text, come first as -1.
    """
    sizes, texts = np.diff(offsets), len(offsets) - 1
    # A row's byte before its suffix, above room for a row number, so that sorting these
    # keys sorts rows by that byte.  0 stands before the start of a text.
    kind, shift = ("u4", 24) if len(data) + texts < 1 << 24 else ("u8", 40)
    row_bits = np.array((1 << shift) - 1, kind)
    symbols = (np.append(data, 0).astype(kind) + 1) << shift
    before = np.where(sizes > 0, symbols[np.maximum(offsets[1:] - 1, 0)], 0).astype(kind)
    common = np.zeros(texts + 1, "u1")  # with one entry to spare
    row, text = np.arange(texts), np.arange(texts)
    for length in range(1, int(sizes.max(initial=0)) + 1):
        going = sizes[text] >= length
        row, text = row[going], text[going]
        keys = np.sort(before | np.arange(len(before), dtype=kind))  # rows as their longer suffixes will sort
        j = np.searchsorted(keys, before[row] | row.astype(kind))
        spot = texts + j - np.searchsorted(keys, symbols.dtype.type(1 << shift))
        up, down = keys[np.maximum(j - 1, 0)], keys[np.minimum(j + 1, len(keys) - 1)]
        has_up, has_down = (j > 0) & (up >> shift == before[row] >> shift), (j < len(keys) - 1) & (down >> shift == before[row] >> shift)
        up, down = ((x & row_bits).astype("i8") for x in (up, down))
        shared = np.zeros(len(row), "i8")
        shared[has_up] = 1 + _least(common, up[has_up] + 1, row[has_up] + 1)
        below = 1 + _least(common, row[has_down] + 1, down[has_down] + 1)
        old = np.ones(len(common) + len(row), bool)
        old[spot] = False
        ahead = np.where(sizes[text] > length, symbols[offsets[text + 1] - length - 1], 0)
        before, common = _insert(before, old[:-1], spot, ahead), _insert(common, old, spot, np.minimum(shared, LONGEST))
        common[spot[has_down] + 1] = np.minimum(below, LONGEST)
        row = spot
    return _positions((before >> shift).astype("u1"), offsets), common[:-1]


def _positions(before: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the suffix of each row starts, by walking every text backwards through the finished transform."""
    texts = len(offsets) - 1
    order = np.argsort(before, kind="stable")
    place = np.empty(len(order), "i4")
    place[order] = np.arange(len(order)) - np.count_nonzero(before == 0) + texts
    suffix = np.full(len(before), -1, "i4")
    row, start = np.arange(texts), offsets[1:].copy()
    while len(row):
        going = before[row] > 0
        row, start = place[row[going]], start[going] - 1
        suffix[row] = start
    return suffix


def _insert(column: np.ndarray, old: np.ndarray, spot: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(old), column.dtype)
    out[old] = column
    out[spot] = values
    return out


def _candidates(values: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end, text) of each stretch of windows whose two halves both occur more than once.

    No other window can repeat.
    """
    half, count = window // 2, len(values) - window + 1
    if count < 1:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "i8")
    place = np.arange(len(values) - half + 1)
    hashes = run_hashes(values, place, place + half)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    again = np.zeros(len(hashes), bool)
    again[order[same]] = again[order[same + 1]] = True
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = place[:count] + window <= offsets[text + 1]
    start = np.flatnonzero(whole & again[:count] & again[window - half:window - half + count])
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1] + 1) | (text[start[1:]] != text[start[:-1]])
    first = np.flatnonzero(new)
    return start[first], start[np.append(first[1:], len(start)) - 1] + window if len(start) else start, text[start[first]]


def _joined(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the parts of ``data`` from low[i] to high[i] behind each other, where each starts and the last ends)."""
    offsets = np.append(0, np.cumsum(high - low))
    return data[np.repeat(low - offsets[:-1], high - low) + np.arange(offsets[-1])], offsets


def later_windows(window: int):
    """Mark the strings of ``window`` bytes that start earlier in another place of the shard.

    Only stretches that can hold such strings enter the suffix order, and of equal
    stretches the first: all strings of the others start earlier there.
    """
    def search(data, offsets, settled, ids, starts):
        drop = np.zeros(len(data), bool)
        low, high, text = offsets[:-1], offsets[1:], np.arange(len(offsets) - 1)
        for _ in range(2):  # without the equal stretches, fewer strings occur twice
            part, edges = _joined(data, low, high)
            values = _byte_values()[part]
            begin, end, piece = _candidates(values, edges, window)
            hashes, shift = run_hashes(values, begin, end), (low - edges[:-1])[piece]
            low, high, text = begin + shift, end + shift, text[piece]
            order = np.lexsort((low - offsets[text] + starts[text], ids[text], hashes))
            equal = np.zeros(len(order), bool)
            equal[1:] = hashes[order][1:] == hashes[order][:-1]
            gone, kept = order[equal], np.sort(order[~equal])
            _, size = _joined(data, low[gone], high[gone] - window + 1)
            drop[np.repeat(low[gone] - size[:-1], np.diff(size)) + np.arange(size[-1])] = True
            low, high, text = low[kept], high[kept], text[kept]
        part, edges = _joined(data, low, high)
        suffix, common = suffix_columns(part, edges)
        group = np.cumsum(common < window)
        size = np.bincount(group)
        at = np.flatnonzero(size[group] > 1)
        suffix, group = suffix[at].astype("i8"), group[at]
        piece = np.searchsorted(edges, suffix, side="right") - 1
        place, owner = suffix - edges[piece] + low[piece], text[piece]
        order = np.lexsort((place - offsets[owner] + starts[owner], ids[owner], group))
        later = np.zeros(len(order), bool)
        later[1:] = group[order][1:] == group[order][:-1]
        drop[place[order[later]]] = True
        return drop

    return search


def drop_repeated_bytes(docs: DataFrame, window: int = 100, gram: int = 20, **columns: str) -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also start earlier.

    Earlier means in a document of smaller id, or before in the same one; the first
    occurrence stays.  ``window`` is at most 127, so that common prefixes are counted
    far enough.  Columns as in ``drop_repeats``; an empty table gives no rows.
    """
    if not gram < window <= LONGEST // 2:
        raise ValueError(f"window must be above {gram} and at most {LONGEST // 2}")
    return drop_repeats(docs, Repeats(window, gram, by_word=False, keep_first=True, search=later_windows(window)), **columns)

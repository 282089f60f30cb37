"""Hashes and anchors of the windows of many texts at once, in numpy.

A window is a fixed number of consecutive symbols (words or bytes) of one text.
Its anchor is the leftmost of its grams (short runs of symbols) with the least
hash.  Equal windows have equal anchors, and neighbouring windows mostly share
theirs, so a text is cut into few segments that meet every equal window of any
other text under the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

PART = 1 << 20  # symbols handled at once; positions in a part fill the low 20 bits of a sort key
_R = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    out = []
    for base in (_R, pow(_R, -1, 1 << 64)):
        p = np.full(n, base, "u8")
        p[0] = 1
        out.append(np.cumprod(p, dtype="u8"))
    return out[0], out[1]


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype="u8") * np.uint64(0xA0761D6478BD642F))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _MIX ^ (x >> np.uint64(32))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair; equal runs have equal hashes."""
    n = 1 << max(21, int(len(values)).bit_length())
    up, down = _powers(n)
    total = np.zeros(len(values) + 1, "u8")
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype("u8"))


def byte_view(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """(all UTF-8 bytes, where each text starts and the last ends); null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], "i8", len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2], "u1") if texts.buffers()[2] else np.zeros(0, "u1")
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte, end byte) of every word, and the number of words before each text."""
    text = ~_SPACE[data]
    begins, ends = text.copy(), text.copy()
    begins[1:] &= ~text[:-1]
    ends[:-1] &= ~text[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = text[inner]
    ends[inner - 1] = text[inner - 1]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def chunks(offsets: np.ndarray, most: int = PART) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``most`` symbols together, or one text each."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield at, to
        at = to


def anchored_segments(symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, last window, text) of each run of windows with one anchor.

    ``symbols`` are 64-bit hashes, text i the part from offsets[i] to offsets[i + 1];
    windows are named by their first symbol.  A run that keeps its anchor's hash while
    the anchor moves, as in a text that repeats one word, is cut at each move.
    """
    found = []
    for low in range(0, max(0, len(symbols) - window + 1), PART - window + 1):
        part = symbols[low:low + PART]
        windows = len(part) - window + 1
        grams = np.arange(len(part) - gram + 1)
        hashes = run_hashes(part, grams, grams + gram)
        least = (hashes & ~np.uint64(PART - 1)) | grams.astype("u8")
        span, have = window - gram + 1, 1
        while have < span:
            step = min(have, span - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        anchor = (least[:windows] & np.uint64(PART - 1)).astype("i8")
        first = np.arange(windows) + low
        text = np.searchsorted(offsets, first, side="right") - 1
        whole = first + window <= offsets[text + 1]
        first, text, anchor = first[whole], text[whole], anchor[whole]
        if not len(first):
            continue
        new = np.ones(len(first), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1) | (text[1:] != text[:-1])
        at = np.flatnonzero(new)
        found.append((hashes[anchor[at]], first[at], first[np.append(at[1:], len(first)) - 1], text[at]))
    if not found:
        return np.zeros(0, "u8"), *(np.zeros(0, "i8") for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found))

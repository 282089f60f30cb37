"""Find repeated word sequences with an FM-index per shard of text.

The Burrows-Wheeler transform of a shard is kept in a wavelet matrix, one packed
bit vector with block counts per bit of a word's number.  Backward search over
many positions at once gives each its matching statistic, the length of the
longest sequence ending there that occurs twice; where it reaches the threshold,
the window is reported.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from zonefleet.llm.repeats import Repeats, drop_repeats

ONE = np.uint64(1)


class WaveletMatrix:
    """Counts of a symbol before a position, for arrays of both."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, bool)
            padded[:len(ones)] = ones
            packed = np.packbits(padded, bitorder="little").view("u8")
            before = np.append(0, np.cumsum(np.bitwise_count(packed), dtype="i8"))[:-1]
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._descend(np.arange(1 << bits), np.zeros(1 << bits, "i8"))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = at >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((ONE << (at & 63).astype("u8")) - ONE))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._descend(symbol, at) - self.first[symbol]


def order_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions ordered by the ``depth`` symbols that follow (or a few more), ties by position.

    Ranks double the length they cover each time.  Backward search for patterns of up
    to ``depth`` symbols needs no finer order.
    """
    rank, have = text.astype("i8"), 1
    while True:
        ahead = np.zeros(len(rank), "i8")
        ahead[:len(rank) - have] = rank[have:] + 1
        key = rank * (len(rank) + int(text.max(initial=0)) + 2) + ahead
        order = np.argsort(key, kind="stable")
        new = np.ones(len(order), bool)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(order), "i8")
        rank[order] = np.cumsum(new) - 1
        have *= 2
        if have >= depth or new.all():
            return order


class FMIndex:
    """Texts of words, searched backwards; ``offsets`` say where each starts and the last ends."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, depth: int):
        _, number = np.unique(words, return_inverse=True)
        # Every text is followed by a 0, which no pattern holds.
        self.at = np.arange(len(words)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        self.text = np.zeros(len(words) + len(offsets) - 1, "i8")
        self.text[self.at] = number + 1
        transform = self.text[order_suffixes(self.text, depth) - 1]
        self.matrix = WaveletMatrix(transform, int(self.text.max(initial=0)).bit_length() or 1)
        self.below = np.append(0, np.cumsum(np.bincount(self.text)))

    def repeated_lengths(self, last: np.ndarray, most: int) -> np.ndarray:
        """Length of the longest run ending at each word ``last`` that occurs at least twice, up to ``most``."""
        length = np.zeros(len(last), "i8")
        lane, end = np.arange(len(last)), self.at[last]
        low, high = np.zeros(len(last), "i8"), np.full(len(last), len(self.text))
        for step in range(most):
            symbol = self.text[end - step]
            low = self.below[symbol] + self.matrix.rank(symbol, low)
            high = self.below[symbol] + self.matrix.rank(symbol, high)
            more = (high - low > 1) & (symbol > 0)
            lane, end, low, high = lane[more], end[more], low[more], high[more]
            if not len(lane):
                break
            length[lane] = step + 1
        return length


def repeated_windows(window: int):
    """Mark the windows of unsettled texts that occur twice among all texts of a shard."""
    def search(words, offsets, settled, ids, starts):
        sizes = np.diff(offsets)
        open_text = np.repeat(~settled, sizes)
        place = np.arange(len(words)) - np.repeat(offsets[:-1], sizes)
        last = np.flatnonzero(open_text & (place >= window - 1))
        drop = np.zeros(len(words), bool)
        if len(last):
            length = FMIndex(words, offsets, window).repeated_lengths(last, window)
            drop[last[length >= window] - window + 1] = True
        return drop

    return search


def drop_repeated_words(docs: DataFrame, window: int = 35, gram: int = 8, **columns: str) -> DataFrame:
    """Remove every word covered by ``window`` words that occur anywhere else too.

    All occurrences go, the first included.  Words are runs without ASCII white space,
    unchanged.  Columns as in ``drop_repeats``; an empty table gives no rows.
    """
    return drop_repeats(docs, Repeats(window, gram, by_word=True, keep_first=False, search=repeated_windows(window)), **columns)

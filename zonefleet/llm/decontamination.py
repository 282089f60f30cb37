"""Find benchmark passages in a corpus with suffix arrays of its documents.

Documents are read in shards of some megabytes.  A shard's suffix array holds the places
in runs of words that all occur somewhere in the benchmark, as no match can lie elsewhere,
sorted by the words that follow up to the length of a window.  Every suffix of every benchmark
item is then looked up by binary search: word after word, the range of shard suffixes that
begin with it narrows until it is empty or a whole window matches.  Matches that follow
each other in both texts join to the longest verbatim passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonefleet.llm.common import named, stored, with_fields
from zonefleet.llm.windows import _byte_values, byte_view, chunks, run_hashes

SHARD_BYTES = 1 << 22
BLOCK_BYTES = 1 << 25  # benchmark text that travels with a task

# Bytes of words: digits, letters (A-Z in lower case) and everything beyond ASCII.
_LOWER = np.arange(256, dtype="u1")
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(a hash of each word, number of words before each text) of texts laid end to end."""
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = inside[inner + 1]
    ends[inner - 1] = inside[inner]
    start = np.flatnonzero(begins)
    return run_hashes(_byte_values()[data], start, np.flatnonzero(ends) + 1), np.searchsorted(start, offsets)


@dataclass(frozen=True)
class Passages:
    """Distinct windows of the items as rows of word numbers (0 after their end), and who holds them."""

    words: np.ndarray
    windows: np.ndarray
    length: np.ndarray
    holder_at: np.ndarray
    holders: np.ndarray
    item_ids: list

    @classmethod
    def of(cls, items: list[tuple], window: int) -> Passages:
        """Windows of (item_id, text) pairs; an item with fewer words is one window."""
        data, offsets = byte_view(pa.array([t for _, t in items], pa.string()))
        hashes, at = word_hashes(data, offsets)
        words, symbols = np.unique(hashes, return_inverse=True)
        sizes = np.diff(at)
        count = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
        holder = np.repeat(np.arange(len(items)), count)
        first = at[holder] + np.arange(len(holder)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(sizes[holder], window)
        place = np.arange(window)
        rows = np.where(place < length[:, None], np.append(symbols + 1, np.zeros(window, "i8"))[first[:, None] + place], 0)
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([which.ravel(), holder]), axis=0)
        return cls(words, rows, (rows > 0).sum(axis=1), np.searchsorted(pairs[:, 0], np.arange(len(rows) + 1)), pairs[:, 1], [i for i, _ in items])

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for those that no item has."""
        at = np.searchsorted(self.words, hashes)
        return np.where(np.append(self.words, np.uint64(0))[at] == hashes, at + 1, 0) * (at < len(self.words))


def in_long_runs(symbols: np.ndarray, least: int) -> np.ndarray:
    """``symbols`` with runs of fewer than ``least`` non-zero ones set to zero."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], symbols > 0, [False]])))
    starts, ends = edges[::2], edges[1::2]
    keep = np.zeros(len(symbols) + 1, "i8")
    long = ends - starts >= least
    keep[starts[long]] += 1
    keep[ends[long]] -= 1
    return np.where(np.cumsum(keep[:-1]) > 0, symbols, 0)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of non-zero symbols, sorted by the ``depth`` or more symbols from there on.

    A zero ends what can be compared: suffixes that agree up to one are in any order.
    """
    places, rank, have = np.flatnonzero(symbols), symbols.astype("i8"), 1
    while have < depth and len(places):
        later = np.append(rank, np.zeros(have, "i8"))[places + have]
        found = np.unique(rank[places] * (rank.max() + 1) + later, return_inverse=True)[1]
        rank = np.zeros_like(rank)
        rank[places] = found + 1
        have *= 2
    return places[np.argsort(rank[places], kind="stable")]


def find_ranges(symbols: np.ndarray, suffixes: np.ndarray, windows: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The range of ``suffixes`` that begin with each window, by binary search for one word after another."""
    padded = np.append(symbols, np.zeros(windows.shape[1], symbols.dtype))
    low, high = np.zeros(len(windows), "i8"), np.full(len(windows), len(suffixes))
    for depth in range(windows.shape[1]):
        alive = np.flatnonzero((low < high) & (length > depth))
        if not len(alive):
            break
        word, ends = windows[alive, depth], []
        for beyond in (False, True):
            a, b = low[alive], high[alive]
            while (a < b).any():
                middle = (a + b) >> 1
                at = padded[suffixes[np.minimum(middle, len(suffixes) - 1)] + depth]
                right = (a < b) & ((at <= word) if beyond else (at < word))
                a, b = np.where(right, middle + 1, a), np.where(right, b, middle)
            ends.append(a)
        low[alive], high[alive] = ends
    return low, high


def _spread(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, value) of every number in the ranges start[i] to start[i] + count[i]."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def match_shard(hashes: np.ndarray, at: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, item, first word, end word) of the longest passages that texts share with items.

    ``hashes`` are the words of texts laid end to end, ``at`` where each text starts.
    """
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    symbols = np.zeros(len(hashes) + len(at), "i8")  # a zero after each text
    symbols[np.arange(len(hashes)) + text] = passages.numbers(hashes)
    symbols = in_long_runs(symbols, int(passages.length.min(initial=1 << 30)))
    suffixes = suffix_array(symbols, passages.windows.shape[1])
    low, high = find_ranges(symbols, suffixes, passages.windows, passages.length)
    window, place = _spread(low, high - low)
    place = suffixes[place]
    holders = passages.holder_at[window + 1] - passages.holder_at[window]
    hit, holder = _spread(passages.holder_at[window], holders)
    start, end, item = place[hit], place[hit] + passages.length[window[hit]], passages.holders[holder]
    order = np.lexsort((start, item))
    start, end, item = start[order], end[order], item[order]
    new = np.ones(len(start), bool)
    new[1:] = (item[1:] != item[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    owner = np.searchsorted(at + np.arange(len(at)), start[first], side="right") - 1
    return owner, item[first], start[first] - at[owner] - owner, end[last] - at[owner] - owner


MATCHES = "array<struct<item_id:string,start:long,end:long>>"
_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _search(passages: Passages, text: str, onward: bool):
    """Add the number of words and the matches of each row's text, a column (kept if ``onward``) or a field of ``doc``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.array(passages.item_ids, pa.string())
        for batch in batches:
            apart = "text" in batch.schema.names
            data, offsets = byte_view(batch.column("text") if apart else batch.column("doc").field(text))
            sizes, ends, found = [np.zeros(0, "i8")], [np.zeros(1, "i8")], [np.zeros((3, 0), "i8")]
            for a, b in chunks(offsets, SHARD_BYTES):
                hashes, at = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                owner, item, start, end = match_shard(hashes, at, passages)
                order = np.lexsort((item, start, owner))
                sizes.append(np.diff(at))
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(owner, minlength=b - a)))
                found.append(np.stack([item[order], start[order], end[order]]))
            item, start, end = np.concatenate(found, axis=1)
            matches = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype("i4")), pa.StructArray.from_arrays(
                [ids.take(pa.array(item)), pa.array(start), pa.array(end)], fields=list(_MATCH)))
            kept = [c for c in batch.schema.names if c != "text" or onward]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(np.concatenate(sizes)), matches], names=[*kept, "n_words", "found"])

    return search


def _covered(matches: Column) -> Column:
    """How many words lie in at least one match."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"], m["end"])))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(spans, none, lambda s, m: F.struct(
        (s["n"] + F.greatest(m["end"] - F.greatest(m["start"], s["reach"]), F.lit(0))).alias("n"),
        F.greatest(s["reach"], m["end"]).alias("reach")), lambda s: s["n"])


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = 10, keep: list[str] | None = None,
                      text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every document with the passages it shares with benchmark items.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    ``window`` consecutive words of an item, or all words of a shorter one, match wherever
    they occur in a text.  Columns: doc (the document's columns, or those in ``keep``),
    n_words, n_hit (words inside a match) and matches, a list of item_id (as text), start and end
    (words, end exclusive) with neighbouring matches of one item joined.  Null and empty
    texts have no words; repeated rows of either table count each time.  The benchmark
    travels with the tasks, in blocks of bounded size that each take a pass over the documents.
    """
    keep = docs.columns if keep is None else keep
    held = [] if text in keep else [named(text).alias("text")]
    rows = docs.select(F.struct(*map(named, keep)).alias("doc"), F.array().cast(MATCHES).alias("before"), *held)
    told = items.select(named(item_id).cast("string").alias("id"), named(item_text).alias("text")).where(F.col("text").isNotNull())
    blocks = max(1, -(-(told.select(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    found_here = f"n_words long, found {MATCHES}"
    for block in range(blocks):
        some = told.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        passages = Passages.of([tuple(r) for r in some], window)
        onward = block < blocks - 1
        found = rows.mapInArrow(_search(passages, text, onward), with_fields(rows, rows.columns if onward else ["doc", "before"], found_here)).withColumn("before", F.concat("before", "found"))
        if onward:
            rows = stored(found.drop("n_words", "found"), "benchmark-matches")
    return found.select("doc", "n_words", _covered(F.col("before")).alias("n_hit"), F.col("before").alias("matches"))


def without_benchmark(docs: DataFrame, items: DataFrame, **columns) -> DataFrame:
    """The documents that share no passage with a benchmark item, unchanged."""
    return benchmark_matches(docs, items, **columns).where(F.size("matches") == 0).select("doc.*")

"""Pack tokenised documents into sequences of fixed length with little slack.

Documents longer than a sequence are cut into full pieces and one shorter first
piece.  Pieces are packed by minimum bin slack: each sequence starts with the
longest piece left, and subset sums over the lengths still available, kept as
the bits of one integer, find the fullest way to complete it.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_GROUP = 8192
LONG_SPACE = 50_000


@functools.lru_cache(maxsize=2)
def load_ranks(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a .tiktoken rank file and the added tokens of the .json file beside it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@functools.lru_cache(maxsize=2)
def _whole_tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(ranks: str, text: str) -> list[int]:
    """The ids of a text.  The faster tokenizer can't match very long runs of white space, so
    texts with one go to the slower, which gives the same ids."""
    if len(text) > LONG_SPACE and re.search(r"\s{%d}" % LONG_SPACE, text):
        return _whole_tokenizer(ranks).encode(text, add_special_tokens=False).ids
    return load_ranks(ranks).encode(text, allowed_special="all")


def cut_points(length: int, size: int) -> list[int]:
    """Where the pieces of a document start: full pieces, after a shorter first one if need be."""
    return [0, *range(length % size or size, length, size)]


def fill_sequences(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) for each piece, by minimum bin slack."""
    order = np.argsort(lengths, kind="stable")
    waiting = [list(part) for part in np.split(order, np.searchsorted(lengths[order], np.arange(1, size + 1)))]
    # waiting[n] holds the pieces of length n
    left = sorted({int(n) for n in lengths}, reverse=True)
    sequence, offset = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    number = 0
    while left:
        chosen = [left[0], *fullest(size - left[0], left, waiting)]
        at = 0
        for n in chosen:
            piece = waiting[n].pop()
            sequence[piece], offset[piece] = number, at
            at += n
        left = [n for n in left if waiting[n]] if any(not waiting[n] for n in chosen) else left
        number += 1
    return sequence, offset


def fullest(room: int, left: list[int], waiting: list[list[int]]) -> list[int]:
    """Lengths whose sum is the largest that fits in ``room``; left[0] has one piece fewer."""
    reach, steps = 1, []
    for n in left:
        if n > room:
            continue
        count = min(len(waiting[n]) - (n == left[0]), room // n)
        for _ in range(count):
            wider = (reach | reach << n) & ((1 << room + 1) - 1)
            if wider == reach:
                break
            steps.append((n, reach))
            reach = wider
            if reach >> room:
                break
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for n, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(n)
            total -= n
    return chosen


def _cut(ranks: str, size: int, end_id: int, groups: int):
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "group"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(ranks, text.as_py() or ""), end_id], "<u4")
                starts = cut_points(len(ids), size)
                for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    crc = zlib.crc32(ids[a:b].tobytes())
                    dealt = crc if dealt is None else dealt + 1  # each task deals from a place of its own
                    rows.append((doc_id, i, a, b - a, crc, dealt % groups))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 6, names=names)

    return cut


def _fill(size: int):
    def fill(table: pa.Table) -> pa.Table:
        sequence, offset = fill_sequences(np.asarray(table["length"]), size)
        group = np.asarray(table["group"])
        return table.drop(["group"]).append_column("sequence_id", pa.array((group << 32) + sequence)).append_column("offset", pa.array(offset))

    return fill


def pack_documents(docs: DataFrame, ranks: str, size: int = 1024, end_id: int = 2,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Plan sequences of at most ``size`` tokens that hold every document whole, if it fits.

    A document is its text's ids (null or empty text: none) and ``end_id``.  One row
    per piece: doc_id, piece, start (ids of the document before it), length,
    ids_crc32 (of its little-endian unsigned 32-bit ids), sequence_id and offset.
    White space counts like any text, and repeated rows are packed each by itself.
    Pieces are dealt evenly into groups of some thousands, whatever their document,
    and each group is packed by itself; that leaves at most one sequence per group
    poorly filled.  ``ranks`` is a .tiktoken file that every executor can open, with the
    tokenizer's .json file beside it; the tokens added there are found in texts too.
    """
    # A token has four bytes or so: about one piece a document, and one more for each full sequence.
    held = docs.agg(F.count(F.lit(1)).alias("docs"), F.sum(F.octet_length(F.col(text))).alias("bytes")).first()
    groups = max(1, -(-(held.docs + (held.bytes or 0) // (4 * size)) // PIECES_PER_GROUP))
    columns = "doc_id long, piece long, start long, length long, ids_crc32 long"
    pieces = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(_cut(ranks, size, end_id, groups), columns + ", group long")
    return pieces.groupBy("group").applyInArrow(_fill(size), columns + ", sequence_id long, offset long")

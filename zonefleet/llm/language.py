"""Tell a text's language by cross-parsing it with labelled text.

For each language a suffix automaton accepts every substring of a bounded sample
of labelled text.  A text is parsed into the longest phrases that the sample
holds; the language that needs the shortest description, phrases times the bits
that point into its sample, wins (Ziv and Merhav's cross-parsing entropy).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.llm.common import model_cache, named, returning_memory, with_fields

SAMPLE_DOCS = 64
SAMPLE_CHARS = 30_000
FREQUENT = 63  # symbols with a column in the tables; moves on others are searched for
BLOCK = 256
CHUNK = 1 << 21
NEW_PHRASE = np.int32(-(2**31))


def labelled_sample(docs: DataFrame, label: str = "lang", doc_id: str = "doc_id", text: str = "text",
                    docs_per_label: int = SAMPLE_DOCS, chars_per_label: int = SAMPLE_CHARS) -> dict[str, str]:
    """Per label, text of up to ``docs_per_label`` documents chosen by a hash of their id.

    Both bounds are the model's size, whatever the size of ``docs``; each document
    gives at most twice its share of ``chars_per_label``.
    """
    share = 2 * chars_per_label // docs_per_label
    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull() & F.col(doc_id).isNotNull())
    by_hash = Window.partitionBy(label).orderBy(F.xxhash64(doc_id), doc_id)
    chosen = [r[0] for r in known.select(label, doc_id).withColumn("_n", F.row_number().over(by_hash))
              .where(F.col("_n") <= docs_per_label).select(doc_id).collect()]
    rows = known.where(F.col(doc_id).isin(chosen)).select(label, doc_id, F.substring(text, 1, share).alias("t")).distinct().collect()
    sample: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        sample[row[0]] = (sample.get(row[0], "") + "\0" + row[2].lower())[:chars_per_label]
    return sample


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton of all substrings of ``text``; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
        last = new
    return moves


class Moves(NamedTuple):
    """An automaton as arrays.  States are numbered in steps of a table row."""

    table: np.ndarray  # next state by state and frequent symbol
    restart: np.ndarray  # next state by symbol where a phrase ends
    keys: np.ndarray  # state and symbol of each move on another symbol, ascending
    targets: np.ndarray  # next state of those


@model_cache
def parse_tables(sample: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Moves], np.ndarray]:
    """(symbol by code point, moves per language, bits per phrase).

    Where the automaton has no move, the phrase restarts at the start state, which the
    sign bit marks.  Symbol 0 stands for characters outside the samples and never matches.
    """
    symbols = [c for c, _ in Counter("".join(t for _, t in sample)).most_common() if c != "\0"]
    number = np.zeros(0x110000, "i4")
    number[[ord(c) for c in symbols]] = np.arange(1, len(symbols) + 1)
    row, languages = FREQUENT + 1, []
    for _, text in sample:
        moves = suffix_automaton(text)
        restart = np.zeros(max(len(symbols) + 1, row), "i4")
        for c, to in moves[0].items():
            restart[number[ord(c)]] = to * row
        restart[0] = 0
        restart |= NEW_PHRASE
        table = np.tile(restart[:row], (len(moves), 1))
        others = [(np.iinfo("i8").max, 0)]
        for state, out in enumerate(moves):
            for c, to in out.items():
                symbol = int(number[ord(c)])
                if symbol > FREQUENT:
                    others.append((state * row << 21 | symbol, to * row))
                elif symbol:
                    table[state, symbol] = to * row
        keys, targets = np.array(sorted(others), "i8").T
        languages.append(Moves(table.ravel(), restart, np.ascontiguousarray(keys), targets.astype("i4")))
    return number, languages, np.array([np.log2(len(t) + 2) for _, t in sample])


def count_phrases(symbols: np.ndarray, ends: np.ndarray, tables: list[Moves]) -> np.ndarray:
    """Phrases per text and language; text i ends at ends[i].  Texts are parsed in blocks side by side."""
    sizes = np.diff(ends, prepend=0)
    blocks = -(-sizes // BLOCK)
    owner = np.repeat(np.arange(len(ends)), blocks)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = (ends - sizes)[owner] + place * BLOCK
    length = np.minimum(BLOCK, ends[owner] - start)
    order = np.argsort(-length, kind="stable")
    start, length, owner = start[order], length[order], owner[order]
    active = np.searchsorted(-length, -np.arange(BLOCK), side="left")
    phrases = np.ones((len(tables), len(start)), "i4")
    state = np.zeros((len(tables), len(start)), "i4")
    for step in range(BLOCK):
        n = active[step]
        if not n:
            break
        c = symbols[start[:n] + step]
        other = np.flatnonzero(c > FREQUENT)
        symbol, c[other] = c[other], 0
        for k, moves in enumerate(tables):
            to = moves.table[state[k, :n] + c]
            if len(other):
                key = state[k, other].astype("i8") << 21 | symbol
                at = np.searchsorted(moves.keys, key)
                to[other] = np.where(moves.keys[at] == key, moves.targets[at], moves.restart[symbol])
            phrases[k, :n] -= to >> 31
            state[k, :n] = to & 0x7FFFFFFF
    return np.stack([np.bincount(owner, weights=p, minlength=len(ends)) for p in phrases], axis=1)


def _predict(sample: dict[str, str], text: str):
    """Add _lang and _score to ``doc``, from the column ``text`` or the field of ``doc`` with that name."""
    frozen = tuple(sorted(sample.items()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, tables, bits = parse_tables(frozen)
        names = np.array([k for k, _ in frozen], object)
        for batch in batches:
            best, score = [], []
            texts, held = [], 0
            column = batch.column("text") if "text" in batch.schema.names else batch.column("doc").field(text)
            for i, lettered in enumerate(batch.column("lettered").to_pylist()):
                texts.append(column[i].as_py().lower() if lettered else "")
                held += len(texts[-1])
                if held >= CHUNK or i == len(column) - 1:
                    symbols = number[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")]
                    cost = count_phrases(symbols, np.cumsum([len(t) for t in texts]), tables) * bits
                    win = cost.argmin(axis=1)
                    best.extend(names[win])
                    score.extend(1 / np.exp2(-np.minimum(cost - cost.min(axis=1, keepdims=True), 1000)).sum(axis=1))
                    texts, held = [], 0
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("lettered"), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             names=["doc", "lettered", "_lang", "_score"])

    return predict


def identify_language(docs: DataFrame, sample: dict[str, str], text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Every row's columns ``keep`` in a struct ``doc``, with ``lang_pred`` and ``score`` (0 to 1).

    ``sample`` maps each language to labelled text.  Texts that are null or have no
    letter, and all texts if the sample is empty, get ``und`` and score 0.  The score
    is the winner's share of probability if each parse's length in bits is taken as
    minus the logarithm of one.  Equal parses go to the smaller language code.  Texts are
    parsed whole, however long; repeated rows are told each by itself.
    """
    lettered = F.coalesce(named(text).rlike(r"\p{L}"), F.lit(False))
    held = [] if text in keep else [named(text).alias("text")]
    rows = docs.select(F.struct(*map(named, keep)).alias("doc"), lettered.alias("lettered"), *held)
    if not sample:
        return rows.select("doc", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(returning_memory(_predict(sample, text), parse_tables), with_fields(rows, ["doc", "lettered"], "_lang string, _score double"))
    return found.select("doc", F.when(F.col("lettered"), F.col("_lang")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("_score")).otherwise(0.0).alias("score"))


def held_out(doc_id: str, folds: int = 4, fold: int = 2) -> Column:
    """Whether the CRC-32 of the id as text falls in the fold kept for testing; null ids don't."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))

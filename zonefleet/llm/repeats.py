"""Find passages that repeat anywhere in a corpus, exactly, without comparing texts in pairs.

Texts are cut into segments by the anchors of their windows (see ``windows``), so
all places where a window occurs meet under one anchor hash.  Four steps follow,
each a shuffle of packed arrays rather than of rows:

1. ``ask``: every task reports each distinct segment it holds, once.
2. ``judge``: per anchor, segments that occur twice as a whole are settled; of
   segments that share only their anchor, one holder each is told to send the text.
3. ``answer``: documents turn verdicts into spans and send the texts asked for.
4. ``search``: a string index over the texts of a shard finds the windows that
   different segments share.

Where the segments of one anchor are too much text for a shard, as round a phrase that
many documents hold, documents send a hash of each window instead.  Equal windows
then meet by that hash, one of each from a chunk of documents, and the rest spread.

The documents then drop their spans.  A segment held by very many documents is
reported once per task, so no step gathers all its holders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefleet.llm.windows import _byte_values, anchored_segments, byte_view, chunks, mix, run_hashes, words

DOCS_PER_CHUNK = 8192
SHARD_SYMBOLS = 1 << 19
COVERED, SEND, FIRST, APART = 1, 2, 4, 8

#: (symbols, where each text starts, text is settled, document ids, positions) to a mask of windows to drop
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: ``window`` symbols, words or bytes.

    With ``keep_first`` the earliest occurrence stays, else all go.  ``search`` finds
    the windows to drop among texts that share anchors, in shards of about ``shard``
    symbols and never twice as many.
    """

    window: int
    gram: int
    by_word: bool
    keep_first: bool
    search: Search
    shard: int = SHARD_SYMBOLS

    def symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(64-bit symbols, where each text starts, the same symbols as sent to an index)."""
        if not self.by_word:
            return _byte_values()[data], offsets, data
        start, end, first = words(data, offsets)
        hashes = run_hashes(_byte_values()[data], start, end)
        return hashes, first, (hashes >> np.uint64(32)).astype("u4")


def _pack(**columns) -> dict[str, bytes]:
    return {k: np.ascontiguousarray(v).tobytes() for k, v in columns.items()}


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where each run of equal keys starts, number of the run of each key), for sorted keys."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def _deal(number: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """(part, positions) for each part that has any."""
    part = np.mod(number, parts)
    order = np.argsort(part, kind="stable")
    starts, _ = _groups(part[order])
    for at in np.split(order, starts[1:]) if len(order) else ():
        yield int(part[at[0]]), at


ASK = pa.schema([("bucket", pa.int32()), ("known", pa.bool_()), *((c, pa.binary()) for c in ("anchors", "hashes", "ids", "many"))])
VERDICT = pa.schema([("chunk", pa.int32()), ("ids", pa.binary()), ("hashes", pa.binary()), ("verdicts", pa.binary())])
TEXTS = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), *((c, pa.binary()) for c in ("anchors", "ids", "copies", "starts", "ends", "settled", "symbols"))])
SPANS = pa.schema([("chunk", pa.int32()), *((c, pa.binary()) for c in ("ids", "copies", "starts", "ends"))])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _match_windows(rule: Repeats, hashes: np.ndarray, place: np.ndarray, settled: np.ndarray
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows to drop, the first of each distinct window by ``place``, whether that one is settled now)."""
    order = np.lexsort((place, hashes))
    first, group = _groups(hashes[order])
    if rule.keep_first:
        return np.delete(order, first), order[first], settled[order[first]]
    again = np.diff(np.append(first, len(order))) > 1
    return order[again[group] & ~settled[order]], order[first], again | settled[order[first]]


def _ask(rule: Repeats, buckets: int):
    def report(found: list) -> Iterator[pa.RecordBatch]:
        anchors, hashes, ids = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids, hashes))
        anchors, hashes, ids = anchors[order], hashes[order], ids[order]
        first, group = _groups(hashes)
        size = np.diff(np.append(first, len(hashes)))
        # With keep_first only the earliest document itself can hold a segment "many" times.
        repeats = np.bincount(group, weights=ids == ids[first][group]) if rule.keep_first else size
        rows = [{"bucket": b, "known": False} | _pack(anchors=anchors[first[at]], hashes=hashes[first[at]], ids=ids[first[at]], many=(repeats[at] > 1).astype("i1"))
                for b, at in _deal((anchors[first] >> np.uint64(8)).astype("i8"), buckets)]
        later = np.flatnonzero(ids != ids[first][group])
        rows += [{"bucket": b, "known": True, "anchors": b"", "many": b""} | _pack(hashes=hashes[later[at]], ids=ids[later[at]])
                 for b, at in _deal(ids[later], buckets)]
        yield pa.RecordBatch.from_pylist(rows, schema=ASK)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids, (data, offsets) = np.asarray(batch.column(0)), byte_view(batch.column(1))
            for a, b in chunks(offsets):
                symbols, starts, _ = rule.symbols(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                anchor, low, high, text = anchored_segments(symbols, starts, rule.window, rule.gram)
                if len(anchor):
                    found.append((anchor, run_hashes(symbols, low, high + rule.window), ids[a:b][text]))
                    held += len(anchor)
            if held > 1 << 22:
                yield from report(found)
                found, held = [], 0
        if found:
            yield from report(found)

    return ask


def _columns(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _judge(rule: Repeats, parts: int):
    def reply(ids, hashes, verdicts) -> list[dict]:
        return [{"chunk": c} | _pack(ids=ids[at], hashes=hashes[at], verdicts=verdicts[at]) for c, at in _deal(ids ^ (ids >> 11) ^ (ids >> 23), parts)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for row in _columns(batches):
            hashes, ids = np.frombuffer(row["hashes"], "u8"), np.frombuffer(row["ids"], "i8")
            if row["known"]:
                yield pa.RecordBatch.from_pylist(reply(ids, hashes, np.full(len(ids), COVERED, "i1")), schema=VERDICT)
            else:
                asked.append((np.frombuffer(row["anchors"], "u8"), hashes, ids, np.frombuffer(row["many"], "i1")))
        if not asked:
            return
        anchors, hashes, ids, many = (np.concatenate(x) for x in zip(*asked))
        order = np.lexsort((ids, hashes, anchors))
        anchors, hashes, ids, many = anchors[order], hashes[order], ids[order], many[order]
        first, group = _groups(hashes)
        _, anchor_group = _groups(anchors)
        kinds = np.bincount(anchor_group[first])[anchor_group]  # different segments with this anchor
        leader = np.zeros(len(ids), bool)
        leader[first] = True
        own = ids == ids[first][group]
        counted = own if rule.keep_first else np.ones(len(ids), bool)
        repeated = np.bincount(group, weights=counted & ((many > 0) | ~leader))[group] > 0
        verdict = np.where(~own if rule.keep_first else repeated, COVERED, 0).astype("i1")
        verdict |= np.where(leader & (kinds > 1), SEND, 0).astype("i1")
        # A segment's windows share a gram, so it has less than two windows' symbols.
        verdict |= np.where(leader & (kinds > 1) & (kinds * (2 * rule.window - rule.gram) > rule.shard), APART, 0).astype("i1")
        if rule.keep_first:
            verdict |= np.where(leader & repeated, FIRST, 0).astype("i1")
        told = verdict > 0
        yield pa.RecordBatch.from_pylist(reply(ids[told], hashes[told], verdict[told]), schema=VERDICT)

    return judge


def _in_order(docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Documents by id and text, their ids, and a number for each among those of one id."""
    docs = docs.combine_chunks().sort_by([("id", "ascending"), ("text", "ascending")])
    ids = np.asarray(docs["id"])
    first, group = _groups(ids)
    return docs, ids, np.arange(len(ids)) - first[group]


def merge_spans(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one owner that overlap or touch."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    base = owner.astype("i8") << 40
    reach = np.maximum.accumulate(base + end)
    new = np.ones(len(owner), bool)
    new[1:] = (base + start)[1:] > reach[:-1]
    at = np.flatnonzero(new)
    return owner[at], start[at], reach[np.append(at[1:], len(owner)) - 1] - base[at]


def _answer(rule: Repeats, buckets: int):
    def answer(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(docs) or not len(replies):
            return TEXTS.empty_table()
        told = replies.to_pylist()
        ids, hashes, verdicts = (np.concatenate([np.frombuffer(r[c], t) for r in told]) for c, t in (("ids", "i8"), ("hashes", "u8"), ("verdicts", "i1")))
        keys = mix(ids.view("u8")) ^ hashes
        order = np.argsort(keys)
        keys, verdicts = keys[order], verdicts[order]
        first, group = _groups(keys)
        keys, verdicts = keys[first], np.bitwise_or.reduceat(verdicts, first)
        chunk = docs["chunk"][0].as_py()
        docs, doc_ids, copies = _in_order(docs)
        wanted = np.flatnonzero(np.isin(doc_ids, ids))
        if not len(wanted):
            return TEXTS.empty_table()
        data, offsets = byte_view(docs["text"].take(pa.array(wanted)).combine_chunks())
        seen, spans, sent, loose = np.zeros(len(keys), bool), [], [], []
        for a, b in chunks(offsets):
            symbols, starts, plain = rule.symbols(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            anchor, low, high, text = anchored_segments(symbols, starts, rule.window, rule.gram)
            if not len(anchor):
                continue
            owner = wanted[a:b][text]
            key = mix(doc_ids[owner].view("u8")) ^ run_hashes(symbols, low, high + rule.window)
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == key)
            at = at[hit]
            leads = np.zeros(len(hit), bool)
            leads[np.unique(at, return_index=True)[1]] = True
            leads &= ~seen[at]
            seen[at] = True
            verdict = verdicts[at]
            gone = hit[(verdict & COVERED > 0) | ~leads]
            begin = starts[text]
            spans.append((owner[gone], (low - begin)[gone], (high - begin)[gone] + rule.window))
            apart = leads & (verdict & APART > 0)
            if apart.any():
                each = hit[apart]
                count = high[each] + 1 - low[each]
                first = np.repeat(low[each] - np.cumsum(count) + count, count) + np.arange(count.sum())
                each = np.repeat(each, count)
                loose.append((run_hashes(symbols, first, first + rule.window), owner[each], first - begin[each], np.repeat((verdict & COVERED > 0)[apart], count)))
            together = leads & (verdict & SEND > 0) & ~apart
            ask, settled = hit[together], (verdict & COVERED > 0)[together]
            size = high[ask] + rule.window - low[ask]
            if len(ask):
                taken = np.repeat(low[ask] - np.cumsum(size) + size, size) + np.arange(size.sum())
                sent.append((anchor[ask], owner[ask], (low - begin)[ask], size, settled, plain[taken]))
        rows = []
        if loose:
            window, owner, start, settled = (np.concatenate(x) for x in zip(*loose))
            gone, kept, settled = _match_windows(rule, window, np.arange(len(window)), settled)
            spans.append((owner[gone], start[gone], start[gone] + rule.window))
            window, owner, start = window[kept], owner[kept], start[kept]
            for bucket, at in _deal((window >> np.uint64(8)).astype("i8"), buckets):
                rows.append({"bucket": bucket, "chunk": chunk, "symbols": b""} | _pack(
                    anchors=window[at], ids=doc_ids[owner[at]], copies=copies[owner[at]].astype("i4"), starts=start[at].astype("i8"),
                    ends=(start[at] + rule.window).astype("i8"), settled=settled[at].astype("i1")))
        if spans:
            owner, start, end = merge_spans(*(np.concatenate(x) for x in zip(*spans)))
            if len(owner):
                rows.append({"bucket": chunk % buckets, "chunk": chunk, "anchors": b"", "settled": b"", "symbols": b""}
                            | _pack(ids=doc_ids[owner], copies=copies[owner].astype("i4"), starts=start.astype("i8"), ends=end.astype("i8")))
        if sent:
            anchor, owner, start, size, settled, plain = (np.concatenate(x) for x in zip(*sent))
            at_symbol = np.cumsum(size) - size
            for bucket, at in _deal((anchor >> np.uint64(8)).astype("i8"), buckets):
                taken = np.repeat(at_symbol[at] - np.cumsum(size[at]) + size[at], size[at]) + np.arange(size[at].sum())
                rows.append({"bucket": bucket, "chunk": chunk} | _pack(
                    anchors=anchor[at], ids=doc_ids[owner[at]], copies=copies[owner[at]].astype("i4"), starts=start[at].astype("i8"),
                    ends=(start + size)[at].astype("i8"), settled=settled[at].astype("i1"), symbols=plain[taken]))
        return pa.Table.from_pylist(rows, schema=TEXTS)

    return answer


def _search(rule: Repeats):
    kind = "u4" if rule.by_word else "u1"

    def spans(chunk, ids, copies, low, high) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"chunk": c} | _pack(ids=ids[k], copies=copies[k], starts=low[k], ends=high[k]) for c, k in _by_value(chunk)], schema=SPANS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, loose = [], []
        for row in _columns(batches):
            if not row["anchors"]:
                yield pa.RecordBatch.from_pylist([{c: row[c] for c in SPANS.names}], schema=SPANS)
                continue
            arrays = [np.frombuffer(row[c], t) for c, t in (("anchors", "u8"), ("ids", "i8"), ("copies", "i4"), ("starts", "i8"), ("ends", "i8"), ("settled", "i1"))]
            arrays.append(np.full(len(arrays[0]), row["chunk"]))
            if row["symbols"]:
                sent.append((*arrays, np.frombuffer(row["symbols"], kind)))
            else:
                loose.append(arrays)
        if loose:
            window, ids, copies, start, end, settled, chunk = (np.concatenate(x) for x in zip(*loose))
            gone, _, _ = _match_windows(rule, window, ids, settled > 0)
            if len(gone):
                yield spans(chunk[gone], ids[gone], copies[gone], start[gone], end[gone])
        if not sent:
            return
        anchor, ids, copies, start, end, settled, chunk, symbols = (np.concatenate(x) for x in zip(*sent))
        size = end - start
        place = np.cumsum(size) - size
        order = np.argsort(anchor, kind="stable")
        first, _ = _groups(anchor[order])
        filled = np.cumsum(size[order])
        # Cut between anchors, so that each index stays small and equal windows stay together.
        shard = (filled[first] - size[order][first]) // rule.shard
        cuts = first[np.flatnonzero(np.diff(shard)) + 1]
        for at in np.split(order, cuts):
            offsets = np.append(0, np.cumsum(size[at]))
            taken = np.repeat(place[at] - offsets[:-1], size[at]) + np.arange(offsets[-1])
            drop = np.flatnonzero(rule.search(symbols[taken], offsets, settled[at] > 0, ids[at], start[at]))
            if len(drop):
                text = np.searchsorted(offsets, drop, side="right") - 1
                low = drop - offsets[text] + start[at][text]
                text, low, high = merge_spans(text, low, low + rule.window)
                owner = at[text]
                yield spans(chunk[owner], ids[owner], copies[owner], low, high)

    return search


def _by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    starts, _ = _groups(values[order])
    for at in np.split(order, starts[1:]):
        yield int(values[at[0]]), at


def _drop(rule: Repeats):
    """Documents without their spans."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def drop(docs: pa.Table, found: pa.Table) -> pa.Table:
        docs, ids, copies = _in_order(docs)
        spans: dict[int, list] = {}
        if len(found) and len(docs):
            told = found.to_pylist()
            owner_id, copy, start, end = (np.concatenate([np.frombuffer(r[c], t) for r in told]) for c, t in (("ids", "i8"), ("copies", "i4"), ("starts", "i8"), ("ends", "i8")))
            owner, start, end = merge_spans(np.searchsorted(ids, owner_id) + copy, start, end)
            for o, s, e in zip(owner.tolist(), start.tolist(), end.tolist()):
                spans.setdefault(o, []).append({"start": s, "end": e})
        length, kept = [], []
        for i, text in enumerate(docs["text"]):
            text = (text.as_py() or "").encode()
            parts = text.split() if rule.by_word else text
            left, at = [], 0
            for s in spans.get(i, ()):
                left.append(parts[at:s["start"]])
                at = s["end"]
            left.append(parts[at:])
            length.append(len(parts))
            kept.append(b" ".join(w for part in left for w in part) if rule.by_word else b"".join(left))
        return pa.table([docs["doc_id"], pa.array(length, pa.int64()), pa.array([spans.get(i, []) for i in range(len(docs))], span), pa.array(kept, pa.binary())],
                        names=["doc_id", "length", "removed", "kept"])

    return drop


def drop_repeats(docs: DataFrame, rule: Repeats, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with what is left of it: doc_id, length, removed (spans), kept (UTF-8).

    Lengths and spans count the rule's symbols; kept words are joined by one space.
    Null texts are empty.  Documents come in order of id; rows without one come first,
    in an order of their own, and rows that share an id in order of their text.
    """
    # A row without an id takes a place of its own before all others.
    unnamed = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(-(2**63))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), unnamed).alias("id"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = max(1, -(-docs.count() // DOCS_PER_CHUNK))
    buckets = max(8, 4 * parts)
    folded = F.col("id").bitwiseXOR(F.shiftright("id", 11)).bitwiseXOR(F.shiftright("id", 23))
    chunked = rows.withColumn("chunk", F.pmod(folded, F.lit(parts)).cast("int"))
    asked = rows.select("id", "text").mapInArrow(_ask(rule, buckets), _ddl(ASK))
    verdicts = asked.repartition("bucket").mapInArrow(_judge(rule, parts), _ddl(VERDICT))
    texts = chunked.groupBy("chunk").cogroup(verdicts.groupBy("chunk")).applyInArrow(_answer(rule, buckets), _ddl(TEXTS))
    spans = texts.repartition("bucket").mapInArrow(_search(rule), _ddl(SPANS))
    return chunked.groupBy("chunk").cogroup(spans.groupBy("chunk")).applyInArrow(
        _drop(rule), "doc_id long, length long, removed array<struct<start:bigint,end:bigint>>, kept binary")

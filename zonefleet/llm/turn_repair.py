"""Repair the turn structure of conversations at the least cost.

A conversation should read: perhaps a system turn, then user and assistant in turn, an
assistant last.  Broken ones are parsed with a generalised LR parser whose actions also
delete a turn, give it another role or insert an empty one, each at a price.  All parses
run at once on a graph-structured stack.  Since the grammar reduces every finished pair,
stacks differ only in their tops, and those that end in the same top merge: the one with
the least (cost, edits) stays.

A conversation is parsed in pieces, each from every top that the pieces before it may
leave, so that one of any length spreads over tasks.  The pieces' small results are then
joined in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.llm.common import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Stack tops: nothing yet, a system turn, an open user turn, finished pairs.
EMPTY, SYSTEM, OPEN, PAIRS = range(4)
GOTO = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): OPEN, (SYSTEM, "u"): OPEN, (OPEN, "a"): PAIRS, (PAIRS, "u"): OPEN}
ACCEPTED = (EMPTY, PAIRS)
NEW_ROLES = {"u": "user", "a": "assistant"}

SOUND, CUT_OFF, USELESS = ".", "~", "x"  # what a turn's text allows: keep, keep at a price, only delete
PIECE_ROWS = 4096

Stack = dict[int, tuple[int, str]]  # top -> least (cost, edits)


def _push(stacks: Stack, top: int, cost: int, edits: str) -> bool:
    """Merge a stack into those with the same top; whether it was better."""
    if top in stacks and stacks[top] <= (cost, edits):
        return False
    stacks[top] = cost, edits
    return True


def _with_inserts(stacks: Stack) -> Stack:
    """Add every stack that inserted turns lead to."""
    waiting = list(stacks)
    while waiting:
        top = waiting.pop()
        cost, edits = stacks[top]
        for role in NEW_ROLES:
            to = GOTO.get((top, role))
            if to is not None and _push(stacks, to, cost + COST[INSERT], edits + INSERT):
                waiting.append(to)
    return stacks


@lru_cache(maxsize=1 << 14)
def parse(turns: str, top: int) -> Stack:
    """The best edits of a piece for each top it can end with, started from ``top``.

    ``turns`` has two characters a turn: the role's initial, and what its text allows.
    """
    stacks = _with_inserts({top: (0, "")})
    for role, text in zip(turns[::2], turns[1::2]):
        after: Stack = {}
        for top, (cost, edits) in stacks.items():
            _push(after, top, cost + COST[DELETE], edits + DELETE)
            if text != USELESS:
                price = cost + (TRUNCATED_COST if text == CUT_OFF else 0)
                for initial, edit in [(role, KEEP), *((r, REROLE) for r in NEW_ROLES)]:
                    if (top, initial) in GOTO:
                        _push(after, GOTO[top, initial], price + COST[edit], edits + edit)
        stacks = _with_inserts(after)
    return stacks


def join_pieces(pieces: list[list[Stack]]) -> tuple[int, list[tuple[int, str]]]:
    """(cost, for each piece the top it starts from and its edits) of the best parse of all.

    Each piece is its result for every top that it may start from.
    """
    best = {EMPTY: (0, "", ())}
    for piece in pieces:
        after: dict = {}
        for top, (cost, edits, path) in best.items():
            for to, (more, some) in piece[top].items():
                found = cost + more, edits + some, (*path, (top, some))
                if to not in after or found < after[to]:
                    after[to] = found
        best = after
    cost, _, path = min(best[top] for top in ACCEPTED if top in best)
    return cost, list(path)


def apply_edits(turns: list[tuple[str, str]], edits: str, top: int) -> list[tuple[str, str]]:
    """The (role, text) turns that ``edits`` leave of a piece started from ``top``."""
    out, rows = [], iter(turns)
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = next(name for initial, name in NEW_ROLES.items() if (top, initial) in GOTO)
        top = GOTO[top, role[:1]]
        out.append((role, text))
    return out


def turn_faults(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, turn, role, text, fault) with the first fault of each turn or null.

    Faults: ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the
    conversation), ``truncated`` (the last character that isn't white space ends no
    sentence).  Turns go by number, missing numbers first, then role and text; null roles
    and texts read as empty.
    """
    told = conversations.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"),
                                F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    return told.withColumn("fault", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
                           .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sorted turns of each conversation into pieces and parse them from every top."""
    part = number = 0
    for batch in batches:
        cols = batch.to_pydict()
        part = cols["part"][0] if len(batch) else part
        ids, n, starts = cols["conv_id"], len(batch), [0]
        starts += [i for i in range(1, n) if ids[i] != ids[i - 1] or i - starts[-1] >= PIECE_ROWS]
        rows = []
        for a, b in zip(starts, [*starts[1:], n]):
            if a == b:
                continue
            faults = cols["fault"][a:b]
            codes = [USELESS if f in ("blank", "duplicate") else CUT_OFF if f else SOUND for f in faults]
            turns = "".join((r[:1] or " ") + c for r, c in zip(cols["role"][a:b], codes))
            rows.append({"conv_id": ids[a], "piece": (part << 32) + number, "role": cols["role"][a:b], "text": cols["text"][a:b],
                         "faults": [faults.count(k) for k in ("blank", "duplicate", "truncated")], "turns": turns,
                         "parses": [[{"top": to, "cost": c, "edits": e} for to, (c, e) in parse(turns, top).items()] for top in range(4)]})
            number += 1
        yield pa.RecordBatch.from_pylist(rows, schema=PIECES)


_STACK = pa.struct([("top", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
PIECES = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("role", pa.list_(pa.string())), ("text", pa.list_(pa.string())),
                    ("faults", pa.list_(pa.int64())), ("turns", pa.string()), ("parses", pa.list_(pa.list_(_STACK)))])
PIECES_SQL = ("conv_id long, piece long, role array<string>, text array<string>, faults array<long>, turns string, "
              "parses array<array<struct<top:int,cost:long,edits:string>>>")


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            cost, path = join_pieces([[{s["top"]: (s["cost"], s["edits"]) for s in stacks} for stacks in p["parses"]] for p in row["pieces"]])
            rows.append({"conv_id": row["conv_id"], "cost": cost,
                         "path": [{"piece": p["piece"], "top": top, "edits": edits} for p, (top, edits) in zip(row["pieces"], path)]})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("path", pa.list_(pa.struct(
            [("piece", pa.int64()), ("top", pa.int32()), ("edits", pa.string())])))]))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"conv_id": r["conv_id"], "piece": r["piece"], "turns": [
            {"role": role, "text": text} for role, text in apply_edits(list(zip(r["role"], r["text"])), r["edits"], r["top"])]} for r in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("turns", pa.list_(pa.struct(
            [("role", pa.string()), ("text", pa.string())])))]))


def repair(conversations: DataFrame, **columns: str) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations and a report on what was wrong.

    The first table has (conv_id, piece, turns): the repaired (role, text) turns of each
    conversation in pieces of at most some thousands, in order of ``piece``; the second one
    row per conversation: conv_id, blank, duplicate, truncated (turns by their first fault,
    see ``turn_faults``), illegal (neighbours that may not follow each other), cost, and
    audit, the edits in order: K(eep), R(erole), D(elete), I(nsert).  Equal costs go to the
    audit that sorts first.  Roles count by their initial.  Turns without a conversation id
    form one conversation; other columns are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranged = turn_faults(conversations, **columns).repartitionByRange(*order).sortWithinPartitions(*order)
    pieces = stored(ranged.select("conv_id", "role", "text", "fault", F.spark_partition_id().alias("part")).mapInArrow(_pieces, PIECES_SQL), "turn-pieces")
    small = F.struct("piece", "parses", "faults", "turns")
    told = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(small)).alias("pieces"))
    path = "path array<struct<piece:long,top:int,edits:string>>"
    parsed = stored(told.select("conv_id", F.transform("pieces", lambda p: F.struct(p["piece"].alias("piece"), p["parses"].alias("parses"))).alias("pieces"))
                    .mapInArrow(_join, f"conv_id long, cost long, {path}"), "turn-parses")
    steps = parsed.select(F.inline("path"))
    fixed = pieces.select("conv_id", "piece", "role", "text").join(steps, "piece").mapInArrow(
        _apply, "conv_id long, piece long, turns array<struct<role:string,text:string>>")
    initials = F.array_join(F.transform("pieces", lambda p: F.regexp_replace(p["turns"], "(?s)(.).", "$1")), "")

    def turns_with(fault: int) -> Column:
        return F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["faults"][fault])

    faults = [turns_with(i).alias(k) for i, k in enumerate(("blank", "duplicate", "truncated"))]
    report = told.select("conv_id", *faults, illegal_pairs(initials).alias("illegal")).alias("t").join(
        parsed.alias("p"), F.col("t.conv_id").eqNullSafe(F.col("p.conv_id"))).select(
        "t.*", "cost", F.array_join("path.edits", "").alias("audit"))
    return fixed, report


def turn_gaps(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """(conv_id, gaps): numbers missing between each conversation's first and last turn."""
    numbers = conversations.select(F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").alias("turn"))
    return numbers.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))


def illegal_pairs(initials: Column) -> Column:
    """Neighbours in a text of role initials other than su, ua and au."""
    pairs = F.greatest(F.length(initials) - 1, F.lit(0))
    return (pairs - F.regexp_count(initials, F.lit("(?:s(?=u))|(?:u(?=a))|(?:a(?=u))"))).cast("long")

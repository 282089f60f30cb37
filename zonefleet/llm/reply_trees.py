"""Format reply trees as chat transcripts, one per chosen root-to-leaf path.

Paths are enumerated by self-joins that double their reach: first every message
learns its ancestors 1, 2, 4 ... steps up, then each leaf's path is completed
with the largest jumps first, so a thread of n messages takes about 2 log2(n)
joins on message ids.  Texts are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"
TURN_END = END + "\n"


def escape(text: Column) -> Column:
    """Break every control string in ``text``: each ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def escape_role(role: Column) -> Column:
    """As ``escape``; a line break, which would end the role, becomes ``<|n``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n"), F.lit("\n")))


def leaf_paths(nodes: DataFrame) -> DataFrame:
    """(tree, leaf, up, node): every message on each leaf's way to the root, ``up`` steps above it.

    ``nodes`` has (tree, node, parent); a null parent marks a root.
    """
    jumps = [stored(nodes.where(F.col("parent").isNotNull()).select("tree", "node", "parent"), "reply-jumps")]
    while not jumps[-1].isEmpty():
        last = jumps[-1]
        onward = last.select("tree", F.col("node").alias("parent"), F.col("parent").alias("_top"))
        jumps.append(stored(last.join(onward, ["tree", "parent"]).select("tree", "node", F.col("_top").alias("parent")), "reply-jumps"))
    leaves = nodes.select("tree", "node").join(jumps[0].select("tree", F.col("parent").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), F.lit(0).alias("up"), "node")
    for k in reversed(range(len(jumps) - 1)):
        above = paths.join(jumps[k], ["tree", "node"]).select("tree", "leaf", (F.col("up") + 2**k).alias("up"), F.col("parent").alias("node"))
        paths = stored(paths.unionByName(above), "reply-paths")
    return paths


def format_paths(messages: DataFrame, per_tree: int = 1, loss_role: str = "assistant") -> DataFrame:
    """Format the best ``per_tree`` root-to-leaf paths of each tree as conversations.

    ``messages`` has tree (not null), node (unique in its tree), parent (null for a
    root), role, text and score; null roles and texts count as empty, null scores as
    0.  Paths rank by the sum of their scores, ties by the smaller leaf.  Columns:
    tree, leaf, formatted, and loss_spans, the code points (start, end exclusive) of
    each text said in ``loss_role``.  A transcript is one value, so one path must fit
    in memory.
    """
    nodes = messages.select("tree", "node", "parent")
    paths = leaf_paths(nodes)
    told = paths.join(messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                                      F.coalesce("text", F.lit("")).alias("text"),
                                      F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), ["tree", "node"])
    rank = Window.partitionBy("tree").orderBy(F.desc("total"), "leaf")
    chosen = (paths.join(messages.select("tree", "node", F.coalesce("score", F.lit(0.0)).cast("double").alias("score")), ["tree", "node"])
              .groupBy("tree", "leaf").agg(F.sum("score").alias("total"))
              .withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= per_tree).select("tree", "leaf"))
    head = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    turn = F.struct((-F.col("up")).alias("at"), head.alias("head"), escape(F.col("text")).alias("body"),
                    (F.col("role") == loss_role).alias("loss"))
    joined = (told.join(chosen, ["tree", "leaf"]).groupBy("tree", "leaf")
              .agg(F.array_sort(F.collect_list(turn)).alias("turns")))
    sizes = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def advance(state, t):
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        spans = F.when(t["loss"], F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(state["spans"])
        return F.struct((end + len(TURN_END)).alias("at"), spans.alias("spans"))

    return joined.select(
        "tree", "leaf",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.aggregate("turns", sizes, advance, lambda s: s["spans"]).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a transcript, unescaped."""
    turns = F.slice(F.split(formatted, r"<\|im_end\|>\n", -1), F.lit(1), F.size(F.split(formatted, r"<\|im_end\|>\n", -1)) - 1)
    body = F.transform(turns, lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t)))
    return F.transform(body, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.length(F.substring_index(t, "\n", 1)) + 2, F.length(t))).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without a gap."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def threads(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn") -> DataFrame:
    """A flat table of turns as reply trees: each turn answers the one before it.

    Turns are ordered by number, then role and text, so repeated turns keep a fixed
    order; a null conversation id is a conversation of its own.
    """
    tree = F.struct(F.col(conv_id).isNull().alias("unnamed"), F.coalesce(F.col(conv_id).cast("long"), F.lit(0)).alias("id"))
    order = Window.partitionBy("tree").orderBy("_turn", "role", "text")
    rows = conversations.select(tree.alias("tree"), F.col(turn).alias("_turn"), "role", "text")
    numbered = rows.withColumn("node", F.row_number().over(order))
    return numbered.select("tree", "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), "role", "text", F.lit(1.0).alias("score"))

"""Graph algorithms over small edge tables, written as iterated Spark joins.

Every iteration is a join and an aggregate; the running state is checkpointed
to the shared folder after each iteration, which keeps plans short and makes
a lost executor cost one iteration, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.config import cut_lineage


SHALLOW = 2  # rounds that most graphs are done in


def undirected(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Both directions of each edge as (src, dst)."""
    return edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).unionByName(
        edges.select(F.col(b).alias("src"), F.col(a).alias("dst"))
    ).distinct()


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node id reachable from each node.

    Most graphs are shallow, so the first rounds only pass targets on to neighbours, with one
    join each.  Every node points to a smaller one or to itself.  In later rounds a node, and the one
    it points to, take the smallest target among their neighbours' if that is smaller than
    their own, and every node skips to its target's target.  So paths shrink by about half
    a round, and a chain takes as many rounds as its length has binary digits.  ``edges``
    has both directions (src, dst).
    """
    labels = cut_lineage(nodes.select(F.col(node).alias("node"), F.col(node).alias("component")))
    for done in count():
        near = edges.join(labels.select(F.col("node").alias("src"), F.col("component").alias("_near")), "src")
        if done < SHALLOW:
            offers = near.select(F.col("dst").alias("node"), F.col("_near").alias("component"))
        else:
            near = near.join(labels.select(F.col("node").alias("dst"), F.col("component").alias("_own")), "dst").where("_near < _own")
            offers = near.select(F.explode(F.array("dst", "_own")).alias("node"), F.col("_near").alias("component"))
            offers = offers.unionByName(labels.select("node", F.col("component").alias("_next")).join(
                labels.select(F.col("node").alias("_next"), "component"), "_next").select("node", "component"))
        updated = cut_lineage(labels.unionByName(offers).groupBy("node").agg(F.min("component").alias("component")))
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "node").where(
            F.col("component") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if not changed:
            return labels


def hop_distances(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """(src, dst, hops) for every ordered pair of distinct connected nodes.

    Breadth-first search from all sources at once: the frontier of round k
    holds the pairs first reached with k hops.
    """
    visited = cut_lineage(nodes.select(F.col(node).alias("src"), F.col(node).alias("dst"),
                                       F.lit(0).alias("hops")))
    frontier = visited
    for k in count(1):
        reached = (
            frontier.select("src", F.col("dst").alias("mid"))
            .join(edges.select(F.col("src").alias("mid"), "dst"), "mid")
            .select("src", "dst").distinct()
            .join(visited.select("src", "dst"), ["src", "dst"], "left_anti")
            .withColumn("hops", F.lit(k))
        )
        frontier = cut_lineage(reached)
        if frontier.limit(1).count() == 0:
            break
        visited = cut_lineage(visited.unionByName(frontier))
    return visited.where(F.col("hops") > 0)


def pagerank(edges: DataFrame, src: str, dst: str, weight: str,
             damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """(node, rank) for the weighted directed graph, as the fixed point of

        rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + sum_{u dangling} rank(u)/N)

    The Google matrix G (N x N, dense) is squared until its rows agree within
    ``tolerance``: then every start leads to the same ranks.  Nodes are the ids in any edge.
    """
    ids = edges.select(F.col(src).alias("id")).union(edges.select(F.col(dst).alias("id"))).distinct()
    numbered = cut_lineage(ids.withColumn("i", F.row_number().over(Window.orderBy("id")) - 1))
    n = numbered.count()
    if n == 0:
        return numbered.select(F.col("id").alias("node"), F.lit(0.0).alias("rank")).limit(0)
    idx = numbered.select("id", "i")
    w = (edges.groupBy(F.col(src).alias("u_id"), F.col(dst).alias("v_id")).agg(F.sum(weight).alias("w"))
         .join(idx.withColumnRenamed("id", "u_id").withColumnRenamed("i", "u"), "u_id")
         .join(idx.withColumnRenamed("id", "v_id").withColumnRenamed("i", "v"), "v_id"))
    out = w.groupBy("u").agg(F.sum("w").alias("out"))
    link = w.join(out, "u").select("u", "v", (F.lit(damping) * F.col("w") / F.col("out")).alias("p"))
    dangling = F.col("out").isNull()
    # Dense rows: teleport for every (u, v), plus the link or dangling share.
    dense = (
        idx.select(F.col("i").alias("u")).join(out, "u", "left")
        .select("u", dangling.alias("_dangling"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("v"))
        .join(link, ["u", "v"], "left")
        .select("u", "v", (
            F.lit((1 - damping) / n)
            + F.when(F.col("_dangling"), F.lit(damping / n)).otherwise(F.coalesce(F.col("p"), F.lit(0.0)))
        ).alias("g"))
    )
    g = cut_lineage(dense)
    while g.groupBy("v").agg((F.max("g") - F.min("g")).alias("spread")).where(F.col("spread") > tolerance).limit(1).count():
        left = g.select("u", F.col("v").alias("m"), F.col("g").alias("g1"))
        right = g.select(F.col("u").alias("m"), "v", F.col("g").alias("g2"))
        g = cut_lineage(left.join(right, "m").groupBy("u", "v").agg(F.sum(F.col("g1") * F.col("g2")).alias("g")))
    rank = g.groupBy("v").agg((F.sum("g") / F.lit(float(n))).alias("rank"))
    total = rank.select(F.sum("rank")).scalar()
    return rank.join(idx.withColumnRenamed("i", "v"), "v").select(
        F.col("id").alias("node"), (F.col("rank") / total).alias("rank")
    )

"""Exact top-k search by inner product over integer vectors.

Vectors are packed into tiles of a few thousand rows.  Each tile of queries
meets each tile of candidates in one matrix product, which keeps the best k per
query; the partial lists are merged per query, in each task before the shuffle
and after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.llm.common import stored

TILE_ROWS = 4096
TILE = pa.schema([("ids", pa.binary()), ("queries", pa.binary()), ("dim", pa.int32()), ("vectors", pa.binary())])
LEAST = np.iinfo("i8").min


def _pack(scale: float):
    """Pack (id, vector, is_query) rows into tiles of vectors of one length."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(np.asarray(batch.column(1).offsets))
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                for part in np.split(at, range(TILE_ROWS, len(at), TILE_ROWS)):
                    some = batch.take(pa.array(part))
                    whole = np.floor(scale * np.asarray(some.column(1).flatten(), "f8"))
                    yield pa.RecordBatch.from_pylist([{
                        "ids": np.asarray(some.column(0), "<i8").tobytes(),
                        "queries": np.asarray(some.column(2).cast(pa.int8())).tobytes(),
                        "dim": int(dim), "vectors": whole.astype("<f8").tobytes()}], schema=TILE)

    return pack


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of rows: in floating point while sums stay exact, else in
    whole numbers, held to the range of a long."""
    bound = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    if bound < 2**24:
        return (a.astype("f4") @ b.astype("f4").T).astype("i8")
    if bound < 2**53:
        return (a @ b.T).astype("i8")
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LEAST + 1, -(LEAST + 1)).astype("i8")


def best_of_tile(score: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, candidate) positions of each query's k best; ``own`` holds the query's own column or -1."""
    score = score.copy()
    mine = np.flatnonzero(own >= 0)
    score[mine, own[mine]] = LEAST
    least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k] if len(ids) > k else np.full(len(score), LEAST)
    q, c = np.nonzero((score >= least[:, None]) & (score > LEAST))
    order = np.lexsort((ids[c], -score[q, c], q))
    q, c = q[order], c[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], c[rank < k]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, dim = np.frombuffer(row["ids"], "<i8"), row["dim"]
                q_all, at = np.frombuffer(row["q_ids"], "<i8"), np.flatnonzero(np.frombuffer(row["queries"], "i1"))
                score = exact_products(np.frombuffer(row["q_vectors"], "<f8").reshape(len(q_all), dim),
                                       np.frombuffer(row["vectors"], "<f8").reshape(len(ids), dim))
                own = at if row["q_tile"] == row["tile"] else np.full(len(q_all), -1)
                q, c = best_of_tile(score, ids, own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(q), row["q_tile"])), pa.array(q), pa.array(q_all[q]), pa.array(ids[c]), pa.array(score[q, c])],
                    names=["q_tile", "q", "query_id", "vec_id", "score"])

    return search


def _queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The query rows of each tile."""
    for batch in batches:
        for row in batch.to_pylist():
            ids, at = np.frombuffer(row["ids"], "<i8"), np.flatnonzero(np.frombuffer(row["queries"], "i1"))
            if len(at):
                vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), row["dim"])[at]
                yield pa.RecordBatch.from_pylist([{"q_tile": row["tile"], "q_ids": ids[at].tobytes(), "dim": row["dim"], "q_vectors": vectors.tobytes()}],
                                                 schema=pa.schema([("q_tile", pa.int64()), ("q_ids", pa.binary()), ("dim", pa.int32()), ("q_vectors", pa.binary())]))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
          vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself excluded.

    Components become floor(scale * x).  Rows whose vector is null or holds a null
    or non-finite component, and rows without an id, take no part.  Vectors are
    compared with those of their own length.  Ties go to the smaller id; a query
    with fewer candidates than ``k`` returns them all.  Repeated rows count as rows
    of their own.  Columns: query_id, rank (from 1), vec_id, score.
    """
    v = F.col(embedding).cast("array<double>")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.where(F.col(vec_id).isNotNull() & v.isNotNull() & sound).select(
        F.col(vec_id).cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    tiles = stored(rows.mapInArrow(_pack(scale), "ids binary, queries binary, dim int, vectors binary")
                   .withColumn("tile", F.monotonically_increasing_id()), "topk-tiles")
    queries = tiles.mapInArrow(_queries, "q_tile long, q_ids binary, dim int, q_vectors binary")
    # Every group of candidate tiles gets every query tile, so the products spread over all tasks.
    groups = max(1, tiles.count())
    dealt = queries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    held = tiles.withColumn("part", F.pmod(F.xxhash64("tile"), F.lit(groups)).cast("int"))
    hits = held.join(dealt, ["part", "dim"]).select(
        "q_tile", "q_ids", "q_vectors", "tile", "ids", "queries", "dim", "vectors"
    ).mapInArrow(_search(k), "q_tile long, q long, query_id long, vec_id long, score long")
    best = Window.partitionBy("q_tile", "q", "query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

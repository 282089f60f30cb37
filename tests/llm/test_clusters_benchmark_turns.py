"""Clustering, benchmark search and turn repair against plain models, on small made-up rows."""

from __future__ import annotations

import random
import re
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zonefleet.llm import centroids, decontamination, jobs, turn_repair
from tests.llm import models


def model_clusters(rows, k, rounds, dim):
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if v is not None and len(v) == dim and all(x is not None and np.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: models.sha(f"1:{r[0]}"))[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        held = {}
        for _, v in kept:
            held.setdefault(near(v)[1], []).append(v)
        centres = [[sum(x) // len(held[n]) for x in zip(*held[n])] if n in held else c for n, c in enumerate(centres)]
    return {i: near(v)[::-1] for i, v in kept}, centres


@pytest.mark.parametrize("k, spread", [(1, 1.0), (5, 0.2), (16, 3.0)])
def test_clusters_match_model(spark, k, spread):
    rng = np.random.default_rng(k)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + spread * rng.normal(size=8)).tolist()) for i in range(300)]
    rows += [(400, rows[0][1]), (401, rows[0][1]), (402, None), (403, [float("nan")] * 8), (404, [1.0]), (405, [None] + [0.0] * 7), (406, [float("inf")] * 8), (407, [0.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(5)
    got = centroids.cluster_vectors(df, k=k, dim=8).collect()
    want, ends = model_clusters(rows, k, 3, 8)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    assert all(r.centroid == ends[r.cluster] and r.inertia == sum(d for _, d in want.values()) for r in got)
    assert all(r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster) for r in got)


def test_bounds_hold_and_leave_out_centroids():
    rng = np.random.default_rng(8)
    centres = rng.integers(-60, 60, (12, 64))
    vectors = centres[rng.integers(0, 12, 500)] + rng.integers(-5, 6, (500, 64))
    simplex = centroids.Simplex.of(centres.astype("f8"))
    near = centroids.possible(simplex.apexes(vectors.astype("f8")), simplex.apexes(centres.astype("f8")))
    distance = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert near[distance == distance.min(axis=1, keepdims=True)].all()
    assert near.mean() < 0.2


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert centroids.cluster_vectors(none).collect() == []
    same = spark.createDataFrame([(1, [2.0, 2.0]), (None, [2.0, 2.0]), (1, [2.0, 2.0])], none.schema)
    assert [(r.cluster, r.distance, r.inertia) for r in centroids.cluster_vectors(same, dim=2).collect()] == [(0, 0, 0)] * 3


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def benchmark_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def model_contamination(texts, items, size=10):
    out = {}
    for d, text in texts.items():
        words, hit, found = benchmark_words(text), set(), set()
        for i, item in items:
            w = benchmark_words(item)
            n = min(size, len(w))
            windows = {tuple(w[a:a + n]) for a in range(len(w) - n + 1)} if w else set()
            for a in range(len(words) - n + 1) if w else ():
                if tuple(words[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    found.add(str(i))
        out[d] = (len(words), len(hit), len(found), models.sha(",".join(sorted(found))), bool(hit))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    fresh = lambda n: " ".join("".join(rng.choice("abé1") for _ in range(rng.randint(1, 3))) for _ in range(n))
    items = [(i, fresh(rng.randint(5, 40))) for i in range(12)] + [(2, "only three words"), (77, "a a a a a a a a a a a a"), (78, ""), (79, None), (80, "... --"), (10, "Ü-x")]
    items.append((90, items[0][1]))
    pieces = [t for _, t in items if t]
    texts = [f"{fresh(30)} {rng.choice(pieces).upper()}, {fresh(9)}; {rng.choice(pieces)[5:]}" for _ in range(40)]
    texts += [None, "", " .", "a " * 50, "three only three words", fresh(300), pieces[0], pieces[0], " ".join(pieces[0].split()[:9])]
    return dict(enumerate(texts)), items


@pytest.mark.parametrize("shard, block", [(1 << 22, 1 << 25), (200, 300)])
def test_contamination_matches_model(spark, corpus, monkeypatch, shard, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    texts, items = corpus
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, n_words int").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.benchmark_matches(docs, bench, keep=["doc_id"]).collect()
    got = {r.doc.doc_id: (r.n_words, r.n_hit, len({m.item_id for m in r.matches}), models.sha(",".join(sorted({m.item_id for m in r.matches}))), r.n_hit > 0) for r in found}
    want = model_contamination(texts, items)
    assert got == want and 0 < sum(v[4] for v in want.values()) < len(want)
    clean = decontamination.without_benchmark(docs, bench).collect()
    assert {(r.doc_id, r.text, r.n_words) for r in clean} == {(d, t, 1) for d, t in texts.items() if not want[d][4]}


def test_small_shards_find_the_same(corpus):
    texts, items = corpus
    passages = decontamination.Passages.of([(str(i), t) for i, t in items], 10)
    data, offsets = decontamination.byte_view(pa.array(list(texts.values())))
    hashes, at = decontamination.word_hashes(data, offsets)
    whole = set(zip(*map(list, decontamination.match_shard(hashes, at, passages))))
    apart = set()
    for i in range(len(texts)):
        _, item, start, end = decontamination.match_shard(hashes[at[i]:at[i + 1]], np.array([0, at[i + 1] - at[i]]), passages)
        apart |= {(i, *m) for m in zip(item, start, end)}
    assert whole == apart


def test_no_documents_or_no_benchmark(spark, corpus):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.doc.doc_id, r.n_words, r.n_hit, r.matches) for r in decontamination.benchmark_matches(docs, none).collect()] == [(1, 2, 0, []), (2, 0, 0, [])]
    assert decontamination.benchmark_matches(docs.limit(0), docs.toDF("item_id", "text")).count() == 0


def cheapest(turns):
    """(cost, edits, roles) by a search over all edits in order of cost, then text."""
    legal = re.compile("(s?(ua)+)?")
    partial = re.compile("(s?(ua)*u?)?")
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heappop(queue)
        if at == len(turns) and legal.fullmatch(roles):
            return min([(cost, edits, roles), *[(c, e, r) for c, e, a, r in queue if c == cost and a == len(turns) and legal.fullmatch(r)]])
        steps = [(3, "I", at, roles + r) for r in "ua"]
        if at < len(turns):
            role, kind = turns[at]
            steps.append((4, "D", at + 1, roles))
            if kind != "x":
                more = 3 if kind == "~" else 0
                steps += [(more, "K", at + 1, roles + role), *((3 + more, "R", at + 1, roles + r) for r in "ua")]
        for price, edit, to, r in steps:
            if partial.fullmatch(r):
                heappush(queue, (cost + price, edits + edit, to, r))


def test_repairs_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(150):
        turns = [(rng.choice("uuaas "), rng.choice("...~x")) for _ in range(rng.randint(0, 5))]
        cut = rng.randint(0, len(turns))
        pieces = ["".join(r + k for r, k in part) for part in (turns[:cut], turns[cut:])]
        cost, path = turn_repair.join_pieces([[turn_repair.parse(p, top) for top in range(4)] for p in pieces])
        want_cost, want_edits, roles = cheapest(turns)
        assert (cost, "".join(e for _, e in path)) == (want_cost, want_edits)
        texts = [(role, "") for role, _ in turns]
        left = [turn_repair.apply_edits(texts[a:b], e, top) for (a, b), (top, e) in zip(((0, cut), (cut, len(turns))), path)]
        assert "".join(r[:1] for part in left for r, _ in part) == roles


@pytest.mark.parametrize("piece_rows", [2, 4096])
def test_conversations_are_repaired(spark, monkeypatch, piece_rows):
    # Made-up chats.
    monkeypatch.setattr(turn_repair, "PIECE_ROWS", piece_rows)
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (3, "assistant", "Hello"), (4, "assistant", " \n")],
        3: [(None, "assistant", "First."), (5, None, "x."), (7, "user", None)],
        4: [(1, "user", "")],
    }
    rows = [(c, *turn, "extra") for c, turns in chats.items() for turn in turns]
    told = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in jobs.repaired_conversations(told).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", models.sha("system:Be kind.\nuser:Hi?\nassistant:Hello."))
    assert got[2] == (2, 1, 1, 1, 2, 11, "KDKD", models.sha("user:Hi?\nassistant:Hello"))
    assert got[3] == (1, 1, 0, 0, 2, 10, "RRD", models.sha("user:First.\nassistant:x."))
    assert got[4] == (0, 1, 0, 0, 0, 4, "D", models.sha(""))


def test_no_conversations(spark):
    assert jobs.repaired_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

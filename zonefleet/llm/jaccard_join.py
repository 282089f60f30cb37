"""Link documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

Candidates come from PartEnum signatures.  Sets of one band of sizes differ by at
most k shingles if they are similar.  The shingle domain is cut into parts, so many
that some part holds at most ``slack`` of the differences; each part is cut into
sub-parts, and every choice of all but ``slack`` of them gives a signature.  Similar
sets share at least a number of signatures that follows from their sizes, which
leaves out sets that only share a passage.  Candidates are verified on the sets.

Equal sets are one class from the start.  Every class is first compared with one
leader of its groups, and only groups whose classes are still apart go on: small ones
as pairs, crowded ones in blocks.  A block multiplies its sets as 0/1 matrices and
returns at most one row per class, never the pairs.

Shingles of one set are told apart by 32 bits of their hash, so a set of 300 has
two alike about once in 100,000 documents; sizes come from 44 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonefleet.llm.common import drop_models, return_memory, returning_memory, stored, stored_for_now
from zonefleet.llm.windows import _byte_values, byte_view, chunks, mix, run_hashes, words
from zonefleet.operators.graph import connected_components, undirected

SHINGLE = 5
BUCKETS_PER_MILLION = 256
CROWDED = 32  # classes with one signature, above which they are compared in blocks
BLOCK_SHINGLES = 300_000
BLOCK_SETS = 2_000
TILE = 512  # rows of a block's matrix that are worked on at once
CHUNK = 1 << 18  # bytes of text that are worked on at once
SMALL = 40  # sets up to this size tolerate no difference in a part

_LOWER = np.arange(256, dtype="u1")
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text and shingle hash in one number, sorted and distinct; size of each text's set)."""
    data = _LOWER[data]
    start, end, first = words(data, offsets)
    word = run_hashes(_byte_values()[data], start, end)
    count = np.diff(first)
    runs = np.where(count > 0, np.maximum(count - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(count)), runs)
    at = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + first[:-1][text]
    hashes = run_hashes(word, at, np.minimum(at + SHINGLE, first[1:][text]))
    keys = np.unique(text.astype("u8") << np.uint64(44) | hashes >> np.uint64(20))
    return keys, np.bincount((keys >> np.uint64(44)).astype("i8"), minlength=len(count))


SETS = "doc_id long, size long, class long, least long, shingles binary"


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set as sorted 32-bit hashes; equal sets of a task are written once."""
    seen: set[int] = set()
    for batch in batches:
        data, offsets = byte_view(batch.column(1))
        for a, b in chunks(offsets, CHUNK):
            keys, sizes = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            keys &= np.uint64((1 << 44) - 1)
            ends = np.cumsum(sizes)
            classes = run_hashes(mix(keys), ends - sizes, ends).view("i8")
            held, short = [], (keys >> np.uint64(12)).astype("u4")
            for name, low, high in zip(classes.tolist(), (ends - sizes).tolist(), ends.tolist()):
                held.append(None if name in seen or low == high else short[low:high].tobytes())
                seen.add(name)
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(sizes), pa.array(classes), pa.array(least_shared(sizes)), pa.array(held, pa.binary())],
                                             names=["doc_id", "size", "class", "least", "shingles"])


def band_edges(largest: int) -> np.ndarray:
    """Sizes at which bands start, each a quarter above the one before."""
    edges = [1]
    while edges[-1] <= 2 * largest + 2:
        edges.append(max(edges[-1] + 1, edges[-1] * 5 // 4))
    return np.array(edges)


def scheme(end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(slack, parts, empty choices a set may leave unsigned) for bands of sizes below ``end``."""
    differ = 2 * (end - 1) // 9
    slack = (end > SMALL).astype("i8")
    spoilt = differ // (slack + 1)
    parts = spoilt + 1 + slack * (2 + spoilt // 16)
    return slack, parts, slack * (2 + parts // 16)


def least_shared(sizes: np.ndarray) -> np.ndarray:
    """How many signatures a set of each size shares with any similar, different set, at least."""
    edges = band_edges(int(sizes.max(initial=1)))
    own = np.searchsorted(edges, sizes, side="right") - 1
    least = np.full(len(sizes), 1 << 40)
    for ahead in (0, 1, 2):
        band = np.maximum(own + ahead, 0)
        joins = (ahead == 0) | (4 * edges[band] <= 5 * sizes)
        slack, parts, unsigned = scheme(edges[band + 1])
        differ = (sizes + np.minimum(edges[band + 1] - 1, 5 * sizes // 4)) // 9
        # Of three choices in a part, one difference spoils two and a second one the third.
        shared = np.where(slack == 0, parts - differ, np.where(differ <= parts, 3 * parts - 2 * differ, 2 * parts - differ))
        least = np.where(joins, np.minimum(least, shared - unsigned), least)
    return np.maximum(least, 1)


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(signature, set) for sets of sorted 32-bit hashes laid end to end.

    A band is named by its larger set, so a set signs in its own band and in those whose
    smallest size is at most a quarter above its own.  An empty choice of sub-parts,
    which many sets have, signs only for sets that have more than a few of them.
    """
    edges = band_edges(int(sizes.max(initial=1)))
    own = np.searchsorted(edges, sizes, side="right") - 1
    found = []
    total = np.append(np.uint64(0), np.cumsum(mix(hashes.astype("u8")), dtype="u8"))
    ends = np.cumsum(sizes)
    for ahead in (0, 1, 2):
        band = own + ahead
        joins = (sizes > 0) & ((ahead == 0) | (4 * edges[band] <= 5 * sizes))
        for slack, subs in ((0, 1), (1, 3)):
            some = np.flatnonzero(joins & ((edges[band + 1] > SMALL) == bool(slack)))
            if not len(some):
                continue
            _, parts, unsigned = scheme(edges[band[some] + 1])
            cells = parts * subs
            size = sizes[some]
            base = np.cumsum(cells) - cells
            owner = np.repeat(np.arange(len(some)), size)
            at = np.repeat(ends[some] - np.cumsum(size), size) + np.arange(size.sum())
            # Hashes are sorted, and so are their cells: sums over a cell are differences of running sums.
            cell = hashes[at].astype("u8") * cells[owner].astype("u8") >> np.uint64(32)
            filled = np.bincount(base[owner] + cell.astype("i8"), minlength=cells.sum())
            of = np.repeat(np.arange(len(some)), cells)
            high = np.cumsum(filled) - np.repeat(np.cumsum(size) - size, cells) + np.repeat(ends[some] - size, cells)
            value = (total[high] - total[high - filled]).reshape(-1, subs)
            filled, of = filled.reshape(-1, subs), of.reshape(-1, subs)[:, 0]
            part = np.arange(len(of)) - (base // subs)[of]
            empty = np.stack([filled[:, list(c)].sum(axis=1) == 0 for c in combinations(range(subs), subs - slack)], axis=1)
            keeps_empty = np.bincount(of, weights=empty.sum(axis=1), minlength=len(some)) > unsigned
            for k, chosen in enumerate(combinations(range(subs), subs - slack)):
                name = mix((band[some][of].astype("u8") << np.uint64(40)) + (part.astype("u8") << np.uint64(2)) + np.uint64(k))
                signed = ~empty[:, k] | keeps_empty[of]
                found.append((mix(value[:, list(chosen)].sum(axis=1, dtype="u8") ^ name)[signed], some[of][signed]))
    if not found:
        return np.zeros(0, "u8"), np.zeros(0, "i8")
    return tuple(np.concatenate(x) for x in zip(*found))


def _sign(buckets: int):
    """Signatures of each task's sets, packed by bucket."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, (data, offsets) = np.asarray(batch.column(0)), byte_view(batch.column(1))
            for a, b in chunks(offsets, 1 << 20):
                signature, owner = signatures(np.frombuffer(data[offsets[a]:offsets[b]].tobytes(), "u4"), np.diff(offsets[a:b + 1]) // 4)
                bucket = np.mod(signature, np.uint64(buckets)).astype("i4")
                order = np.lexsort((owner, bucket))
                bucket, signature, owner = bucket[order], (signature[order] >> np.uint64(32)).astype("u4"), classes[a:b][owner[order]]
                cuts = np.flatnonzero(np.diff(bucket)) + 1
                starts = np.append(0, cuts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[starts[:len(bucket)]]), pa.array([x.tobytes() for x in np.split(signature, cuts)][:len(bucket)], pa.binary()),
                    pa.array([x.tobytes() for x in np.split(owner, cuts)][:len(bucket)], pa.binary())], names=["bucket", "signatures", "classes"])

    return sign


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Classes with one signature, each list of classes once per bucket.  Rows come sorted by bucket."""
    def rows():
        for batch in batches:
            for bucket, signature, classes in zip(*batch.columns):
                yield bucket.as_py(), np.frombuffer(signature.as_buffer(), "u4"), np.frombuffer(classes.as_buffer(), "i8")

    for _, held in groupby(rows(), key=lambda r: r[0]):
        _, signature, classes = (np.concatenate(x) if i else x for i, x in enumerate(zip(*held)))
        order = np.lexsort((classes, signature))
        signature, classes = signature[order], classes[order]
        new = np.ones(len(order), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (classes[1:] != classes[:-1])
        signature, classes = signature[new], classes[new]
        start = np.flatnonzero(np.append(True, signature[1:] != signature[:-1]))
        end = np.append(start[1:], len(signature))
        many = end - start > 1
        start, end = start[many], end[many]
        if len(start):
            _, once, times = np.unique(run_hashes(mix(classes.view("u8")), start, end), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([classes[start[i]:end[i]] for i in once], pa.list_(pa.int64())), pa.array(times)], names=["classes", "times"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = np.zeros(len(batch), bool)
        for i, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
            a, b = np.frombuffer(a.as_buffer(), "u4"), np.frombuffer(b.as_buffer(), "u4")
            if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)):
                both = np.sort(np.concatenate([a, b]))
                shared = np.count_nonzero(both[1:] == both[:-1])
                linked[i] = 100 * shared >= 80 * (len(a) + len(b) - shared)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(linked))


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one that links of similar sets reach from it."""
    size = np.array([len(s) for s in sets], "i4")
    _, value, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, common = np.repeat(np.arange(len(sets)), size), times > 1
    column, owner = (np.cumsum(common) - 1)[value[common[value]]], owner[common[value]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    similar = np.empty((len(sets), len(sets)), bool)
    has = np.empty((len(sets), 1024), "f4")
    for top in range(0, len(sets), TILE):
        rows = slice(top, top + TILE)
        both = np.zeros((len(size[rows]), len(sets)), "f4")
        for low in range(0, common.sum(), has.shape[1]):
            a, b = np.searchsorted(column, [low, low + has.shape[1]])
            has[:] = 0
            has[owner[a:b], column[a:b] - low] = 1
            both += has[rows] @ has.T
        similar[rows] = 9 * both.astype("i4") >= 4 * (size[rows, None] + size)  # 100 * shared >= 80 * union
    label = np.full(len(sets), -1)
    for first in range(len(sets)):
        reached = np.array([first]) if label[first] < 0 else np.zeros(0, "i8")
        while len(reached):
            label[reached] = first
            reached = np.flatnonzero(similar[reached].any(axis=0) & (label < 0))
    return label


def _compare_block(block: pa.Table) -> pa.Table:
    drop_models()
    classes = np.asarray(block.column("class").combine_chunks())
    first = linked([np.frombuffer(s.as_buffer(), "u4") for s in block.column("shingles")])
    moved = first != np.arange(len(first))
    return_memory()
    return pa.table({"a": classes[first[moved]], "b": classes[moved]})


def _compare_crowds(crowded: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): classes of ``crowded`` (group, class) that links of similar sets connect.

    Groups with a class in common make a crowd.  A crowd is cut by size into bands, a
    band into blocks, and every two blocks of the same or adjacent bands meet in one task.
    """
    low = crowded.join(crowded.groupBy("group").agg(F.min("class").alias("low")), "group")
    low = stored(low.select("class", "low").distinct(), "jaccard-lows")
    # A class keeps one edge, to its smallest group; its other groups are tied to that one, once for all their classes.
    hub = low.groupBy("class").agg(F.min("low").alias("hub"))
    ties = low.join(hub, "class").select("low", "hub").distinct()
    edges = stored(undirected(hub.union(ties), "class", "hub"), "jaccard-crowds")
    crowd = connected_components(edges.select("src").distinct(), "src", edges).select(F.col("node").alias("class"), F.col("component").alias("crowd"))
    placed = stored(crowd.join(sets.select("class", "shingles"), "class").withColumn("size", F.length("shingles") / 4)
                    .withColumn("band", F.floor(F.log("size") / F.log(F.lit(1.2501))).cast("long")), "jaccard-crowded")
    blocks = placed.groupBy("crowd", "band").agg(F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("class") / BLOCK_SETS)).alias("blocks"))
    for step, name in ((-1, "below"), (1, "above")):
        blocks = blocks.join(blocks.select("crowd", (F.col("band") - step).alias("band"), F.col("blocks").alias(name)), ["crowd", "band"], "left")
    own = placed.join(blocks, ["crowd", "band"]).withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))

    def meets(name: str, step: int):
        """The pairs of blocks, as (lower band, its block, upper band, its block), that a class is in."""
        def pair(other):
            mine, theirs = (F.col("band"), F.col("block")), (F.col("band") + step, other)
            if step:
                low, high = (mine, theirs) if step > 0 else (theirs, mine)
                return F.array(*low, *high)
            return F.array(F.col("band"), F.least("block", other), F.col("band"), F.greatest("block", other))
        return F.when(F.col(name) > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.col(name) - 1), pair)).otherwise(F.array().cast("array<array<bigint>>"))

    met = own.select("crowd", "class", "shingles", F.explode(F.concat(meets("blocks", 0), meets("below", -1), meets("above", 1))).alias("pair"))
    return stored(met.groupBy("crowd", "pair").applyInArrow(_compare_block, "a long, b long").distinct(), "jaccard-links")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of classes that are similar enough."""
    both = (pairs.join(sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb")), "b"))
    return stored(both.select("a", "b", "sa", "sb").mapInArrow(returning_memory(_verify), "a long, b long"), "jaccard-links")


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, component_id) for every document.

    ``size`` counts the distinct shingles of five lower-case words (A to Z only; a
    shorter text is one shingle), ``component_id`` is the smallest document id that
    links reach.  Texts that are null or have no word have size 0 and stay alone.
    """
    sets, delete_sets = stored_for_now(docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(returning_memory(_sets), SETS), "jaccard-sets")
    buckets = max(16, docs.count() * BUCKETS_PER_MILLION // 1_000_000)
    signed = sets.where(F.col("shingles").isNotNull()).select("class", "shingles").mapInArrow(returning_memory(_sign(buckets)), "bucket int, signatures binary, classes binary")
    groups = stored(signed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(returning_memory(_group), "classes array<long>, times long").withColumn("group", F.monotonically_increasing_id()), "jaccard-groups")

    # A class that shares too few signatures with all others together is similar to none.
    member = groups.select("group", "times", F.explode("classes").alias("class"))
    shared = member.groupBy("class").agg(F.sum("times").alias("shared"))
    near = stored(sets.where(F.col("shingles").isNotNull()).select("class", "least", "shingles").hint("merge")
                  .join(shared, "class").where("shared >= least").dropDuplicates(["class"]), "jaccard-near")
    # The sets take as much room as the texts, and from here on only those of near classes are compared.
    sized = stored(sets.select("doc_id", "size", "class"), "jaccard-sizes")
    delete_sets()
    member = stored(member.join(near.select("class", "least", F.col("shared").alias("reach")), "class"), "jaccard-members")

    # The class that shares most signatures leads, as it is the likeliest to be amid its near copies.
    rest = member.withColumn("component", F.col("class"))
    leaders = rest.groupBy("group").agg(F.max_by(F.struct("class", "component"), F.struct("reach", "class")).alias("a"))
    led = (rest.join(leaders, "group").where("component != a.component").groupBy(F.col("a.class").alias("a"), F.col("class").alias("b"))
           .agg(F.sum("times").alias("shared"), F.first("least").alias("least")).where("shared >= least")
           .groupBy("b").agg(F.max(F.struct("shared", "a")).alias("best")).select("best.a", "b"))
    links = _links(led, near)
    rest = _still_apart(member, _components(links))
    crowds = rest.groupBy("group").count().where(F.col("count") > CROWDED).select("group")
    found = _compare_crowds(rest.join(crowds, "group").select("group", "class"), near)
    few = rest.join(crowds, "group", "left_anti").groupBy("group").agg(F.first("times").alias("times"), F.sort_array(F.collect_list(F.struct("class", "component", "least"))).alias("all"))
    crossing = few.select("times", F.explode(F.flatten(F.transform("all", lambda a: F.transform(
        F.filter("all", lambda b: (a["class"] < b["class"]) & (a["component"] != b["component"])), lambda b: F.struct(
            a["class"].alias("a"), b["class"].alias("b"), F.greatest(a["least"], b["least"]).alias("least")))))).alias("pair")).select("times", "pair.*")
    crossing = crossing.groupBy("a", "b").agg(F.sum("times").alias("shared"), F.first("least").alias("least")).where("shared >= least").select("a", "b")
    together = _components(links.union(found).union(_links(crossing, near)))

    placed = sized.join(together, "class", "left").select(
        "doc_id", "size", F.coalesce("component", "class").alias("component"))
    smallest = placed.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("_least"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "size", F.when(F.col("size") > 0, F.col("_least")).otherwise(F.col("doc_id")).alias("component_id"))


def _still_apart(member: DataFrame, together: DataFrame) -> DataFrame:
    """Members of groups that hold several components, if they may be similar to one of another component.

    All signatures that such a pair shares are in groups of this kind, so a class needs
    its least number of shared signatures there.
    """
    placed = stored(member.join(together, "class", "left").withColumn("component", F.coalesce("component", "class")), "jaccard-placed")
    mixed = placed.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("group")
    placed = stored(placed.join(mixed, "group"), "jaccard-mixed")
    able = placed.groupBy("class").agg(F.sum("times").alias("shared"), F.first("least").alias("_least")).where("shared >= _least").select("class")
    return stored(placed.join(able, "class"), "jaccard-apart")


def _components(links: DataFrame) -> DataFrame:
    both = stored(undirected(links, "a", "b"), "jaccard-edges")
    found = connected_components(both.select("src").distinct(), "src", both)
    return found.withColumnRenamed("node", "class")

"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.llm import centroids, column_bwt, decontamination, fm_index, jaccard_join, language, mixing, packing, reply_trees, secret_scan, topk, turn_repair
from zonefleet.sources.pings import read_table


def digest(text):
    return F.sha2(text, 256)


def tokenizer_ranks() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation as a chat transcript and read it back.

    One row per conversation: its turns, its loss-masked text and the transcript's
    length, with digests of what was read back, so training data can be compared
    with its source.
    """
    told = reply_trees.format_paths(reply_trees.threads(conversations))
    turns = reply_trees.read_turns(F.col("formatted"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.withColumn("turns", turns).withColumn(
        "loss", reply_trees.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    ).select(
        F.when(~F.col("tree.unnamed"), F.col("tree.id")).alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"), digest(spoken).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per base rule and all spans.

    Spans read ``kind:start:end``, by start and then rule order.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.join_findings(docs, secret_scan.scan_new_blobs(docs), keep=["doc_id"])
    base = [r.kind for r in secret_scan.BASE_RULES]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc.doc_id", *map(count, base),
                        digest(listed(F.filter("spans", lambda s: s["kind"].isin(base)))).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector id, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_ranks())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learnt from the labelled documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    sample = language.labelled_sample(docs.where(~language.held_out("doc_id")))
    return language.identify_language(docs, sample).select(
        "doc.doc_id", language.held_out("doc.doc_id").alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document.

    Documents labelled as good are twice as likely to be in the part of their source
    that is used once more than the rest.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(2.0).alias("weight")).distinct()
    mix = mixing.mix_sources(docs, good)
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def unrepeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    left = fm_index.drop_repeated_words(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", F.col("length").alias("n_words"), _removed().alias("n_removed"), digest(F.col("kept")).alias("kept_sha256"))


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    left = column_bwt.drop_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", F.col("length").alias("n_bytes"), _removed().alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), digest(F.col("kept")).alias("kept_sha256"))


def _removed():
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest document that similarity links reach."""
    found = jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among 16, its squared distance to the centroid and how tight the clusters are."""
    found = centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", *[F.col(c).try_cast("long").alias(c) for c in ("cluster_inertia", "inertia")],
                        digest(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias("centroid_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of 10 words or whole short items of the benchmark, and how much of them."""
    found = decontamination.benchmark_matches(read_table(spark, tables_dir, "documents"),
                                              read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    items = F.array_distinct("matches.item_id")
    return found.select("doc.doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        digest(F.array_join(F.array_sort(items), ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repaired_conversations(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the cheapest edits that mend it, and a digest of the result."""
    fixed, report = turn_repair.repair(conversations)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    whole = fixed.where(F.size("turns") > 0).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", F.array_join(lines, "\n").alias("text")))).alias("pieces"))
    return (report.join(turn_repair.turn_gaps(conversations), "conv_id", "left").join(whole, "conv_id", "left")
            .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                    digest(F.coalesce(F.array_join("pieces.text", "\n"), F.lit(""))).alias("repaired_sha256")))

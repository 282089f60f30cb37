"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps, with
their columns, whatever these are named beside doc_id, text, lang and source; the last
returns the packing plan.  Null and empty texts count as in each operator: the first stage
drops them, as they have no language.  ``run`` writes each stage's result
to the shared work folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonefleet.config import written_once
from zonefleet.llm import jaccard_join, language, mixing, packing, secret_scan
from zonefleet.llm.common import named, stored
from zonefleet.llm.jobs import tokenizer_ranks


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go."""
    sample = language.labelled_sample(docs.select("doc_id", "text", "lang"))
    told = language.identify_language(docs, sample, keep=docs.columns)
    return (told.where("lang_pred != 'und'") if sample else told).select("doc.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more.

    Rows are numbered, so repeated and missing ids do no harm.  The numbers are written
    with the rows: another scan of the same files may split them otherwise.
    """
    rows = written_once(docs.select(F.struct(*map(named, docs.columns)).alias("doc"), F.monotonically_increasing_id().alias("row")), "corpus-numbered")
    groups = jaccard_join.similar_documents(rows.select("row", "doc.text"), doc_id="row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each secret in their texts replaced by a mark."""
    found = secret_scan.join_findings(docs, secret_scan.scan_new_blobs(docs), keep=docs.columns)
    text = F.when(F.size("spans") > 0, secret_scan.redact(F.col("doc.text"), F.col("spans"))).otherwise(F.col("doc.text"))
    # A generator keeps the text from being redacted again for its length.
    clean = found.select("doc", F.explode(F.array(text)).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mix = mixing.mix_sources(docs).where("copies > 0")
    return mix.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_ranks())


STAGES = [
    ("language ID", keep_known_language),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("secret scans", redact_secrets),
    ("source mix", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)

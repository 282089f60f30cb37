"""Mix document sources to target weights by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis: a document of quality weight w gets
the key E / w, E exponentially distributed, and the smallest keys are taken
first.  E comes from a hash of the document's id and text, so
reruns agree.

Only documents' sizes and keys are shuffled.  The running totals that cut each
source at its budget are taken over key buckets first and over single documents
only inside the one bucket where the budget ends, so a source holding most rows
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonefleet.llm.common import WORD, group_text, stored

MAX_EPOCHS = 3
KEY_BUCKETS = 1024
PASSES = 3


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def exponential(doc_id: str, text: str, seed: int = 17) -> Column:
    """An exponentially distributed number from a hash of id and text."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11)
    uniform = (bits.cast("double") + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform)


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size): the words each source should give.

    Sources ordered by code point, null last, weigh 1, 2, 3, 1, 2, 3 ... and share
    the sum of all sizes.  A target stops at ``max_epochs`` times its source's size;
    the excess goes to the others by weight.  With sources ordered by cap per unit
    of weight, those at their cap come first, so running sums over this small table
    (one row per source) give the fixed point directly.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy(F.col("_cap") / F.col("_w"), "_rank")
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rated = (
        sources.withColumn("_rank", F.row_number().over(by_name))
        .withColumn("_w", ((F.col("_rank") - 1) % 3 + 1).cast("double"))
        .withColumn("_cap", F.col("source_size").cast("double") * max_epochs)
        .withColumn("_level", (
            F.sum("source_size").over(everything) - F.sum("_cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("_cap")
        ) / F.sum("_w").over(after))
        .withColumn("_final", F.max("_level").over(everything))
    )
    capped = F.col("_cap") <= F.col("_level") * F.col("_w")
    target = F.when(capped, F.col("_cap")).otherwise(F.least("_cap", F.col("_final") * F.col("_w")))
    return rated.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, doc_id: str = "doc_id",
                text: str = "text", source: str = "source", max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Say how often the mix takes each document.

    Returns every row of ``docs`` with all its columns in a struct ``doc``, and
    ``size`` (words of its text; null text: 0), ``source_size``, ``target`` and
    ``copies``.  A source whose target is e.f times its size gives each document e
    times, then documents in key order until the rest of its budget is used, passing
    over those too long for it, then the one document nearest to what is still
    missing, if that brings it closer.

    ``weights`` has (doc_id, weight) with one quality weight above 0 per id; other
    documents weigh 1.  It is joined to sizes, not to texts.  Rows that repeat id
    and text are taken or left together.  An empty table gives no rows.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(doc_id).alias("_id"),
        word_count(text).alias("size"), F.col(source).alias("source"), group_text(source).alias("_src"),
        exponential(doc_id, text).alias("key"),
    )
    if weights is not None:
        rated = weights.select(F.col("doc_id").alias("_id"), "weight")
        sized = sized.join(rated, "_id", "left").withColumn("key", F.col("key") / F.coalesce("weight", F.lit(1.0)))
    units = stored(sized.select("_src", "source", "key", "size"), "mix-sizes")

    totals = units.groupBy("_src", "source").agg(F.sum("size").alias("source_size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    plan = stored(
        totals.join(source_targets(totals.select("source", "source_size"), max_epochs)
                    .select(group_text("source").alias("_src"), "target"), "_src")
        .select("_src", "source_size", "target", epochs.alias("epochs")),
        "mix-targets",
    )

    rules = F.array().cast("array<struct<size:double,key:double>>")
    plan = plan.withColumn("missing", F.col("target") - F.col("epochs") * F.col("source_size")).withColumn("rules", rules)
    for _ in range(PASSES):
        plan = stored(_fill_budget(units, plan), "mix-plan")
    closing = (
        units.select("_src", "key", "size").join(plan, "_src")
        .where(~_taken() & (F.abs(F.col("size") - F.col("missing")) < F.col("missing")))
        .groupBy("_src").agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")), "key")).alias("c"))
        .select("_src", F.col("c.key").alias("closing_key"))
    )
    decisions = stored(plan.join(closing, "_src", "left"), "mix-decisions")
    extra = (F.col("size") > 0) & (_taken() | F.coalesce(F.col("key") == F.col("closing_key"), F.lit(False)))
    return sized.join(decisions, "_src").select(
        "doc", "size", "source_size", "target", (F.col("epochs") + extra.cast("int")).alias("copies"))


def _taken() -> Column:
    return F.exists("rules", lambda r: (F.col("size") <= r["size"]) & (F.col("key") <= r["key"]))


def _fill_budget(units: DataFrame, plan: DataFrame) -> DataFrame:
    """One more pass over the documents left, in key order, passing over those too long for what is missing.

    Adds a rule (largest size, last key) per source and lowers ``missing`` by what the rule takes.
    """
    # The bucket of a key is its quantile for weight 1, so buckets are about even.
    bucket = F.floor((F.lit(1.0) - F.exp(-F.col("key"))) * KEY_BUCKETS).cast("int")
    free = (units.select("_src", "key", "size", bucket.alias("bucket")).join(plan.select("_src", "missing", "rules"), "_src")
            .where(~_taken() & (F.col("size") <= F.col("missing"))))
    upto = Window.partitionBy("_src").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        free.groupBy("_src", "bucket", "missing").agg(F.sum("size").alias("bucket_size"))
        .withColumn("before", F.sum("bucket_size").over(upto) - F.col("bucket_size"))
        .where(F.col("before") <= F.col("missing"))
        .groupBy("_src").agg(F.max(F.struct("bucket", "before")).alias("b")).select("_src", "b.*")
    )
    by_key = Window.partitionBy("_src").orderBy("key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # Where the first document of the last bucket doesn't fit, the cut lies just below its key.
    cut = (
        free.join(last, ["_src", "bucket"]).withColumn("sum", F.col("before") + F.sum("size").over(by_key))
        .groupBy("_src").agg(
            F.max(F.when(F.col("sum") <= F.col("missing"), F.struct("key", F.col("sum").alias("got")))).alias("fits"),
            F.min(F.struct(F.col("key") * (1 - 1e-15), F.col("before").alias("got"))).alias("none"))
        .select("_src", F.coalesce("fits.key", "none.col1").alias("key"), F.coalesce("fits.got", "none.got").alias("got"))
    )
    rule = F.array(F.struct(F.col("missing").alias("size"), F.col("key")))
    return plan.join(cut, "_src", "left").select(
        "_src", "source_size", "target", "epochs", (F.col("missing") - F.coalesce("got", F.lit(0))).alias("missing"),
        F.when(F.col("key").isNull(), F.col("rules")).otherwise(F.concat("rules", rule)).alias("rules"))

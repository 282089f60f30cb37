"""The corpus pipeline as a whole, on made-up rows that include odd ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a.b` int, lang_pred string, score int, _text string, row int, clean int"


def write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")


def test_pipeline_keeps_clean_documents_once(spark, scratch):
    rng = random.Random(11)
    terms = {k: ["".join(rng.choice(letters) for _ in range(5)) for _ in range(400)] for k, letters in (("aa", "abcdefgh"), ("bb", "opqrstuv"))}
    text = lambda k, n: " ".join(rng.choice(terms[k]) for _ in range(n))
    texts = [text("ab"[i % 2] * 2, 60) for i in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more"]  # copies
    texts += ["secret=0123456789abcdef01 " + text("aa", 30), None, "", "12 34", " " * 400_000 + text("bb", 20)]  # a made-up credential
    rows = [(i, t, None if i % 5 == 0 else "ab"[i % 2] * 2, None if i % 9 == 0 else f"s{i % 2}", len(t or ""), i, "x", 1, "y", 2, 3) for i, t in enumerate(texts)]
    rows.append((None, *rows[3][1:]))
    write(spark, rows, scratch)
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == spark.read.parquet(f"{scratch}/documents.parquet").columns
        seen.append(docs.collect())
    assert {r.doc_id for r in seen[0]} == {*range(len(texts)), None} - {64, 65, 66}
    kept = {r.text for r in seen[1]}
    assert len(seen[1]) == len(kept) == len({*texts[:60]}) + 2
    clean = [r for r in seen[2] if r.doc_id == 63][0]
    assert clean.text == texts[63].replace("secret=0123456789abcdef01", "[secret]") and clean.n_chars == len(clean.text)
    assert set(packed["doc_id"].dropna()) <= {r.doc_id for r in seen[2]}


def test_pipeline_of_no_documents(spark, scratch):
    write(spark, [], scratch)
    assert corpus_pipeline.run(spark, scratch).where(F.lit(True)).count() == 0

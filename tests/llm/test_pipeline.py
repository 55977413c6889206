"""The corpus pipeline on documents whose further columns have the names of its measures."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tracelens.llm import toxicity


def test_stages_keep_clashing_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ("kept", "toxicity", "n_words", "class", "passes", "own0", "text_key", "n_hit", "row")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in clashing])
    before = {r["doc_id"]: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder))
        left = docs.collect()
        assert left and all(r == before[r["doc_id"]] for r in left) and len(left) == len({r["doc_id"] for r in left}), name
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in left}
    assert corpus_pipeline.drop_poor(spark, docs.limit(0), folder).count() == 0


def test_repeated_ids_do_not_swell_the_sample(spark, monkeypatch):
    """Made-up texts, most of them under one id. Every different one is learned from, once."""
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 20)
    docs = spark.range(5000).select(F.when(F.col("id") < 40, F.col("id")).otherwise(0).alias("doc_id"), F.concat(F.lit("text "), (F.col("id") % 2000).cast("string")).alias("text"), F.lit("en").alias("lang"))
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    model = toxicity.train_toxicity(docs, labels, F.lit(True))
    assert model.fitted + model.checked == 39 + 2000

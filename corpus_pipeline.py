"""From raw documents to packed training sequences, one stored table after another.

Toxic documents go first, then those that fail the line rules. Of near-duplicates one stays, and what holds
passages of the benchmark goes. The rest is packed into sequences of related documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import decontamination, line_cleaning, near_duplicates, packing, toxicity
from tracelens.llm.queries import table, tokenizer
from tracelens.llm.storage import stored


def passing(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], verdict: str) -> DataFrame:
    """Documents that meet a condition on what ``judge`` adds to them, with their own columns, whatever those are called."""
    names = {name: "text" if name == "text" else f"own{i}" for i, name in enumerate(docs.columns)}
    judged = judge(docs.select(*[F.col(f"`{name}`").alias(inner) for name, inner in names.items()]))
    return judged.filter(verdict).select(*[F.col(inner).alias(name) for name, inner in names.items()])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below their language's toxicity threshold. Null and empty texts stay."""
    model = toxicity.train_toxicity(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return passing(docs, lambda own: toxicity.score_toxicity(own, model), "toxicity < 0.5")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that keep enough of their text under the line rules, with their text as it was. Null and empty texts go.

    The verdicts are stored before they are used: Spark would otherwise push the filter into the rules and
    evaluate their shared steps again and again.
    """
    return passing(docs, lambda own: stored(line_cleaning.measure_lines(own).select(*own.columns, "kept")), "kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_passages(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of related documents; each row is a piece of a document with its token ids."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json")).withColumnRenamed("doc", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs

"""Jobs over the tables of a corpus folder: each reads its tables whole and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm import decontamination, language, licences, line_cleaning, near_duplicates, packing, token_counts, toxicity, url_rules, weak_quality
from tracelens.llm.storage import shared_folder, spread_join, stored


URL_RULES = [
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: counts and places of the base phrases, labels and a score."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = licences.scan_licences(docs, licences.word_rarity(docs))
    found = found.withColumn("base", F.filter("notices", lambda p: p["base"])).withColumn("starts", F.transform("base", lambda p: p["start"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        _labels(F.col("base")).alias("base_labels"),
        _labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Line rules on every document: word, symbol and repetition counts, and whether it is kept."""
    measured = line_cleaning.measure_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in passages of the benchmark, and the items they come from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    marked = decontamination.mark_documents(docs, table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("found", lambda item: item.cast("string")))
    return marked.select(
        F.col("doc").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("found").cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near"),
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the class of its copies and near-duplicates, and the size of that class."""
    groups = stored(near_duplicates.near_duplicate_groups(table(spark, folder, "documents").select("doc_id", "text")).select("doc", "class"))
    sizes = groups.groupBy("class").agg(F.count("*").alias("class_size"), F.min("doc").alias("class_id"))
    joined = spread_join(groups, sizes.filter("class is not null"), "class")
    return joined.select(F.col("doc").alias("doc_id"), F.coalesce("class_id", "doc").alias("class_id"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of at most 4096 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(table(spark, folder, "documents").select("doc_id", "text"), tokenizer("word_bpe_49k.json"))
    return packed.select(F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, through a cache that begins empty."""
    docs = table(spark, folder, "documents").select("doc_id", "text").withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    counted = token_counts.count_tokens(docs, tokenizer("byte_bpe_50k.json"), shared_folder(spark))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside a held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    model = toxicity.train_toxicity(docs, table(spark, folder, "labels"), fold != 0)
    scored = toxicity.score_toxicity(docs.drop("lang"), model)
    return scored.select("doc_id", (fold == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside a held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4
    models = language.learn_languages(docs, fold != 2)
    found = language.identify_languages(docs.drop("lang"), models)
    return found.select("doc_id", (fold == 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("confidence").alias("score"), "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the votes of heuristics on all of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = weak_quality.score_quality(docs, weak_quality.learn_quality(docs))
    return scored.drop("text").withColumn("kept", F.col("quality") >= 0.5)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block the url of every page, by the given rules and those mined from what they decide."""
    judged = url_rules.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.drop("url")

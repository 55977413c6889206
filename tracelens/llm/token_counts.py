"""Token counts with a cache by content, so that no text is ever encoded twice.

The cache is a Parquet folder of content digests and counts, partitioned by tokenizer digest. A run looks all
contents up, encodes each distinct miss once, appends the new counts and reads its results from the
cache. Runs at the same time may append the same content twice, which changes no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.storage import spread_join
from tracelens.llm.tokens import token_counter

CACHE = "tokenizer string, content string, n_tokens long"


def cached_counts(spark: SparkSession, cache: str, tokenizer: str) -> DataFrame:
    """``content`` and ``n_tokens`` of the contents that the cache holds for a tokenizer."""
    try:
        rows = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE)
    return rows.filter(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` to every row, which replaces a column of that name. A null text counts as empty.

    The digest covers the exact UTF-8 text: a byte-level vocabulary tells any two texts apart, so the
    only normal form that leaves counts right is the text itself, with null as empty.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    digest = F.sha2(body.cast("binary"), 256)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(tokenizer_path)
        for batch in batches:
            counts = [count(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array([version] * len(counts), pa.string()), batch.column(0), pa.array(counts, pa.int64())], ["tokenizer", "content", "n_tokens"])

    distinct = docs.select(digest.alias("content"), body.alias("body")).dropDuplicates(["content"])
    misses = distinct.join(cached_counts(spark, cache, version), "content", "left_anti")
    misses.mapInArrow(encode, CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)

    row = docs.select(digest.alias("content"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "n_tokens"]).alias("row"))
    return spread_join(row, cached_counts(spark, cache, version), "content").select("row.*", "n_tokens")

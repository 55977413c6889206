"""Keyed summaries kept current in a Parquet table, from batches or a stream.

A summary is described by its key columns and three functions: ``partials``
reduces rows to one row per key with a single grouped aggregation,
``merge`` combines rows of the same key (associatively), and ``view`` turns
merged rows into the result columns.

A state table is an ordinary Parquet folder. Every batch appends one row per
key that it touched, marked with the batch's name, and readers reduce the
rows with ``merge``. A batch written again under its name, say after a
failure, counts once. :func:`compact` rewrites the table with one row per key
when reading has become slow.

A stream runs ``partials`` as Structured Streaming's own stateful aggregation
and appends, in update mode, the complete aggregates of the keys that each
micro-batch changed; of those rows the newest of each key counts. No watermark
is used: late rows, however late, update their key.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

Transform = Callable[[DataFrame], DataFrame]
BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class Summary:
    """How to reduce, merge and present one keyed summary."""

    keys: Sequence[str]
    partials: Transform
    merge: Transform
    view: Transform


def upsert(rows: DataFrame, summary: Summary, state_path: str, batch: str | None = None) -> None:
    """Add a batch to the state table; one without a name counts every time it is added."""
    marked = summary.partials(rows).withColumn(BATCH_COLUMN, F.lit(batch or uuid.uuid4().hex))
    marked.write.mode("append").parquet(state_path)


def _merged(spark: SparkSession, summary: Summary, state_path: str) -> DataFrame:
    rows = spark.read.parquet(state_path).dropDuplicates([*summary.keys, BATCH_COLUMN])
    return summary.merge(rows.drop(BATCH_COLUMN))


def read_summary(spark: SparkSession, summary: Summary, state_path: str) -> DataFrame:
    """The current result of a summary merged from batches at ``state_path``."""
    return summary.view(_merged(spark, summary, state_path))


def compact(spark: SparkSession, summary: Summary, state_path: str, target: str) -> None:
    """Write the state of all batches so far to a new table at ``target``, with one row per key.

    Later batches go to the new table. Those it holds must not be added to it again, whatever their names.
    """
    _merged(spark, summary, state_path).withColumn(BATCH_COLUMN, F.lit(uuid.uuid4().hex)).write.parquet(target)


def start_summary_stream(stream: DataFrame, summary: Summary, state_path: str, checkpoint_path: str,
                         available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start a query that keeps ``summary`` of ``stream`` current at ``state_path``."""
    def append_keys(updated: DataFrame, batch_id: int) -> None:
        updated.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("append").parquet(state_path)

    writer = (summary.partials(stream).writeStream.outputMode("update").foreachBatch(append_keys)
              .option("checkpointLocation", checkpoint_path))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_summary_stream(stream: DataFrame, summary: Summary, state_path: str, checkpoint_path: str) -> None:
    """Process everything available now and wait for it to be committed."""
    query = start_summary_stream(stream, summary, state_path, checkpoint_path, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_stream_summary(spark: SparkSession, summary: Summary, state_path: str) -> DataFrame:
    """The current result of a summary kept from a stream at ``state_path``."""
    rows = spark.read.parquet(state_path)
    values = [name for name in rows.columns if name not in summary.keys]
    newest = F.max_by(F.struct(*values), BATCH_COLUMN).alias("newest")
    return summary.view(rows.groupBy(*summary.keys).agg(newest).select(*summary.keys, "newest.*").drop(BATCH_COLUMN))

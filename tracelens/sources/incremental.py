"""Incremental ingestion of shards as they arrive, exactly once.

A Structured Streaming file source lists the shard folder, and its
checkpoint records durably which shards each micro-batch took. The file
sink commits a batch's output files to its ``_spark_metadata`` log only
when the batch completes, and readers of the output go through that log:
a stop in the middle of a batch leaves none of its rows visible, and the
restarted query re-runs that batch from the same shard list. Each shard is
therefore loaded once, whatever stops and restarts happen.

Rows are classified as in :func:`tracelens.sources.csv_shards.load_table`
(quarantine partition for rows that break the declared layout), so the same
readers serve both loaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tracelens.session import open_file_per_partition
from tracelens.sources.csv_shards import ODD_LINE, STATUSES, classify, csv_options, line_schema


# Spark skips files that are older than this beside the newest one seen; copies may keep any file time.
ANY_AGE = "36500d"


def shard_stream(spark: SparkSession, source_glob: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw shard rows with the path of the shard they came from."""
    options = csv_options() | {"columnNameOfCorruptRecord": ODD_LINE, "maxFileAge": ANY_AGE}
    reader = spark.readStream.schema(line_schema(table)).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    raw = reader.csv(source_glob)
    return raw.select("*", F.col("_metadata.file_path").alias("shard"))


def start_incremental_load(spark: SparkSession, source_glob: str, table: str, output_path: str,
                           checkpoint_path: str, max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start appending newly arrived shards of ``table`` to ``output_path``.

    With ``available_now`` the query loads every shard present and stops;
    otherwise it keeps polling for new shards. Re-running with the same
    checkpoint resumes where the last run stopped.
    """
    rows = classify(shard_stream(spark, source_glob, table, max_files_per_trigger), table)
    writer = (rows.writeStream.format("parquet").partitionBy("load_status")
              .option("checkpointLocation", checkpoint_path).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_path)


def run_incremental_load(spark: SparkSession, source_glob: str, table: str, output_path: str,
                         checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Load every shard available now and wait until the batches are committed."""
    # The file sink reads the setting from this session at every batch.
    with open_file_per_partition(spark, len(STATUSES)):
        query = start_incremental_load(spark, source_glob, table, output_path, checkpoint_path,
                                       max_files_per_trigger, available_now=True)
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

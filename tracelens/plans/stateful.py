"""Jobs that keep tables current: upserts, streams and incremental loads.

Each job names the folders it writes (state table, stream checkpoint,
output) explicitly, and returns the current result as a DataFrame read
back from the committed table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tracelens.operators import workload
from tracelens.sources.incremental import ANY_AGE
from tracelens.sources.csv_shards import read_loaded
from tracelens.sources.incremental import run_incremental_load
from tracelens.sources.schemas import SCHEMAS
from tracelens.sources.tables import read_table
from tracelens.streaming.keyed_upsert import Summary, read_stream_summary, read_summary, run_summary_stream, upsert
from tracelens.streaming.summaries import (
    ATTRIBUTE_SNAPSHOT, JOB_STATE, MACHINE_LOAD, MACHINE_STATE, TASK_EVENT_HOURLY_COUNTS, TASK_STATE,
)


def upsert_batches(spark: SparkSession, batches: Iterable[DataFrame], summary: Summary, state_path: str,
                   first_version: int | None = None) -> DataFrame:
    """Merge each batch into the state table in turn; return the current result.

    With ``first_version``, batch ``i`` is named ``first_version + i``, so
    re-running the same batches after a failure does not count them twice.
    Without it, every batch counts each time it is given.
    """
    for i, batch in enumerate(batches):
        upsert(batch, summary, state_path, None if first_version is None else str(first_version + i))
    return read_summary(spark, summary, state_path)


def task_current_state(spark: SparkSession, batches: Iterable[DataFrame], state_path: str,
                       first_version: int | None = None) -> DataFrame:
    """Upsert task event batches into the per-task current-state table."""
    return upsert_batches(spark, batches, TASK_STATE, state_path, first_version)


def machine_current_state(spark: SparkSession, batches: Iterable[DataFrame], state_path: str,
                          first_version: int | None = None) -> DataFrame:
    """Upsert machine event batches into the per-machine current-state table."""
    return upsert_batches(spark, batches, MACHINE_STATE, state_path, first_version)


def machine_attribute_snapshot(spark: SparkSession, batches: Iterable[DataFrame], state_path: str,
                               first_version: int | None = None) -> DataFrame:
    """Upsert attribute changes into the (machine, attribute) snapshot table."""
    return upsert_batches(spark, batches, ATTRIBUTE_SNAPSHOT, state_path, first_version)


def _table_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.parquet(source_dir)


def _summary_stream(spark, source_dir, table, summary, state_path, checkpoint_path, max_files_per_trigger):
    run_summary_stream(_table_stream(spark, source_dir, table, max_files_per_trigger), summary,
                       state_path, checkpoint_path)
    return read_stream_summary(spark, summary, state_path)


def machine_load_stream(spark: SparkSession, source_dir: str, state_path: str, checkpoint_path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-machine usage-row counts and mean CPU current from a usage stream."""
    return _summary_stream(spark, source_dir, "task_usage", MACHINE_LOAD, state_path, checkpoint_path,
                           max_files_per_trigger)


def task_event_hourly_counts_stream(spark: SparkSession, source_dir: str, state_path: str, checkpoint_path: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep task-event counts per event-time hour and type current from a stream."""
    return _summary_stream(spark, source_dir, "task_events", TASK_EVENT_HOURLY_COUNTS, state_path,
                           checkpoint_path, max_files_per_trigger)


def job_state_stream(spark: SparkSession, source_dir: str, state_path: str, checkpoint_path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each job's latest event and end flag current from a job-event stream."""
    return _summary_stream(spark, source_dir, "job_events", JOB_STATE, state_path, checkpoint_path,
                           max_files_per_trigger)


def task_usage_incremental_load(spark: SparkSession, shard_glob: str, output_path: str, checkpoint_path: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Load newly arrived task-usage shards exactly once; return the loaded table."""
    run_incremental_load(spark, shard_glob, "task_usage", output_path, checkpoint_path, max_files_per_trigger)
    return read_loaded(spark, output_path, "task_usage")


def write_job_summary(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the job-level table of a trace store to a new folder and return it."""
    summary = workload.job_summary(*[read_table(spark, root, name) for name in ("job_events", "task_events", "task_usage")])
    summary.write.parquet(target)
    return spark.read.schema(summary.schema).parquet(target)

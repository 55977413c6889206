"""Session defaults for trace analysis, and the shared work folder.

Jobs that must write intermediate results (loaders, state tables, stream
checkpoints) place them under the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``; nothing here falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the trace workload: adaptive execution coalesces the
# many small post-aggregation partitions and splits skewed join partitions
# (one machine and one service job dominate the usage table).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Stream aggregation state lives in RocksDB on executor disk, checkpointed
    # incrementally, instead of in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tracelens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the trace defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job that writes state must not
    silently pick a folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write state need a shared folder")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def open_file_per_partition(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Write partitioned output without sorting each task's rows by partition first.

    A task keeps up to ``partitions`` files open instead, so its memory does not grow with its rows.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(partitions))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)

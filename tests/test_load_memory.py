"""Loads write a shard's rows as they come, so a task's memory does not grow with its shard."""

from __future__ import annotations

import gzip
import json
import subprocess
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
ROWS = 4_000

# A session of its own, since only a new one can write an event log.
LOAD = """
import sys
from pyspark.sql import SparkSession
from tracelens.sources import csv_shards, incremental
loader, folder = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", f"file://{folder}/events")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.rolling.enabled", "false").getOrCreate())
shards = csv_shards.shard_glob(f"{folder}/raw", "job_events")
if loader == "load_table":
    csv_shards.load_table(spark, shards, "job_events", f"{folder}/out")
else:
    incremental.run_incremental_load(spark, shards, "job_events", f"{folder}/out", f"{folder}/checkpoint")
assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
spark.stop()
"""


@pytest.mark.parametrize("loader", ["load_table", "run_incremental_load"])
def test_rows_are_not_sorted_by_status(spark, tmp_path, loader):
    (tmp_path / "events").mkdir()
    (tmp_path / "raw/job_events").mkdir(parents=True)
    # Invented rows: every other one lacks its job id.
    with gzip.open(tmp_path / "raw/job_events/part-00000-of-00001.csv.gz", "wt") as shard:
        shard.writelines(f"{i},,{i if i % 2 else ''},1,u,1,a,b\n" for i in range(ROWS))
    subprocess.run([sys.executable, "-c", LOAD, loader, str(tmp_path)], cwd=ROOT, check=True)
    for status in ("ok", "quarantine"):
        files = list((tmp_path / f"out/load_status={status}").glob("*.parquet"))
        assert len(files) == 1
        assert spark.read.parquet(str(files[0])).count() == ROWS // 2
    events = [json.loads(line) for log in (tmp_path / "events").iterdir() for line in log.open()]
    tasks = [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]
    assert tasks and max(t["Peak Execution Memory"] for t in tasks) == 0

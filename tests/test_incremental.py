"""Incremental shard loading: each shard once, across restarts."""

from __future__ import annotations

import gzip
import os

from tracelens.plans import stateful
from tracelens.sources.csv_shards import read_quarantine, shard_glob


def _shard(folder, index, total, lines):
    os.makedirs(f"{folder}/task_usage", exist_ok=True)
    with gzip.open(f"{folder}/task_usage/part-{index:05d}-of-{total:05d}.csv.gz", "wt") as fh:
        fh.write("".join(lines))


def _row(start, job, task, machine, rate):
    return f"{start},{start + 300},{job},{task},{machine},{rate},,,,,,,,,,,,,0,{rate}\n"


def test_resume_loads_each_shard_once(spark, tmp_path):
    # Invented usage rows; one shard repeats a row, one row lacks its machine.
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    glob = shard_glob(src, "task_usage")
    _shard(src, 0, 3, [_row(0, 1, 0, 7, 0.5), _row(0, 1, 0, 7, 0.5)])
    _shard(src, 1, 3, [_row(300, 1, 0, 7, 0.25)])
    first = stateful.task_usage_incremental_load(spark, glob, out, ckpt, max_files_per_trigger=1)
    assert first.count() == 3
    # Restart with nothing new: nothing is loaded twice.
    again = stateful.task_usage_incremental_load(spark, glob, out, ckpt, max_files_per_trigger=1)
    assert again.count() == 3
    # A new shard arrives, with one row missing a mandatory field.
    _shard(src, 2, 3, [_row(600, 2, 1, 8, 0.75), "900,1200,2,1,,0.1,,,,,,,,,,,,,0,0.1\n"])
    final = stateful.task_usage_incremental_load(spark, glob, out, ckpt, max_files_per_trigger=1)
    rows = sorted((r.start_time_us, r.job_id, r.cpu_rate) for r in final.collect())
    assert rows == [(0, 1, 0.5), (0, 1, 0.5), (300, 1, 0.25), (600, 2, 0.75)]
    bad = read_quarantine(spark, out, "task_usage").collect()
    assert len(bad) == 1 and bad[0].start_time_us == 900 and bad[0].shard.endswith("part-00002-of-00003.csv.gz")

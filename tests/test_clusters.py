"""Workload types: measures per task, and the quality of the clusters."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from tracelens.operators.clusters import task_usage_clusters
from tracelens.sources.tables import read_table

SCHEMA = "job_id long, task_index int, start_time_us long, end_time_us long, cpu_rate double, canonical_memory_usage double"


def check_quality(got, k):
    measures = np.log([[r["mean_cpu"], r["mean_memory"], r["seconds"]] for r in got])
    spread = measures.std(axis=0)
    points = (measures - measures.mean(axis=0)) / np.where(spread > 1e-12, spread, 1)
    cluster = np.array([r["cluster"] for r in got])
    used = sorted(set(cluster.tolist()))
    assert set(used) <= set(range(k)) and (len(used) == k or len(np.unique(points.round(9), axis=0)) < k)
    centres = np.array([points[cluster == c].mean(axis=0) for c in used])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(points)), np.searchsorted(used, cluster)]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    return own.sum() / max((points**2).sum(), 1e-12)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_tables(spark, data_dir, name):
    tu = read_table(spark, f"{data_dir}/{name}", "task_usage")
    tasks = defaultdict(lambda: ([], [], []))
    for r in tu.collect():
        for of, value in zip(tasks[r["job_id"], r["task_index"]], (r["cpu_rate"], r["canonical_memory_usage"], (r["end_time_us"] - r["start_time_us"]) / 1e6)):
            if value is not None:
                of.append(value)
    want = {k: (np.mean(cpu), np.mean(memory), sum(seconds)) for k, (cpu, memory, seconds) in tasks.items() if cpu and memory}
    want = {k: v for k, v in want.items() if min(v) > 0}
    got = task_usage_clusters(tu).collect()
    assert len(got) == len(want)
    assert all(math.isclose(x, y, rel_tol=1e-9) for r in got for x, y in zip(r[2:5], want[r["job_id"], r["task_index"]]))
    share = check_quality(got, 8)
    assert share <= 0.5 or len(got) < 1000


def test_few_and_repeated_kinds_of_tasks(spark):
    # Made-up tasks: nearly all alike, a few single ones, and some that have no place in any cluster.
    kinds = [(0.5, 0.1, 300)] * 2000 + [(0.5, 0.1, 300 * i) for i in range(2, 6)]
    rows = [(1, i, 0, seconds * 1_000_000, cpu, memory) for i, (cpu, memory, seconds) in enumerate(kinds)]
    rows += [(2, 0, 0, 1_000_000, None, 0.1), (2, 1, 0, 1_000_000, 0.0, 0.1), (2, 2, 5, 5, 0.5, 0.1)]
    tu = spark.createDataFrame(rows, SCHEMA)
    got = task_usage_clusters(tu, k=5).collect()
    assert len(got) == len(kinds) and check_quality(got, 5) < 1e-9
    assert len({r["cluster"] for r in got if r["seconds"] == 300}) == 1
    assert check_quality(task_usage_clusters(tu, k=8).collect(), 8) < 1e-9
    assert {r["cluster"] for r in task_usage_clusters(tu.where("task_index < 9 and job_id = 1 and end_time_us = 300000000")).collect()} == {0}
    assert task_usage_clusters(tu.limit(0)).collect() == []

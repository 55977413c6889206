"""Sketch-based queries stay within their error bounds; sampling is stable."""

from __future__ import annotations

import math

from tracelens.operators import usage, workload
from tracelens.sources.tables import read_table


def test_distinct_machines_estimate(spark, data_dir):
    te = read_table(spark, f"{data_dir}/sf0.1", "task_events")
    exact = {r.job_id: r.n_machines for r in workload.machines_per_job(te).collect()}
    approx = {r.job_id: r.n_machines for r in workload.approx_distinct_machines_per_job(te).collect()}
    assert exact.keys() == approx.keys()
    within = sum(1 for j, e in exact.items()
                 if (e == 0 and approx[j] <= 1) or (e > 0 and abs(approx[j] - e) <= 0.05 * e))
    assert within >= 0.95 * len(exact)
    assert min(approx.values()) >= 0


def test_usage_quantiles_by_priority(spark, data_dir):
    te = read_table(spark, f"{data_dir}/sf0.01", "task_events")
    tu = read_table(spark, f"{data_dir}/sf0.01", "task_usage")
    per_priority = {}
    for r in usage.task_priority_vs_usage(te, tu).collect():
        per_priority.setdefault(r.priority, []).append(r.mean_cpu_usage)
    for r in usage.approx_task_usage_quantiles(te, tu).collect():
        vals = sorted(per_priority[r.priority])
        n = len(vals)
        assert r.n_tasks == n
        for q, got in ((0.5, r.p50_cpu), (0.95, r.p95_cpu)):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - rank) for k in ranks) <= 0.01 * n


def test_sample_is_stable_under_repartitioning(spark, data_dir):
    te = read_table(spark, f"{data_dir}/sf0.01", "task_events")
    tu = read_table(spark, f"{data_dir}/sf0.01", "task_usage")
    def rows(df):
        # Means are rounded: summation order may change the last bits.
        return {(r[0], r[1], round(r[2], 9), round(r[3], 9)) for r in df.collect()}
    a = rows(usage.sample_request_vs_usage(te, tu))
    b = rows(usage.sample_request_vs_usage(te.repartition(7), tu.repartition(3)))
    full = rows(usage.task_request_vs_usage(te, tu))
    assert a == b and len(a) == min(100, len(full)) and a <= full
    other_seed = rows(usage.sample_request_vs_usage(te, tu, seed=7))
    assert other_seed != a


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    te = read_table(spark, f"{data_dir}/odd", "task_events")
    base = sorted(tuple(r) for r in workload.job_size_distribution(te).collect())
    again = sorted(tuple(r) for r in workload.job_size_distribution(te.repartition(11, "job_id")).collect())
    assert base == again
    assert sum(n * j for n, j in base) == te.count()

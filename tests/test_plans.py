"""Physical-plan properties: JVM-only expressions, pushdown and pruning."""

from __future__ import annotations

import pytest

from tracelens.operators import models, usage
from tracelens.plans import jobs
from tracelens.sources.tables import read_table

BATCH_JOBS = [
    "cpu_capacity_distribution", "capacity_removal_summary", "distinct_machines_per_capacity_pair",
    "downtime_capacity_loss", "job_size_histogram", "machines_per_job", "class_agreement_counts",
    "frequency_rank", "eviction_rate_by_priority", "sample_request_vs_usage", "cpu_usage_by_priority",
    "request_usage_regression", "slot_request_usage_pairs", "sorted_slot_pairs", "user_cpu_consumption",
    "machine_cpu_thresholds", "hot_machine_event_histogram", "load_peaks_vs_evictions", "task_wait_times",
    "task_attempt_outcomes", "duplicate_row_report", "constrained_task_candidate_machines",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_filter_and_projection_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.cpu_capacity_distribution(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [In(cpus, [0.25,0.5,1.0])]" in plan
    assert "ReadSchema: struct<cpus:double>" in plan


def test_usage_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.load_peaks_vs_evictions(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<start_time_us:bigint,machine_id:bigint,cpu_rate:double>" in plan


def test_percentile_path_scans_usage_once(spark, data_dir):
    df = jobs.machine_cpu_thresholds(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    final_part = final.split("== Initial Plan ==")[0]
    assert final_part.count("FileScan parquet") == 1
    assert "ReusedExchange" in final_part


def test_sample_is_a_distributed_top_n(spark, data_dir):
    plan = _plan(jobs.sample_request_vs_usage(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_main_report_reads_large_tables_few_times(spark, data_dir):
    import re

    from tracelens.plans import reports

    df = reports.main_trace_analysis(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*task_events", final)) <= 2
    assert len(re.findall(r"FileScan parquet [^\n]*task_usage", final)) == 1


@pytest.mark.parametrize("name", ["hot_machine_event_distribution", "hot_machine_event_histogram", "hot_machine_events"])
def test_hot_machine_queries_scan_usage_once(spark, data_dir, name):
    import re

    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*task_usage", final)) == 1
    assert len(re.findall(r"FileScan parquet [^\n]*task_events", final)) == 1


def test_slot_pairs_and_task_profiles_aggregate_by_hash(spark, data_dir):
    te = read_table(spark, f"{data_dir}/sf0.01", "task_events")
    tu = read_table(spark, f"{data_dir}/sf0.01", "task_usage")
    for df in (usage.slot_request_usage_pairs(te, tu), models.task_profiles(te)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert models.task_profiles(te)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1

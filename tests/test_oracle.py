"""Each job against a DuckDB statement of what it returns.

Runs on the sf0.01 store and on the "odd" store, whose tables carry NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duckdb_connection
from tracelens.operators import capacity, constraints, hotspots, lifecycle, quality, scheduling, usage, workload
from tracelens.plans import jobs

CASES = {
    "cpu_capacity_distribution": (jobs.cpu_capacity_distribution, capacity.CPU_CAPACITY_DISTRIBUTION_SQL),
    "standard_cpu_events": (jobs.standard_cpu_events, capacity.STANDARD_CPU_EVENTS_SQL),
    "known_capacity_events": (jobs.known_capacity_events, capacity.KNOWN_CAPACITY_EVENTS_SQL),
    "capacity_pairs": (jobs.capacity_pairs, capacity.CAPACITY_PAIRS_SQL),
    "machine_removals": (jobs.machine_removals, capacity.MACHINE_REMOVALS_SQL),
    "cpu_memory_distribution": (jobs.cpu_memory_distribution, capacity.CPU_MEMORY_DISTRIBUTION_SQL),
    "total_capacity": (jobs.total_capacity, capacity.TOTAL_CAPACITY_SQL),
    "removed_capacity": (jobs.removed_capacity, capacity.REMOVED_CAPACITY_SQL),
    "capacity_removal_summary": (jobs.capacity_removal_summary, capacity.CAPACITY_REMOVAL_SUMMARY_SQL),
    "distinct_machines_per_cpu_capacity": (jobs.distinct_machines_per_cpu_capacity,
                                           capacity.DISTINCT_MACHINES_PER_CPU_CAPACITY_SQL),
    "distinct_machines_per_capacity_pair": (jobs.distinct_machines_per_capacity_pair,
                                            capacity.DISTINCT_MACHINES_PER_CAPACITY_PAIR_SQL),
    "events_per_job": (jobs.events_per_job, workload.EVENTS_PER_JOB_SQL),
    "mean_events_per_job": (jobs.mean_events_per_job, workload.MEAN_EVENTS_PER_JOB_SQL),
    "job_size_distribution": (jobs.job_size_distribution, workload.JOB_SIZE_DISTRIBUTION_SQL),
    "job_size_histogram": (jobs.job_size_histogram, workload.JOB_SIZE_HISTOGRAM_SQL),
    "distinct_tasks_per_job": (jobs.distinct_tasks_per_job, workload.DISTINCT_TASKS_PER_JOB_SQL),
    "machines_per_job": (jobs.machines_per_job, workload.MACHINES_PER_JOB_SQL),
    "job_modal_task_class": (jobs.job_modal_task_class, scheduling.JOB_MODAL_TASK_CLASS_SQL),
    "job_class_observations": (jobs.job_class_observations, scheduling.JOB_CLASS_OBSERVATIONS_SQL),
    "job_class_agreement": (jobs.job_class_agreement, scheduling.JOB_CLASS_AGREEMENT_SQL),
    "class_agreement_counts": (jobs.class_agreement_counts, scheduling.CLASS_AGREEMENT_COUNTS_SQL),
    "priority_by_class": (jobs.priority_by_class, scheduling.PRIORITY_BY_CLASS_SQL),
    "frequency_rank": (jobs.frequency_rank, scheduling.FREQUENCY_RANK_SQL),
    "low_priority_events": (jobs.low_priority_events, scheduling.LOW_PRIORITY_EVENTS_SQL),
    "low_priority_class_distribution": (jobs.low_priority_class_distribution,
                                        scheduling.LOW_PRIORITY_CLASS_DISTRIBUTION_SQL),
    "class_distribution": (jobs.class_distribution, scheduling.CLASS_DISTRIBUTION_SQL),
    "eviction_rate_by_priority": (jobs.eviction_rate_by_priority, scheduling.EVICTION_RATE_BY_PRIORITY_SQL),
    "task_modal_priority": (jobs.task_modal_priority, scheduling.TASK_MODAL_PRIORITY_SQL),
    "task_mean_cpu_request": (jobs.task_mean_cpu_request, usage.TASK_MEAN_CPU_REQUEST_SQL),
    "task_mean_cpu_usage": (jobs.task_mean_cpu_usage, usage.TASK_MEAN_CPU_USAGE_SQL),
    "task_request_vs_usage": (jobs.task_request_vs_usage, usage.TASK_REQUEST_VS_USAGE_SQL),
    "task_priority_vs_usage": (jobs.task_priority_vs_usage, usage.TASK_PRIORITY_VS_USAGE_SQL),
    "cpu_usage_by_priority": (jobs.cpu_usage_by_priority, usage.CPU_USAGE_BY_PRIORITY_SQL),
    "priority_mean_cpu": (jobs.priority_mean_cpu, usage.PRIORITY_MEAN_CPU_SQL),
    "request_usage_correlation": (jobs.request_usage_correlation, usage.REQUEST_USAGE_CORRELATION_SQL),
    "request_usage_regression": (jobs.request_usage_regression, usage.REQUEST_USAGE_REGRESSION_SQL),
    "slot_cpu_observations": (jobs.slot_cpu_observations, usage.SLOT_CPU_OBSERVATIONS_SQL),
    "slot_request_usage_pairs": (jobs.slot_request_usage_pairs, usage.SLOT_REQUEST_USAGE_PAIRS_SQL),
    "slot_pair_extremes": (jobs.slot_pair_extremes, usage.SLOT_PAIR_EXTREMES_SQL),
    "task_time_weighted_cpu": (jobs.task_time_weighted_cpu, usage.TASK_TIME_WEIGHTED_CPU_SQL),
    "cluster_hourly_cpu_usage": (jobs.cluster_hourly_cpu_usage, usage.CLUSTER_HOURLY_CPU_USAGE_SQL),
    "user_cpu_consumption": (jobs.user_cpu_consumption, usage.USER_CPU_CONSUMPTION_SQL),
    "machine_mean_cpu": (jobs.machine_mean_cpu, hotspots.MACHINE_MEAN_CPU_SQL),
    "machine_cpu_thresholds": (jobs.machine_cpu_thresholds, hotspots.MACHINE_CPU_THRESHOLDS_SQL),
    "hot_machines": (jobs.hot_machines, hotspots.HOT_MACHINES_SQL),
    "hot_machine_events": (jobs.hot_machine_events, hotspots.HOT_MACHINE_EVENTS_SQL),
    "hot_machine_event_distribution": (jobs.hot_machine_event_distribution,
                                       hotspots.HOT_MACHINE_EVENT_DISTRIBUTION_SQL),
    "hot_machine_event_histogram": (jobs.hot_machine_event_histogram, hotspots.HOT_MACHINE_EVENT_HISTOGRAM_SQL),
    "load_peaks_vs_evictions": (jobs.load_peaks_vs_evictions, hotspots.LOAD_PEAKS_VS_EVICTIONS_SQL),
    "job_durations": (jobs.job_durations, lifecycle.JOB_DURATIONS_SQL),
    "task_wait_times": (jobs.task_wait_times, lifecycle.TASK_WAIT_TIMES_SQL),
    "task_attempt_outcomes": (jobs.task_attempt_outcomes, lifecycle.TASK_ATTEMPT_OUTCOMES_SQL),
    "mandatory_field_nulls": (jobs.mandatory_field_nulls, quality.MANDATORY_FIELD_NULLS_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, quality.DUPLICATE_ROW_REPORT_SQL),
    "out_of_domain_codes": (jobs.out_of_domain_codes, quality.OUT_OF_DOMAIN_CODES_SQL),
    "constraint_attribute_frequency": (jobs.constraint_attribute_frequency,
                                       constraints.CONSTRAINT_ATTRIBUTE_FREQUENCY_SQL),
    "capacity_timeline": (jobs.capacity_timeline, capacity.CAPACITY_TIMELINE_SQL),
    "task_resubmissions_by_priority": (jobs.task_resubmissions_by_priority,
                                       scheduling.TASK_RESUBMISSIONS_BY_PRIORITY_SQL),
}

ORDERED = {"sorted_slot_pairs": (jobs.sorted_slot_pairs, usage.SORTED_SLOT_PAIRS_SQL)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duckdb_connection(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_oracle(spark, store, name):
    path, con = store
    job, sql = CASES[name]
    assert_same(job(spark, path), con, sql)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_matches_oracle(spark, store, name):
    path, con = store
    job, sql = ORDERED[name]
    assert_same(job(spark, path), con, sql, ordered=True)

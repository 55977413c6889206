"""One job per analysis: read a typed trace store, return the result.

Every function takes ``(spark, root)``, where ``root`` is a folder holding
the typed tables as ``<table>.parquet`` (see :mod:`tracelens.sources.tables`),
and returns a lazy DataFrame; the caller chooses the action or sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.operators import (
    capacity, change_points, clusters, constraints, contention, hotspots, lifecycle, models, patterns, programs, quality,
    scheduling, usage, workload,
)
from tracelens.sources import tables
from tracelens.sources.schemas import SCHEMAS


def _me(spark, root):
    return tables.machine_events(spark, root)


def _je(spark, root):
    return tables.job_events(spark, root)


def _te(spark, root):
    return tables.task_events(spark, root)


def _tu(spark, root):
    return tables.task_usage(spark, root)


def _all(spark, root):
    return {name: tables.read_table(spark, root, name) for name in SCHEMAS}


# Capacity (machine events).
def cpu_capacity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Event rows per standard CPU capacity level."""
    return capacity.cpu_capacity_distribution(_me(spark, root))


def standard_cpu_events(spark: SparkSession, root: str) -> DataFrame:
    """Machine events at a standard CPU capacity level."""
    return capacity.standard_cpu_events(_me(spark, root))


def known_capacity_events(spark: SparkSession, root: str) -> DataFrame:
    """Machine events with a known CPU capacity."""
    return capacity.known_capacity_events(_me(spark, root))


def capacity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """(cpus, memory) of machine events with at least one known."""
    return capacity.capacity_pairs(_me(spark, root))


def machine_removals(spark: SparkSession, root: str) -> DataFrame:
    """Machine REMOVE events."""
    return capacity.machine_removals(_me(spark, root))


def cpu_memory_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Event rows per (cpus, memory) pair."""
    return capacity.cpu_memory_distribution(_me(spark, root))


def total_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Capacity sums over all machine event rows."""
    return capacity.total_capacity(_me(spark, root))


def removed_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Capacity sums over REMOVE rows."""
    return capacity.removed_capacity(_me(spark, root))


def capacity_removal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total and removed capacity with removed shares."""
    return capacity.capacity_removal_summary(_me(spark, root))


def distinct_machines_per_cpu_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct machines per latest known CPU capacity."""
    return capacity.distinct_machines_per_cpu_capacity(_me(spark, root))


def distinct_machines_per_capacity_pair(spark: SparkSession, root: str) -> DataFrame:
    """Distinct machines per latest known (cpus, memory)."""
    return capacity.distinct_machines_per_capacity_pair(_me(spark, root))


def downtime_capacity_loss(spark: SparkSession, root: str) -> DataFrame:
    """Capacity-time lost to machines out of service."""
    return capacity.downtime_capacity_loss(_me(spark, root))


def capacity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Machines and capacity in service per trace hour."""
    return capacity.capacity_timeline(_me(spark, root))


# Job sizes (task events).
def events_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Task event rows per job."""
    return workload.events_per_job(_te(spark, root))


def mean_events_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean task event rows per job."""
    return workload.mean_events_per_job(_te(spark, root))


def job_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per number of task event rows."""
    return workload.job_size_distribution(_te(spark, root))


def job_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Unit-bin histogram of job sizes."""
    return workload.job_size_histogram(_te(spark, root))


def distinct_tasks_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean distinct tasks per job."""
    return workload.distinct_tasks_per_job(_te(spark, root))


def machines_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tasks and machines per job."""
    return workload.machines_per_job(_te(spark, root))


def approx_distinct_machines_per_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct machines per job."""
    return workload.approx_distinct_machines_per_job(_te(spark, root))


# Scheduling class and priority.
def job_modal_task_class(spark: SparkSession, root: str) -> DataFrame:
    """Modal task scheduling class per job."""
    return scheduling.job_modal_task_class(_te(spark, root))


def job_class_observations(spark: SparkSession, root: str) -> DataFrame:
    """Job event classes plus modal task classes."""
    return scheduling.job_class_observations(_je(spark, root), _te(spark, root))


def job_class_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreed class per job, -1 on disagreement."""
    return scheduling.job_class_agreement(_je(spark, root), _te(spark, root))


def class_agreement_counts(spark: SparkSession, root: str) -> DataFrame:
    """Jobs per class-agreement outcome."""
    return scheduling.class_agreement_counts(_je(spark, root), _te(spark, root))


def priority_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Task event rows per (class, priority)."""
    return scheduling.priority_by_class(_te(spark, root))


def frequency_rank(spark: SparkSession, root: str) -> DataFrame:
    """Priorities ranked by frequency within each class."""
    return scheduling.priority_frequency_rank(_te(spark, root))


def low_priority_events(spark: SparkSession, root: str) -> DataFrame:
    """Task events at priority 3 or less."""
    return scheduling.low_priority_events(_te(spark, root))


def low_priority_class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class mix of low-priority task events."""
    return scheduling.low_priority_class_distribution(_te(spark, root))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Class mix of all task events."""
    return scheduling.class_distribution(_te(spark, root))


def eviction_rate_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Share of tasks ever evicted per priority."""
    return scheduling.eviction_rate_by_priority(_te(spark, root))


def task_resubmissions_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Submissions, evictions and failures of tasks per priority."""
    return scheduling.task_resubmissions_by_priority(_te(spark, root))


# Requested versus used CPU.
def task_mean_cpu_request(spark: SparkSession, root: str) -> DataFrame:
    """Mean CPU request per task."""
    return usage.task_mean_cpu_request(_te(spark, root))


def task_mean_cpu_usage(spark: SparkSession, root: str) -> DataFrame:
    """Mean CPU rate per task."""
    return usage.task_mean_cpu_usage(_tu(spark, root))


def task_request_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per task mean request beside mean usage."""
    return usage.task_request_vs_usage(_te(spark, root), _tu(spark, root))


def sample_request_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Seeded sample of 100 tasks' request and usage."""
    return usage.sample_request_vs_usage(_te(spark, root), _tu(spark, root))


def task_modal_priority(spark: SparkSession, root: str) -> DataFrame:
    """Modal priority per task."""
    return usage.task_modal_priority(_te(spark, root))


def task_priority_vs_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per task modal priority beside mean usage."""
    return usage.task_priority_vs_usage(_te(spark, root), _tu(spark, root))


def cpu_usage_by_priority(spark: SparkSession, root: str) -> DataFrame:
    """Sum of per-task mean usage per priority."""
    return usage.cpu_usage_by_priority(_te(spark, root), _tu(spark, root))


def priority_mean_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Task count, mean and total usage per priority."""
    return usage.priority_mean_cpu(_te(spark, root), _tu(spark, root))


def approx_task_usage_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 95th percentile usage per priority."""
    return usage.approx_task_usage_quantiles(_te(spark, root), _tu(spark, root))


def request_usage_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of per-task request and usage."""
    return usage.request_usage_correlation(_te(spark, root), _tu(spark, root))


def request_usage_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares line of usage on request."""
    return usage.request_usage_regression(_te(spark, root), _tu(spark, root))


def slot_cpu_observations(spark: SparkSession, root: str) -> DataFrame:
    """CPU observations per (machine, task index) slot."""
    return usage.slot_cpu_observations(_te(spark, root), _tu(spark, root))


def slot_request_usage_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Slots with exactly two observations, as value pairs."""
    return usage.slot_request_usage_pairs(_te(spark, root), _tu(spark, root))


def sorted_slot_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Slot value pairs in ascending order."""
    return usage.sorted_slot_pairs(_te(spark, root), _tu(spark, root))


def slot_pair_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Lowest and highest slot value pairs."""
    return usage.slot_pair_extremes(_te(spark, root), _tu(spark, root))


def task_time_weighted_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Period-weighted CPU and core-seconds per task."""
    return usage.task_time_weighted_cpu(_tu(spark, root))


def cluster_hourly_cpu_usage(spark: SparkSession, root: str) -> DataFrame:
    """Cluster core-hours per trace hour."""
    return usage.cluster_hourly_cpu_usage(_tu(spark, root))


def user_cpu_consumption(spark: SparkSession, root: str) -> DataFrame:
    """Core-seconds per user."""
    return usage.user_cpu_consumption(_je(spark, root), _tu(spark, root))


# Busy machines.
def machine_mean_cpu(spark: SparkSession, root: str) -> DataFrame:
    """Mean CPU rate per machine."""
    return hotspots.machine_mean_cpu(_tu(spark, root))


def machine_cpu_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """p99, p90 and p50 upper order statistics of machine means."""
    return hotspots.machine_cpu_thresholds(_tu(spark, root))


def approx_machine_cpu_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimates of the machine-mean thresholds."""
    return hotspots.approx_machine_cpu_thresholds(_tu(spark, root))


def hot_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines in each percentile cohort."""
    return hotspots.hot_machines(_tu(spark, root))


def hot_machine_events(spark: SparkSession, root: str) -> DataFrame:
    """Task events on the p99 cohort's machines."""
    return hotspots.hot_machine_events(_te(spark, root), _tu(spark, root))


def hot_machine_event_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Event-type counts on each cohort's machines."""
    return hotspots.hot_machine_event_distribution(_te(spark, root), _tu(spark, root))


def hot_machine_event_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin event-code histogram per cohort."""
    return hotspots.hot_machine_event_histogram(_te(spark, root), _tu(spark, root))


def load_peaks_vs_evictions(spark: SparkSession, root: str) -> DataFrame:
    """CPU load beside evictions per machine and five-minute bucket."""
    return hotspots.load_peaks_vs_evictions(_te(spark, root), _tu(spark, root))


# Life cycles and current state.
def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Submission-to-end duration per job."""
    return lifecycle.job_durations(_je(spark, root))


def task_wait_times(spark: SparkSession, root: str) -> DataFrame:
    """First submission to first scheduling per task."""
    return lifecycle.task_wait_times(_te(spark, root))


def task_attempt_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Life-cycle event counts per task."""
    return lifecycle.task_attempt_outcomes(_te(spark, root))


# Data quality.
def mandatory_field_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of mandatory columns."""
    return quality.mandatory_field_nulls(_all(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per table."""
    return quality.duplicate_row_report(_all(spark, root))


def out_of_domain_codes(spark: SparkSession, root: str) -> DataFrame:
    """Coded values outside their declared domains."""
    return quality.out_of_domain_codes(_all(spark, root))


def trace_reference_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Keys of each table that the table describing them lacks."""
    return quality.trace_reference_gaps(_all(spark, root))


# Tasks on their machines through time.
def machine_peak_requests(spark: SparkSession, root: str) -> DataFrame:
    """Most tasks and most requested CPU at one instant per machine."""
    return contention.machine_peak_requests(_tu(spark, root), _te(spark, root), _me(spark, root))


def eviction_successors(spark: SparkSession, root: str) -> DataFrame:
    """Priority and delay of the task that follows each eviction."""
    return contention.eviction_successors(_te(spark, root))


def usage_vs_request_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Usage of each measurement period beside the request valid at its start."""
    return contention.usage_vs_request_in_force(_tu(spark, root), _te(spark, root))


def cpu_time_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Core-hours per priority and outcome of the run they went into."""
    return contention.cpu_time_by_outcome(_tu(spark, root), _te(spark, root))


def machine_load_change_points(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a machine's CPU load moves to another level."""
    return change_points.machine_load_change_points(_tu(spark, root))


# Frequent patterns.
def frequent_constraint_sets(spark: SparkSession, root: str) -> DataFrame:
    """Machine attributes that tasks constrain together."""
    return patterns.frequent_constraint_sets(tables.task_constraints(spark, root))


def frequent_task_histories(spark: SparkSession, root: str) -> DataFrame:
    """Orders of events that lead up to evictions."""
    return patterns.frequent_task_histories(_te(spark, root))


# Workload types and recurring programs.
def task_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Tasks in eight groups of similar CPU, memory and running time."""
    return clusters.task_usage_clusters(_tu(spark, root))


def program_run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Each run of a program beside the run before it."""
    return programs.program_run_comparison(_je(spark, root), _tu(spark, root))


# Placement constraints and machine attributes.
def constraint_attribute_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Tasks, jobs and rows per constrained attribute and operator."""
    return constraints.constraint_attribute_frequency(tables.task_constraints(spark, root))


def constrained_task_candidate_machines(spark: SparkSession, root: str) -> DataFrame:
    """Machines satisfying each constrained task's constraints."""
    return constraints.constrained_task_candidate_machines(
        tables.task_constraints(spark, root), tables.machine_attributes(spark, root))


def machine_attribute_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current attribute values per machine, computed from all changes at once."""
    return constraints.machine_attribute_snapshot(tables.machine_attributes(spark, root))


def task_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest event per task, computed from all task events at once."""
    return lifecycle.task_current_state(_te(spark, root))


def machine_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Service state and capacities per machine, computed from all events at once."""
    return lifecycle.machine_current_state(_me(spark, root))


# Models.
def eviction_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Fitted eviction probability of every task."""
    return models.eviction_risk_model(_te(spark, root))

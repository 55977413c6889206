"""Hand-computed results on a miniature trace read from gzip shards."""

from __future__ import annotations

import pytest

from tests.tiny_trace import write_trace
from tracelens.operators import capacity, hotspots, scheduling, usage, workload
from tracelens.sources.csv_shards import scan_table, shard_glob


@pytest.fixture(scope="module")
def trace(spark, tmp_path_factory):
    root = write_trace(str(tmp_path_factory.mktemp("tiny")))
    return {t: scan_table(spark, shard_glob(root, t), t)
            for t in ("machine_events", "job_events", "task_events", "task_usage")}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, x) for x in r))


def test_capacity(trace):
    me = trace["machine_events"]
    assert rows(capacity.cpu_capacity_distribution(me)) == [(0.25, 1), (0.5, 3), (1.0, 2)]
    assert rows(capacity.cpu_memory_distribution(me)) == [
        (0.25, 0.25, 1), (0.5, 0.25, 3), (0.75, None, 1), (1.0, 1.0, 2)]
    assert rows(capacity.total_capacity(me)) == [(4.5, 3.0)]
    assert rows(capacity.removed_capacity(me)) == [(1.5, 1.25)]
    summary = capacity.capacity_removal_summary(me).collect()[0]
    assert summary.removed_cpu_share == pytest.approx(1.5 / 4.5)


def test_job_sizes(trace):
    te = trace["task_events"]
    assert rows(workload.events_per_job(te)) == [(10, 3), (20, 2), (30, 1)]
    assert rows(workload.mean_events_per_job(te)) == [(2.0,)]
    assert rows(workload.job_size_distribution(te)) == [(1, 1), (2, 1), (3, 1)]
    assert rows(workload.job_size_histogram(te)) == [(1, 1), (2, 1), (3, 1)]


def test_classes_and_priorities(trace):
    je, te = trace["job_events"], trace["task_events"]
    assert rows(scheduling.job_modal_task_class(te)) == [(10, 0), (20, 2), (30, 1)]
    assert rows(scheduling.job_class_agreement(je, te)) == [(10, 0), (20, -1), (30, 1), (6000000000, 3)]
    assert rows(scheduling.class_agreement_counts(je, te)) == [(-1, 1), (0, 1), (1, 1), (3, 1)]
    assert rows(scheduling.priority_by_class(te)) == [(0, 10, 2), (1, 0, 1), (2, 3, 1), (2, 10, 1), (3, 4, 1)]
    assert rows(scheduling.low_priority_class_distribution(te)) == [(1, 1), (2, 1)]
    assert rows(scheduling.class_distribution(te)) == [(0, 2), (1, 1), (2, 2), (3, 1)]
    assert rows(scheduling.priority_frequency_rank(te)) == [
        (0, 10, 2, 1), (1, 0, 1, 1), (2, 3, 1, 1), (2, 10, 1, 2), (3, 4, 1, 1)]


def test_request_and_usage(trace):
    te, tu = trace["task_events"], trace["task_usage"]
    assert rows(usage.task_mean_cpu_request(te)) == [(10, 0, 0.5), (20, 0, 0.125), (30, 0, 0.5)]
    assert rows(usage.task_mean_cpu_usage(tu)) == [(10, 0, 0.375), (20, 0, 0.125), (40, 2, 0.75)]
    assert rows(usage.task_modal_priority(te)) == [(10, 0, 10), (20, 0, 3), (20, 1, 4), (30, 0, 0)]
    assert rows(usage.cpu_usage_by_priority(te, tu)) == [(3, 0.125), (10, 0.375)]
    assert rows(usage.task_request_vs_usage(te, tu)) == [(10, 0, 0.5, 0.375), (20, 0, 0.125, 0.125)]
    assert rows(usage.task_priority_vs_usage(te, tu)) == [(10, 0, 10, 0.375), (20, 0, 3, 0.125)]
    assert rows(usage.sample_request_vs_usage(te, tu)) == [(10, 0, 0.5, 0.375), (20, 0, 0.125, 0.125)]


def test_slot_pairs(trace):
    te, tu = trace["task_events"], trace["task_usage"]
    assert rows(usage.slot_request_usage_pairs(te, tu)) == [(2, 0, 0.125, 0.0625, 1), (3, 2, 0.5, 0.75, 0)]
    assert [tuple(r) for r in usage.sorted_slot_pairs(te, tu).collect()] == [(0.125, 0.0625), (0.5, 0.75)]
    assert rows(usage.slot_pair_extremes(te, tu)) == [(0.125, 0.0625, 0.5, 0.75)]


def test_hot_machines(trace):
    te, tu = trace["task_events"], trace["task_usage"]
    assert rows(hotspots.machine_mean_cpu(tu)) == [(1, 0.375), (2, 0.125), (3, 0.75)]
    assert rows(hotspots.machine_cpu_thresholds(tu)) == [(50, 0.375), (90, 0.75), (99, 0.75)]
    assert rows(hotspots.hot_machines(tu)) == [(50, 1, 0.375), (50, 3, 0.75), (90, 3, 0.75), (99, 3, 0.75)]
    assert rows(hotspots.hot_machine_event_distribution(te, tu)) == [(50, 1, 3), (50, 2, 1), (90, 1, 2), (99, 1, 2)]
    assert rows(hotspots.hot_machine_event_histogram(te, tu)) == [(50, 0, 3), (50, 9, 1), (90, 5, 2), (99, 5, 2)]


def test_empty_tables_follow_sql(spark, trace):
    me = trace["machine_events"].limit(0)
    te = trace["task_events"].limit(0)
    assert rows(capacity.total_capacity(me)) == [(None, None)]
    assert rows(capacity.removed_capacity(me)) == [(None, None)]
    assert rows(workload.mean_events_per_job(te)) == [(None,)]
    assert rows(workload.distinct_tasks_per_job(te)) == [(0, None)]
    assert rows(usage.slot_pair_extremes(te, trace["task_usage"].limit(0))) == [(None, None, None, None)]
    assert rows(workload.events_per_job(te)) == []

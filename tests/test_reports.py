"""The end-to-end reports agree with the operators they summarise."""

from __future__ import annotations

import pytest

from tracelens.operators import hotspots, scheduling, usage, workload
from tracelens.plans import reports
from tracelens.sources.tables import read_table


def _section(report, question, measure):
    return {r.key: r.value for r in report.where((report.question == question) & (report.measure == measure)).collect()}


def _keyed(df, keys, value):
    out = {}
    for r in df.collect():
        key = ",".join(f"{k}={'NULL' if r[k] is None else r[k]}" for k in keys)
        out[key] = float(r[value])
    return out


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_main_report_matches_operators(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    te = read_table(spark, root, "task_events")
    je = read_table(spark, root, "job_events")
    report = reports.main_trace_analysis(spark, root).cache()
    assert _section(report, "q3_events_per_job", "mean_events")[None] == pytest.approx(
        workload.mean_events_per_job(te).first().mean_events)
    assert _section(report, "q4_class_agreement", "n_jobs") == _keyed(
        scheduling.class_agreement_counts(je, te), ["agreed_class"], "n_jobs")
    assert _section(report, "q4_priority_by_class", "freq_rank") == _keyed(
        scheduling.priority_frequency_rank(te), ["scheduling_class", "priority"], "freq_rank")
    assert _section(report, "q5_low_priority_classes", "n_events") == _keyed(
        scheduling.low_priority_class_distribution(te), ["scheduling_class"], "n_events")
    assert _section(report, "q5_all_classes", "n_events") == _keyed(
        scheduling.class_distribution(te), ["scheduling_class"], "n_events")
    assert _section(report, "q6_job_sizes", "n_jobs") == _keyed(
        workload.job_size_distribution(te), ["n_events"], "n_jobs")
    report.unpersist()


def test_lab_report_sections(spark, data_dir):
    report = reports.lab_trace_analysis(spark, f"{data_dir}/sf0.01")
    questions = {r.question for r in report.select("question").distinct().collect()}
    assert questions == {"q7_sampled_request_vs_usage", "q7_request_usage_correlation", "q8_usage_by_priority",
                         "q9_thresholds", "q9_hot_machine_events"}
    assert report.where(report.question == "q7_sampled_request_vs_usage").select("key").distinct().count() == 100


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_lab_report_matches_operators(spark, data_dir, store):
    root = f"{data_dir}/{store}"
    te = read_table(spark, root, "task_events")
    tu = read_table(spark, root, "task_usage")
    report = reports.lab_trace_analysis(spark, root).cache()
    by_priority = _section(report, "q8_usage_by_priority", "total_mean_cpu")
    want = _keyed(usage.cpu_usage_by_priority(te, tu), ["priority"], "total_mean_cpu")
    assert by_priority.keys() == want.keys()
    assert all(by_priority[k] == pytest.approx(want[k]) for k in want)
    corr = usage.request_usage_correlation(te, tu).first()
    assert _section(report, "q7_request_usage_correlation", "n_tasks")[None] == corr.n_tasks
    assert _section(report, "q7_request_usage_correlation", "correlation")[None] == pytest.approx(corr.correlation)
    sampled = _section(report, "q7_sampled_request_vs_usage", "mean_cpu_usage")
    want_sample = _keyed(usage.sample_request_vs_usage(te, tu), ["job_id", "task_index"], "mean_cpu_usage")
    assert sampled.keys() == want_sample.keys()
    assert _section(report, "q9_hot_machine_events", "n_events") == _keyed(
        hotspots.hot_machine_event_distribution(te, tu), ["pct", "event_type"], "n_events")
    report.unpersist()

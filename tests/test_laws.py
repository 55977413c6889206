"""Laws that tie the analyses together, checked on the store with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tracelens.plans import jobs
from tracelens.sources.tables import read_table


@pytest.fixture(scope="module")
def store(data_dir):
    return f"{data_dir}/odd"


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_counts_sum_to_rows(spark, store):
    n_te = read_table(spark, store, "task_events").count()
    assert _sum(jobs.events_per_job(spark, store), "n_events") == n_te
    assert _sum(jobs.priority_by_class(spark, store), "n_events") == n_te
    assert _sum(jobs.class_distribution(spark, store), "n_events") == n_te
    sizes = jobs.job_size_distribution(spark, store)
    assert _sum(sizes.select((F.col("n_events") * F.col("n_jobs")).alias("x")), "x") == n_te


def test_capacity_laws(spark, store):
    me = read_table(spark, store, "machine_events")
    both_null = me.where(F.col("cpus").isNull() & F.col("memory").isNull()).count()
    assert jobs.capacity_pairs(spark, store).count() == me.count() - both_null
    assert _sum(jobs.cpu_memory_distribution(spark, store), "n_events") == me.count() - both_null
    kept = me.where(F.col("cpus").isin(0.25, 0.5, 1.0)).count()
    assert _sum(jobs.cpu_capacity_distribution(spark, store), "n_events") == kept


def test_class_agreement_laws(spark, store):
    agreement = jobs.job_class_agreement(spark, store)
    assert _sum(jobs.class_agreement_counts(spark, store), "n_jobs") == agreement.count()
    je = read_table(spark, store, "job_events")
    modal = jobs.job_modal_task_class(spark, store)
    expected = je.where(F.col("scheduling_class").isNotNull()).count() + modal.where(
        F.col("scheduling_class").isNotNull()).count()
    assert jobs.job_class_observations(spark, store).count() == expected


def test_usage_by_priority_laws(spark, store):
    per_task = jobs.task_priority_vs_usage(spark, store)
    total = _sum(per_task, "mean_cpu_usage")
    assert _sum(jobs.cpu_usage_by_priority(spark, store), "total_mean_cpu") == pytest.approx(total)
    assert _sum(jobs.priority_mean_cpu(spark, store), "total_cpu") == pytest.approx(total)
    pairs = jobs.task_request_vs_usage(spark, store).count()
    assert pairs <= min(jobs.task_mean_cpu_request(spark, store).count(),
                        jobs.task_mean_cpu_usage(spark, store).count())


def test_bounds(spark, store):
    for r in jobs.eviction_rate_by_priority(spark, store).collect():
        assert 0.0 <= r.eviction_rate <= 1.0
    corr = jobs.request_usage_correlation(spark, store).first().correlation
    assert corr is None or -1.0 <= corr <= 1.0
    for r in jobs.duplicate_row_report(spark, store).collect():
        assert 0 <= r.n_repeated < r.n_rows
    assert jobs.mandatory_field_nulls(spark, store).count() == 25


def test_cohort_event_counts_nest(spark, store):
    counts = {(r.pct, r.event_type): r.n_events for r in jobs.hot_machine_event_distribution(spark, store).collect()}
    for (pct, event), n in counts.items():
        if pct == 99:
            assert n <= counts.get((90, event), 0) <= counts.get((50, event), 0)
    hist = jobs.hot_machine_event_histogram(spark, store)
    per_pct = {r.pct: r.n for r in hist.groupBy("pct").agg(F.sum("n_events").alias("n")).collect()}
    for pct in per_pct:
        assert per_pct[pct] == sum(n for (p, _), n in counts.items() if p == pct)

"""Edge cases of histograms, cohorts, blanks and numeric ordering (invented rows)."""

from __future__ import annotations

from tracelens.operators import hotspots, usage, workload
from tracelens.sources.schemas import TASK_EVENTS, TASK_USAGE


def _te(spark, rows):
    """Task events from (job, task, machine, event, priority, cpu_request) tuples."""
    full = [(i, None, j, t, m, e, "u", 0, p, c, None, None, False) for i, (j, t, m, e, p, c) in enumerate(rows)]
    return spark.createDataFrame(full, TASK_EVENTS)


def _tu(spark, rows):
    """Task usage from (job, task, machine, cpu_rate, sampled) tuples."""
    full = [(i, i + 300, j, t, m, r) + (None,) * 12 + (False, s) for i, (j, t, m, r, s) in enumerate(rows)]
    return spark.createDataFrame(full, TASK_USAGE)


def test_histogram_drops_sizes_beyond_last_edge(spark):
    # Jobs of sizes 1, 4, 5 and 50: k = 4 distinct sizes, edges 0..5.
    rows = [(1, 0, 1, 0, 0, 0.1)]
    rows += [(2, i, 1, 0, 0, 0.1) for i in range(4)]
    rows += [(3, i, 1, 0, 0, 0.1) for i in range(5)]
    rows += [(4, i, 1, 0, 0, 0.1) for i in range(50)]
    te = _te(spark, rows)
    assert sorted(tuple(r) for r in workload.job_size_histogram(te).collect()) == [(1, 1), (4, 2)]
    assert sorted(tuple(r) for r in workload.job_size_distribution(te).collect()) == [(1, 1), (4, 1), (5, 1), (50, 1)]


def test_equal_means_put_every_machine_in_every_cohort(spark):
    tu = _tu(spark, [(1, 0, m, 0.5, 0.5) for m in range(7)])
    cohorts = {}
    for r in hotspots.hot_machines(tu).collect():
        cohorts.setdefault(r.pct, set()).add(r.machine_id)
    assert cohorts == {99: set(range(7)), 90: set(range(7)), 50: set(range(7))}


def test_blank_first_request_is_skipped(spark):
    te = _te(spark, [(1, 0, 1, 0, 0, None), (1, 0, 1, 1, 0, 0.5)])
    assert [tuple(r) for r in usage.task_mean_cpu_request(te).collect()] == [(1, 0, 0.5)]


def test_slot_pairs_sort_numerically(spark):
    # 6e-05 sorts before 0.5 as a number (it would not as text).
    te = _te(spark, [(1, 0, 1, 0, 0, 6e-05), (1, 1, 2, 0, 0, 0.5)])
    tu = _tu(spark, [(1, 0, 1, 0.1, 0.75), (1, 1, 2, 0.1, 0.25)])
    got = [tuple(r) for r in usage.sorted_slot_pairs(te, tu).collect()]
    assert got == [(6e-05, 0.75), (0.5, 0.25)]
    ext = usage.slot_pair_extremes(te, tu).first()
    assert (ext.low_first, ext.low_second, ext.high_first, ext.high_second) == (6e-05, 0.75, 0.5, 0.25)


def test_modal_priority_keeps_two_digit_values(spark):
    te = _te(spark, [(1, 0, 1, 0, 11, 0.1), (1, 0, 1, 1, 11, 0.1), (1, 0, 1, 2, 1, 0.1), (2, 0, 1, 0, 10, 0.1),
                     (2, 0, 1, 1, 3, 0.1)])
    got = sorted(tuple(r) for r in usage.task_modal_priority(te).collect())
    assert got == [(1, 0, 11), (2, 0, 3)]

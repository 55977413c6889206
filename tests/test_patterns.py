"""Frequent constraint sets and histories before evictions against plain counting."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tracelens.operators.patterns import frequent_constraint_sets, frequent_task_histories
from tracelens.sources.tables import read_table

EVENTS = "job_id long, task_index int, time_us long, event_type int"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def store(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("min_percent", [1, 7])
def test_constraint_sets(spark, store, min_percent):
    tasks = defaultdict(set)
    tc = read_table(spark, store, "task_constraints")
    for r in tc.collect():
        tasks[r["job_id"], r["task_index"]].add(r["attribute_name"])
    holders = defaultdict(list)
    for task, names in tasks.items():
        for size in range(2, len(names) + 1):
            for of in combinations(sorted(names), size):
                holders[of].append(task)
    want = {(of, len(by), len({job for job, _ in by})) for of, by in holders.items() if len(by) * 100 >= min_percent * len(tasks)}
    got = [(tuple(r["attribute_names"]), r["n_tasks"], r["n_jobs"]) for r in frequent_constraint_sets(tc, min_percent).collect()]
    assert len(got) == len(want) and set(got) == want


def test_jobs_whose_tasks_differ(spark):
    rows = [(1, 0, "a"), (1, 0, "b"), (1, 1, "a"), (1, 1, "b"), (1, 1, "c"), (2, 0, "b"), (2, 0, "a"), (2, 0, "a"), (3, 0, "a"), (3, 1, "b")]
    tc = spark.createDataFrame(rows, "job_id long, task_index int, attribute_name string")
    got = {tuple(r["attribute_names"]): (r["n_tasks"], r["n_jobs"]) for r in frequent_constraint_sets(tc).collect()}
    assert got == {("a", "b"): (3, 2), ("a", "c"): (1, 1), ("b", "c"): (1, 1), ("a", "b", "c"): (1, 1)}
    assert frequent_constraint_sets(tc.limit(0)).collect() == []


def expected(events, min_percent):
    histories = defaultdict(set)
    for job, task, time, kind in events:
        histories[job, task].add((time, kind))
    before, places = Counter(), Counter()
    for of in histories.values():
        kinds = [kind for _, kind in sorted(of)]
        for begin in range(len(kinds)):
            for end in range(begin + 1, len(kinds) + 1):
                places[tuple(kinds[begin:end])] += 1
                before[tuple(kinds[begin:end])] += kinds[end : end + 1] == [2]
    n = sum(kind == 2 for of in histories.values() for _, kind in of)
    return {of: (k, places[of]) for of, k in before.items() if k and k * 100 >= min_percent * n}


def test_histories(spark, store):
    te = read_table(spark, store, "task_events").select("job_id", "task_index", "time_us", "event_type")
    got = frequent_task_histories(te).collect()
    want = expected(map(tuple, te.collect()), 1)
    assert want and len(got) == len(want) and {tuple(r["events"]): (r["n_evictions"], r["n_occurrences"]) for r in got} == want
    assert all(math.isclose(r["eviction_share"], r["n_evictions"] / r["n_occurrences"]) for r in got)


def test_long_histories(spark):
    # A made-up task that is evicted again and again, so that long sequences are frequent.
    rows = [(1, 0, time, time % 3) for time in range(90)] + [(2, i, time, 1 - time) for i in range(9) for time in range(2)]
    te = spark.createDataFrame(rows, EVENTS)
    got = frequent_task_histories(te, 10).collect()
    want = expected(rows, 10)
    assert max(map(len, want)) > 60 and len(got) == len(want) and {tuple(r["events"]): (r["n_evictions"], r["n_occurrences"]) for r in got} == want
    assert frequent_task_histories(te.where("event_type <> 2")).collect() == frequent_task_histories(te.limit(0)).collect() == []

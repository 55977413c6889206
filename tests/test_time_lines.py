"""Questions that follow machines, tasks and programs through time, against plain Python on whole tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from tracelens.plans import jobs
from tracelens.sources.tables import read_table

NEVER = 2**63 - 1


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def store(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(spark, store, table, *columns):
    return [tuple(r) for r in read_table(spark, store, table).select(*columns).collect()]


def close(a, b):
    return a is b is None or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_machine_peaks(spark, store):
    requests = defaultdict(list)
    for job, task, cpu in rows(spark, store, "task_events", "job_id", "task_index", "cpu_request"):
        if cpu is not None:
            requests[job, task].append(cpu)
    capacity = {}
    for machine, time, cpus in rows(spark, store, "machine_events", "machine_id", "time_us", "cpus"):
        if cpus is not None:
            capacity[machine] = max(capacity.get(machine, (time, cpus)), (time, cpus))
    periods = defaultdict(set)
    for start, end, job, task, machine in rows(spark, store, "task_usage", "start_time_us", "end_time_us", "job_id", "task_index", "machine_id"):
        if end > start:
            periods[machine].add((start, end, (job, task)))
    got = {r["machine_id"]: r for r in jobs.machine_peak_requests(spark, store).collect()}
    assert set(got) == set(periods)
    for machine, of in periods.items():
        # The highest level begins where some period begins.
        running = [{task for start, end, task in of if start <= t < end} for t in {start for start, _, _ in of}]
        cpu = max(math.fsum(sum(requests[k]) / len(requests[k]) for k in at if k in requests) for at in running)
        cpus = capacity.get(machine, (0, None))[1]
        row = got[machine]
        assert row["peak_tasks"] == max(map(len, running)) and close(row["peak_requested_cpu"], cpu) and row["cpus"] == cpus
        assert close(row["request_ratio"], cpu / cpus if cpus else None)


def test_eviction_successors(spark, store):
    scheduled, evictions = defaultdict(list), {}
    for machine, time, job, task, kind, priority in rows(spark, store, "task_events", "machine_id", "time_us", "job_id", "task_index", "event_type", "priority"):
        if machine is not None and 0 != time != NEVER:
            if kind == 1:
                scheduled[machine].append((time, -priority, job, task))
            elif kind == 2:
                key = job, task, machine, time
                evictions[key] = max(evictions.get(key, priority), priority)
    want = Counter()
    for (job, task, machine, time), priority in evictions.items():
        after = min((s for s in scheduled[machine] if s[0] >= time and s[2:] != (job, task)), default=None)
        want[job, task, machine, time, priority, *((-after[1], after[0] - time) if after else (None, None))] += 1
    assert Counter(tuple(r) for r in jobs.eviction_successors(spark, store).collect()) == want and want


def test_evicted_task_that_returns_is_not_its_own_successor(spark):
    from tracelens.operators.contention import eviction_successors

    hour = 3_600_000_000
    made_up = [(1, 5 * hour, 1, 2, 0), (1, 5 * hour, 1, 1, 0), (1, 6 * hour, 1, 1, 0), (1, 9 * hour, 1, 1, 0), (1, 9 * hour, 2, 1, 3),
               (1, 9 * hour, 3, 1, 7), (1, 9 * hour, 2, 2, 3), (1, 9 * hour, 3, 2, 7), (1, 20 * hour, 3, 1, 8), (2, 5 * hour, 1, 2, 0), (2, 6 * hour, 1, 1, 0)]
    te = spark.createDataFrame([(*r, 0) for r in made_up], "machine_id long, time_us long, job_id long, event_type int, priority int, task_index int")
    got = {(r["machine_id"], r["job_id"], r["time_us"] // hour): (r["next_priority"], r["delay_us"]) for r in eviction_successors(te).collect()}
    assert got == {(1, 1, 5): (7, 4 * hour), (1, 2, 9): (7, 0), (1, 3, 9): (3, 0), (2, 1, 5): (None, None)}


def test_usage_beside_request_in_force(spark, store):
    asked = defaultdict(list)
    for job, task, time, cpu, memory in rows(spark, store, "task_events", "job_id", "task_index", "time_us", "cpu_request", "memory_request"):
        asked[job, task].append((time, cpu, memory))

    def in_force(key, start, of):
        return max(((e[0], e[of]) for e in asked[key] if e[0] <= start and e[of] is not None), default=(0, None))[1]

    columns = ["start_time_us", "end_time_us", "job_id", "task_index", "machine_id", "cpu_rate", "canonical_memory_usage"]
    want = Counter((*r[:6], in_force(r[2:4], r[0], 1), r[6], in_force(r[2:4], r[0], 2)) for r in rows(spark, store, "task_usage", *columns))
    assert Counter(tuple(r) for r in jobs.usage_vs_request_in_force(spark, store).collect()) == want


def test_program_runs(spark, store):
    names, submitted, used = defaultdict(Counter), {}, defaultdict(list)
    for job, time, kind, name in rows(spark, store, "job_events", "job_id", "time_us", "event_type", "logical_job_name"):
        if name is not None:
            names[job][name] += 1
        if kind == 0 and 0 < time < NEVER:
            submitted[job] = min(submitted.get(job, time), time)
    for job, start, end, rate in rows(spark, store, "task_usage", "job_id", "start_time_us", "end_time_us", "cpu_rate"):
        if rate is not None:
            used[job].append(rate * (end - start) / 1e6)
    programs = defaultdict(list)
    for job in set(names) & set(submitted) & set(used):
        programs[min(names[job], key=lambda n: (-names[job][n], n.encode()))].append((submitted[job], job))
    got = {r["job_id"]: r for r in jobs.program_run_comparison(spark, store).collect()}
    assert len(got) == sum(map(len, programs.values()))
    for program, runs in programs.items():
        before = None
        for run, (time, job) in enumerate(sorted(runs), 1):
            row, seconds = got[job], math.fsum(used[job])
            assert (row["logical_job_name"], row["submit_time_us"], row["run"]) == (program, time, run)
            assert close(row["core_seconds"], seconds) and close(row["previous_core_seconds"], before)
            assert close(row["growth"], seconds / before if before else None)
            before = seconds


def test_reference_gaps(spark, store):
    columns = {"job": ["job_id"], "task": ["job_id", "task_index"], "machine": ["machine_id"]}
    want = set()
    for kind, names, target in [("job", ["task_events", "task_usage", "task_constraints"], "job_events"), ("task", ["task_usage", "task_constraints"], "task_events"),
                                ("machine", ["machine_attributes", "task_events", "task_usage"], "machine_events")]:
        known = set(rows(spark, store, target, *columns[kind]))
        for name in names:
            keys = Counter(k for k in rows(spark, store, name, *columns[kind]) if None not in k)
            want.add((name, kind, target, len(keys), len(set(keys) - known), sum(n for k, n in keys.items() if k not in known)))
    got = [tuple(r) for r in jobs.trace_reference_gaps(spark, store).collect()]
    assert len(got) == 8 and set(got) == want


def test_reference_gaps_of_partial_tables(spark, store):
    from tracelens.operators.quality import trace_reference_gaps
    from tracelens.sources.schemas import TABLE_NAMES

    tables = {name: read_table(spark, store, name) for name in TABLE_NAMES}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in trace_reference_gaps(tables | {"job_events": tables["job_events"].limit(0)}).collect()}
    n_rows = tables["task_usage"].count()
    assert got["task_usage", "job", "job_events"][2] == n_rows and got["task_usage", "job", "job_events"][0] == got["task_usage", "job", "job_events"][1]
    none = trace_reference_gaps({name: table.limit(0) for name, table in tables.items()}).collect()
    assert len(none) == 8 and all(tuple(r)[3:] == (0, 0, 0) for r in none)


def modes(pairs):
    """Most frequent known value of each key, the smallest on ties."""
    counts = defaultdict(Counter)
    for key, value in pairs:
        counts[key][value] += value is not None
    return {key: min((v for v in of if v is not None), key=lambda v: (-of[v], v), default=None) for key, of in counts.items()}


def test_cpu_time_by_outcome(spark, store):
    events = rows(spark, store, "task_events", "job_id", "task_index", "time_us", "event_type", "priority")
    priority, ends = modes((e[:2], e[4]) for e in events), defaultdict(list)
    for job, task, time, kind, _ in events:
        if 2 <= kind <= 6:
            ends[job, task].append((time, -kind))
    hours, tasks = defaultdict(list), defaultdict(set)
    for job, task, start, end, rate in rows(spark, store, "task_usage", "job_id", "task_index", "start_time_us", "end_time_us", "cpu_rate"):
        if end > start:
            outcome = min((e for e in ends[job, task] if e[0] > start), default=(0, None))[1]
            key = priority.get((job, task)), outcome and -outcome
            hours[key].append((rate or 0) * (end - start) / 3.6e9)
            tasks[key].add((job, task))
    got = {(r["priority"], r["outcome"]): r for r in jobs.cpu_time_by_outcome(spark, store).collect()}
    assert set(got) == set(hours)
    for key, row in got.items():
        total = math.fsum(x for other, of in hours.items() if other[0] == key[0] for x in of)
        assert row["n_tasks"] == len(tasks[key]) and close(row["core_hours"], math.fsum(hours[key]))
        assert close(row["core_share"], math.fsum(hours[key]) / total if total else None)


def test_job_summary(spark, store, tmp_path):
    from tracelens.plans.stateful import write_job_summary

    job_rows = rows(spark, store, "job_events", "job_id", "user_hash", "scheduling_class")
    users, classes = modes((r[0], r[1]) for r in job_rows), modes((r[0], r[2]) for r in job_rows)
    durations = {r["job_id"]: (r["submit_time_us"], r["duration_us"], r["end_event"]) for r in jobs.job_durations(spark, store).collect()}
    tasks, machines, evicted, seconds = defaultdict(set), defaultdict(set), defaultdict(set), defaultdict(list)
    for job, task, machine, kind in rows(spark, store, "task_events", "job_id", "task_index", "machine_id", "event_type"):
        tasks[job].add(task)
        machines[job] |= {machine} - {None}
        evicted[job] |= {task} if kind == 2 else set()
    for job, start, end, rate in rows(spark, store, "task_usage", "job_id", "start_time_us", "end_time_us", "cpu_rate"):
        seconds[job].append((rate or 0) * (end - start) / 1e6)
    got = {r["job_id"]: tuple(r)[1:] for r in write_job_summary(spark, store, str(tmp_path / "jobs")).collect()}
    assert set(got) == set(users) | set(tasks) | set(seconds)
    for job, row in got.items():
        assert row[:-1] == (users.get(job), classes.get(job), *durations.get(job, (None,) * 3), len(tasks[job]), len(machines[job]), len(evicted[job]))
        assert close(row[-1], math.fsum(seconds[job]))

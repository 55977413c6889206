"""Candidate machines per constrained task against a brute-force count."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.operators import constraints
from tracelens.sources.tables import read_table


def _holds(op, want, attrs, name):
    present = name in attrs
    value = attrs.get(name)
    if op == 0:
        return (not present) if want is None else (present and value == want)
    if op == 1:
        return present if want is None else (not present or value != want)

    def as_int(x):
        try:
            return int(x)
        except (TypeError, ValueError):
            return None
    a, b = as_int(value), as_int(want)
    if not present or a is None or b is None:
        return False
    return a < b if op == 2 else a > b if op == 3 else False


def test_matches_brute_force(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    tc = read_table(spark, store, "task_constraints")
    ma = read_table(spark, store, "machine_attributes")
    machines = {}
    for r in constraints.machine_attribute_snapshot(ma).collect():
        machines.setdefault(r.machine_id, {})[r.attribute_name] = r.attribute_value
    for m in {r.machine_id for r in ma.select("machine_id").distinct().collect()}:
        machines.setdefault(m, {})
    tasks = {}
    for r in tc.collect():
        tasks.setdefault((r.job_id, r.task_index), set()).add(
            (r.attribute_name, r.comparison_operator, r.attribute_value))
    want = {k: sum(1 for attrs in machines.values() if all(_holds(op, v, attrs, a) for a, op, v in cs))
            for k, cs in tasks.items()}
    got = {(r.job_id, r.task_index): r.n_candidate_machines
           for r in constraints.constrained_task_candidate_machines(tc, ma).collect()}
    assert got == want
    assert any(0 < v < len(machines) for v in got.values())


def test_many_machines(spark):
    # Made-up machines, more than one bitmap holds: speed is the machine's number modulo 7, and every fifth has a disk.
    n = 70_000
    ids = spark.range(n).select(F.col("id").alias("machine_id"))
    speed = ids.select("*", F.lit("speed").alias("attribute_name"), (F.col("machine_id") % 7).cast("string").alias("attribute_value"))
    disk = ids.where("machine_id % 5 = 0").select("*", F.lit("disk").alias("attribute_name"), F.lit("big").alias("attribute_value"))
    ma = speed.unionByName(disk).select("*", F.lit(0).cast("long").alias("time_us"), F.lit(False).alias("attribute_deleted"))
    cases = {
        1: ([("speed", 0, "3")], lambda i: i % 7 == 3),
        2: ([("speed", 2, "3"), ("speed", 3, "0")], lambda i: 0 < i % 7 < 3),
        3: ([("disk", 0, None)], lambda i: i % 5 != 0),
        4: ([("disk", 1, None), ("speed", 1, "6")], lambda i: i % 5 == 0 and i % 7 != 6),
        5: ([("disk", 1, "big"), ("colour", 0, None), ("speed", 1, "x")], lambda i: i % 5 != 0),
        6: ([("colour", 0, None), ("colour", 1, "red")], lambda i: True),
        7: ([("colour", 1, None)], lambda i: False),
        8: ([("speed", 2, "fast")], lambda i: False),
        9: ([("speed", 3, "-9"), ("speed", 2, "99"), ("speed", 3, "4")], lambda i: i % 7 > 4),
    }
    rows = [(job, 0, *c) for job, (of, _) in cases.items() for c in of]
    tc = spark.createDataFrame(rows, "job_id long, task_index int, attribute_name string, comparison_operator int, attribute_value string")
    got = {r["job_id"]: r["n_candidate_machines"] for r in constraints.constrained_task_candidate_machines(tc, ma).collect()}
    assert got == {job: sum(map(holds, range(n))) for job, (_, holds) in cases.items()}
    none = constraints.constrained_task_candidate_machines(tc, ma.limit(0)).collect()
    assert len(none) == len(cases) and {r["n_candidate_machines"] for r in none} == {0}

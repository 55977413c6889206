"""Small hand-made inputs (all invented for these tests) on which results are known exactly."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tracelens.functions.aggregates import floor_div, pack_count_value, unpack_value
from tracelens.operators import capacity, hotspots, lifecycle, quality, usage
from tracelens.operators.scheduling import modal_from_counts
from tracelens.sources.incremental import run_incremental_load
from tracelens.sources.schemas import SCHEMAS, TABLE_NAMES


def rows(spark, table, *given):
    """Rows of a trace table from partial dictionaries; all else is NULL."""
    names = SCHEMAS[table].names
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in given], SCHEMAS[table])


def test_modes_hold_any_count(spark):
    counts = spark.createDataFrame([(1, 3, 2**40), (1, 2, 2**40), (1, 9, 5), (2, None, 7)], "k long, v int, n long")
    assert {tuple(r) for r in modal_from_counts(counts, ["k"], "v").collect()} == {(1, 2), (2, None)}


def test_packed_values_survive(spark):
    df = spark.createDataFrame([(2**62, -5), (1, 2**31 - 1), (3, -(2**31))], "n long, v int")
    assert df.filter(unpack_value(pack_count_value(F.col("n"), F.col("v")), "int") != F.col("v")).count() == 0


def test_floor_division_is_exact(spark):
    df = spark.createDataFrame([(2**63 - 1,), (-8,), (13,)], "c long")
    assert [r[0] for r in df.select(floor_div("c", 7)).collect()] == [(2**63 - 1) // 7, -2, 1]


def test_old_shards_are_loaded(spark, tmp_path):
    line = "0,{},0,p,0.5,0.25\n"
    source = tmp_path / "in" / "machine_events"
    source.mkdir(parents=True)
    run = lambda: run_incremental_load(spark, str(source), "machine_events", str(tmp_path / "out"), str(tmp_path / "state"))
    (source / "part-00000-of-00002.csv").write_text(line.format(1))
    run()
    late = source / "part-00001-of-00002.csv"
    late.write_text(line.format(2))
    os.utime(late, (late.stat().st_mtime - 10 * 86400,) * 2)
    run()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_machine_means_do_not_depend_on_order(spark):
    tu = rows(spark, "task_usage", *[{"machine_id": i % 3, "cpu_rate": 0.1 * i + 1 / (i + 7)} for i in range(500)])
    means = [sorted(tuple(r) for r in hotspots.machine_mean_cpu(tu.orderBy(F.rand(seed)).repartition(n)).collect()) for seed, n in ((1, 1), (2, 5), (3, 8))]
    assert means[0] == means[1] == means[2]


def test_constant_requests_have_no_correlation(spark):
    pairs = [(task, i) for task in range(3) for i in range(task + 2)]
    te = rows(spark, "task_events", *[{"job_id": 1, "task_index": t, "cpu_request": 0.1} for t, _ in pairs])
    tu = rows(spark, "task_usage", *[{"job_id": 1, "task_index": t, "cpu_rate": 0.1 * t + 0.01 * i} for t, i in pairs])
    assert usage.request_usage_correlation(te, tu).first()["correlation"] is None
    assert usage.request_usage_regression(te, tu).first()["slope"] is None


def test_machines_back_before_the_window_are_in_service(spark):
    events = [(0, 0), (100_000_000, 1), (300_000_000, 0)]
    me = rows(spark, "machine_events", *[{"time_us": t, "machine_id": 1, "event_type": e, "cpus": 0.5, "memory": 0.5} for t, e in events])
    assert capacity.downtime_capacity_loss(me).first()["machine_hours_down"] == 0
    assert capacity.capacity_timeline(me).first()["machines_in_service"] == 1


def test_waits_within_and_beyond_the_hour(spark):
    hour = 3_600_000_000
    events = [(1, 0, 10), (1, 1, 5), (1, 1, 30), (1, 1, 20), (2, 0, 10), (2, 1, 5), (2, 1, 2 * hour), (2, 1, 3 * hour), (3, 0, 10)]
    te = rows(spark, "task_events", *[{"job_id": j, "task_index": 0, "event_type": e, "time_us": t} for j, e, t in events])
    assert {(r["job_id"], r["wait_us"]) for r in lifecycle.task_wait_times(te).collect()} == {(1, 10), (2, 2 * hour - 10)}


def test_codes_out_of_their_domain_are_counted(spark):
    tables = {name: rows(spark, name) for name in TABLE_NAMES}
    tables["machine_events"] = rows(spark, "machine_events", {"event_type": 9}, {"event_type": 9}, {"event_type": 0}, {})
    assert [tuple(r) for r in quality.out_of_domain_codes(tables).collect()] == [("machine_events", "event_type", 9, 2)]


def test_machine_means_with_huge_rates(spark):
    given = [{"machine_id": 1, "cpu_rate": 1e9}, {"machine_id": 1, "cpu_rate": 9e8}, {"machine_id": 2, "cpu_rate": 0.5}, {"machine_id": 3, "cpu_rate": 2e9}]
    got = hotspots.machine_mean_cpu(rows(spark, "task_usage", *given)).collect()
    assert {tuple(r) for r in got} == {(1, 9.5e8), (2, 0.5), (3, 2e9)}


def test_known_capacity(spark):
    events = rows(spark, "machine_events", {"machine_id": 1, "cpus": 0.5}, {"machine_id": 2, "memory": 0.25}, {"machine_id": 3}, {"machine_id": 4, "cpus": 0.0, "memory": 1.0})
    assert [r["machine_id"] for r in capacity.known_capacity_events(events).collect()] == [1, 4]
    assert [r["machine_id"] for r in capacity.known_capacity_events(events, "memory").collect()] == [2, 4]

"""State tables, batch upserts and exactly-once streams."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from pytest import approx

from tracelens.plans import stateful
from tracelens.sources.tables import read_table
from tracelens.streaming.keyed_upsert import compact, read_summary, upsert
from tracelens.streaming.summaries import MACHINE_LOAD, TASK_STATE
from tracelens.operators import lifecycle


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_batch_order_does_not_matter(spark, data_dir, tmp_path):
    te = read_table(spark, f"{data_dir}/odd", "task_events")
    expected = _bag(lifecycle.task_current_state(te))
    parts = te.randomSplit([1.0, 2.0, 3.0], seed=5)
    forward = stateful.task_current_state(spark, parts, str(tmp_path / "a"))
    backward = stateful.task_current_state(spark, list(reversed(parts)), str(tmp_path / "b"))
    assert _bag(forward) == expected
    assert _bag(backward) == expected


def test_replayed_batch_counts_once(spark, data_dir, tmp_path):
    tu = read_table(spark, f"{data_dir}/odd", "task_usage")
    path = str(tmp_path / "state")
    first, second = tu.randomSplit([1.0, 1.0], seed=3)
    for name, batch in (("9", first), ("2", second), ("2", second)):
        upsert(batch, MACHINE_LOAD, path, name)
    counts = read_summary(spark, MACHINE_LOAD, path).select("machine_id", "n_rows")
    assert _bag(counts) == _bag(tu.groupBy("machine_id").count())
    # Batches without a name are new ones each time.
    upsert(second, MACHINE_LOAD, path)
    upsert(second, MACHINE_LOAD, path)
    assert read_summary(spark, MACHINE_LOAD, path).agg(F.sum("n_rows")).first()[0] == tu.count() + 2 * second.count()


def test_stream_resumes_without_loss_or_double_count(spark, data_dir, tmp_path):
    je = read_table(spark, f"{data_dir}/odd", "job_events")
    source, state, ckpt = (str(tmp_path / n) for n in ("src", "state", "ckpt"))
    first, second = je.randomSplit([1.0, 1.0], seed=9)
    first.repartition(2).write.parquet(source + "/wave1")
    first_result = stateful.job_state_stream(spark, source + "/*", state, ckpt, max_files_per_trigger=1)
    assert first_result.agg(F.sum("n_events")).first()[0] == first.count()
    second.repartition(2).write.parquet(source + "/wave2")
    # A restart with the same checkpoint picks up only the new files.
    result = stateful.job_state_stream(spark, source + "/*", state, ckpt, max_files_per_trigger=1)
    expected = (je.groupBy("job_id").agg(
        F.max(F.struct("time_us", "event_type")).alias("l"),
        F.max(F.col("event_type").isin(2, 3, 4, 5, 6)).alias("ended"),
        F.count(F.lit(1)).alias("n"))
        .select("job_id", "l.time_us", "l.event_type", "ended", "n"))
    assert _bag(result) == _bag(expected)


def test_task_state_summary_matches_batch(spark, data_dir, tmp_path):
    te = read_table(spark, f"{data_dir}/sf0.01", "task_events")
    out = stateful.upsert_batches(spark, te.randomSplit([1.0, 1.0], seed=1), TASK_STATE, str(tmp_path / "s"))
    assert _bag(out) == _bag(lifecycle.task_current_state(te))


def test_rerun_with_pinned_versions_counts_once(spark, data_dir, tmp_path):
    te = read_table(spark, f"{data_dir}/sf0.01", "task_events")
    parts = te.randomSplit([1.0, 1.0, 1.0], seed=2)
    path = str(tmp_path / "s")
    # A first run that stopped after two batches, then a full rerun.
    stateful.task_current_state(spark, parts[:2], path, first_version=0)
    again = stateful.task_current_state(spark, parts, path, first_version=0)
    assert _bag(again) == _bag(lifecycle.task_current_state(te))


def test_compacted_table_takes_more_batches(spark, data_dir, tmp_path):
    te = read_table(spark, f"{data_dir}/odd", "task_events")
    *early, late = te.randomSplit([1.0] * 4, seed=4)
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    stateful.task_current_state(spark, early, old)
    compact(spark, TASK_STATE, old, new)
    assert spark.read.parquet(new).groupBy("job_id", "task_index").count().filter("count > 1").isEmpty()
    assert _bag(stateful.task_current_state(spark, [late], new)) == _bag(lifecycle.task_current_state(te))


def test_machine_load_stream(spark, data_dir, tmp_path):
    tu = read_table(spark, f"{data_dir}/odd", "task_usage")
    source, state, ckpt = (str(tmp_path / n) for n in ("src", "state", "ckpt"))
    tu.repartition(3).write.parquet(source)
    got = {r[0]: r[1:] for r in stateful.machine_load_stream(spark, source, state, ckpt, max_files_per_trigger=1).collect()}
    rates = {}
    for machine, rate in tu.select("machine_id", "cpu_rate").collect():
        rates.setdefault(machine, []).append(rate)
    assert got.keys() == rates.keys()
    for machine, (n_rows, mean) in got.items():
        known = [rate for rate in rates[machine] if rate is not None]
        assert n_rows == len(rates[machine]) and mean == (approx(sum(known) / len(known), nan_ok=True) if known else None)


def test_task_event_hourly_counts_stream(spark, data_dir, tmp_path):
    te = read_table(spark, f"{data_dir}/odd", "task_events")
    source, state, ckpt = (str(tmp_path / n) for n in ("src", "state", "ckpt"))
    te.repartition(3).write.parquet(source)
    got = stateful.task_event_hourly_counts_stream(spark, source, state, ckpt, max_files_per_trigger=1)
    times = [tuple(r) for r in te.select("time_us", "event_type").collect()]
    expected = Counter((time // 3_600_000_000, kind) for time, kind in times if time is not None and time != 2**63 - 1)
    assert {(hour, kind): n for hour, kind, n in got.collect() if hour is not None} == expected

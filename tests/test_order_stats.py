"""Upper order statistics: exact positions, ties, and the sketch estimate."""

from __future__ import annotations

import pytest

from tracelens.functions import approx_order_statistics, exact_order_statistics
from tracelens.operators import hotspots
from tracelens.sources.tables import read_table


def _thresholds(df):
    return {r.pct: r.threshold for r in df.collect()}


def test_one_to_hundred(spark):
    values = spark.range(1, 101).selectExpr("cast(id as double) AS v")
    assert _thresholds(exact_order_statistics(values, "v", [99, 90, 50, 0])) == {
        99: 100.0, 90: 91.0, 50: 51.0, 0: 1.0}
    assert _thresholds(approx_order_statistics(values, "v", [99, 90, 50, 0])) == {
        99: 100.0, 90: 91.0, 50: 51.0, 0: 1.0}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1000, 2500])
def test_matches_sorting(spark, n):
    values = spark.range(n).selectExpr("cast((id * 7919) % 1009 as double) AS v")
    ordered = sorted(r.v for r in values.collect())
    want = {p: ordered[(p * n) // 100] for p in (99, 90, 50, 25, 1)}
    got = _thresholds(exact_order_statistics(values.repartition(5), "v", list(want), buckets=8))
    assert got == want


def test_heavy_tie_and_nulls(spark):
    # A third of the values are one number; NULLs are ignored.
    values = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0.5 WHEN id % 7 = 0 THEN NULL ELSE cast(id as double) END AS v")
    ordered = sorted(r.v for r in values.collect() if r.v is not None)
    want = {p: ordered[(p * len(ordered)) // 100] for p in (99, 90, 50, 10)}
    assert _thresholds(exact_order_statistics(values, "v", list(want), buckets=16)) == want


def test_empty_input_gives_no_rows(spark):
    values = spark.range(0).selectExpr("cast(id as double) AS v")
    assert exact_order_statistics(values, "v", [50]).count() == 0
    assert approx_order_statistics(values, "v", [50]).count() == 0


def test_bad_percent_is_rejected(spark):
    values = spark.range(3).selectExpr("cast(id as double) AS v")
    with pytest.raises(ValueError):
        exact_order_statistics(values, "v", [100])


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_approx_thresholds_within_one_percent_of_positions(spark, data_dir, store):
    tu = read_table(spark, f"{data_dir}/{store}", "task_usage")
    means = sorted(r.mean_cpu for r in hotspots.machine_mean_cpu(tu).collect())
    n = len(means)
    for row in hotspots.approx_machine_cpu_thresholds(tu).collect():
        target = (row.pct * n) // 100
        positions = [i for i, v in enumerate(means) if v == row.threshold]
        assert positions and min(abs(i - target) for i in positions) <= 0.01 * n


def test_cohorts_nest(spark, data_dir):
    tu = read_table(spark, f"{data_dir}/odd", "task_usage")
    cohorts = {}
    for r in hotspots.hot_machines(tu).collect():
        cohorts.setdefault(r.pct, set()).add(r.machine_id)
    assert cohorts[99] <= cohorts[90] <= cohorts[50]
    assert all(cohorts[p] for p in (99, 90, 50))

"""Changes of level: cheapest cuts by trying every division, and hourly loads of whole tables."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tracelens.operators.change_points import cut_series
from tracelens.plans import jobs
from tracelens.sources.tables import read_table

HOUR = 3_600_000_000


def cost(series, cuts):
    noise = np.mean(np.diff(series) ** 2) / 2
    return sum(((run - run.mean()) ** 2).sum() for run in np.split(series, cuts)) + 2 * noise * math.log(len(series)) * len(cuts)


def test_cuts_cost_least():
    chance = np.random.default_rng(1)
    n_cuts = 0
    for _ in range(30):
        series = np.repeat(chance.integers(0, 6, 4), [3, 2, 4, 2]) + chance.normal(0, 0.4, 11)
        cuts = cut_series(series)
        n_cuts += len(cuts)
        least = min(cost(series, of) for k in range(11) for of in map(list, combinations(range(1, 11), k)))
        assert cost(series, cuts) <= least * (1 + 1e-9)
    assert n_cuts > 30
    assert cut_series(np.full(9, 0.1)) == cut_series(np.zeros(1)) == []
    assert cut_series(np.array([1.0, np.nan, 2.0])) == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_levels_of_whole_tables(spark, data_dir, name):
    store = f"{data_dir}/{name}"
    loads = defaultdict(lambda: np.zeros(695))
    for r in read_table(spark, store, "task_usage").select("machine_id", "start_time_us", "end_time_us", "cpu_rate").collect():
        if r["cpu_rate"] is not None and 1 <= r["start_time_us"] // HOUR <= 695:
            loads[r["machine_id"]][r["start_time_us"] // HOUR - 1] += r["cpu_rate"] * (r["end_time_us"] - r["start_time_us"]) / HOUR
    got = defaultdict(list)
    for r in sorted(jobs.machine_load_change_points(spark, store).collect()):
        got[r["machine_id"]].append(r)
    assert got and set(got) <= set(loads)
    for machine, series in loads.items():
        cuts = [r["hour"] - 1 for r in got[machine]]
        levels = [run.mean() for run in np.split(series, cuts)]
        assert np.allclose([r["load_before"] for r in got[machine]], levels[:-1]) and np.allclose([r["load_after"] for r in got[machine]], levels[1:])
        assert cost(series, cuts) <= cost(series, cut_series(series)) * (1 + 1e-6)

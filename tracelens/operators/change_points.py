"""When a machine's load moves to another level.

Spark sums the load of each machine and hour. What is left of a machine is a
series of at most 695 numbers, which one task cuts into runs of equal level.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import floor_div
from tracelens.operators.usage import US_PER_HOUR

FIRST_HOUR, LAST_HOUR = 1, 695


def machine_hourly_load(tu: DataFrame) -> DataFrame:
    """Mean cores used per machine and full trace hour; each period counts in the hour it starts in."""
    used = F.col("cpu_rate") * (F.col("end_time_us") - F.col("start_time_us")) / US_PER_HOUR
    rows = tu.where(F.col("cpu_rate").isNotNull() & F.col("machine_id").isNotNull())
    return (rows.select("machine_id", floor_div("start_time_us", US_PER_HOUR).alias("hour"), used.alias("load"))
            .where(F.col("hour").between(FIRST_HOUR, LAST_HOUR)).groupBy("machine_id", "hour").agg(F.sum("load").alias("load")))


def cut_series(series: np.ndarray) -> list[int]:
    """Where new runs begin in the cheapest division of a series into runs.

    A run costs the squared distances to its mean, and a cut costs the noise
    times 2 ln(length). The noise is half the mean squared step between
    neighbours. The cheapest division up to each position extends one up to an
    earlier position, so all divisions are covered by trying each last run.
    """
    n = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0.0
    if not 0 < noise < np.inf:
        return []
    price = 2 * noise * np.log(n)
    centred = series - series.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    best, begin = np.full(n + 1, -price), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / np.arange(end, 0, -1)
        costs = best[:end] + spread
        begin[end] = np.argmin(costs)
        best[end] = costs[begin[end]] + price
    cuts, at = [], begin[n]
    while at:
        cuts.append(int(at))
        at = begin[at]
    return cuts[::-1]


def _machine_cuts(loads: pd.DataFrame) -> pd.DataFrame:
    series = np.zeros(LAST_HOUR - FIRST_HOUR + 1)
    series[loads["hour"] - FIRST_HOUR] = loads["load"]
    cuts = cut_series(series)
    levels = [run.mean() for run in np.split(series, cuts)]
    return pd.DataFrame({"machine_id": loads["machine_id"].iloc[0], "hour": np.array(cuts, np.int64) + FIRST_HOUR,
                         "load_before": levels[:-1], "load_after": levels[1:]})


def machine_load_change_points(tu: DataFrame) -> DataFrame:
    """Per machine and change of level: the first hour of the new level, and the mean loads before and after.

    Hours without usage have load 0. Machines whose load keeps its level have
    no row, nor do those with a load that is not finite.
    """
    return machine_hourly_load(tu).groupBy("machine_id").applyInPandas(
        _machine_cuts, "machine_id bigint, hour bigint, load_before double, load_after double")

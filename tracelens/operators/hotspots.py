"""Busy machines: mean CPU per machine, percentile cohorts and their events.

A machine's load is the plain mean of the CPU rates in its usage rows. A
cohort at percent p holds the machines whose mean reaches the upper order
statistic at position floor(p*n/100) of all n machine means, so ties stay
in and the cohorts nest. Task events are counted per (machine, event type)
before they meet a cohort, so the busiest machine costs one row per event
type in the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import approx_order_statistics, exact_order_statistics, floor_div
from tracelens.sources.schemas import EVICT, TIME_AFTER_WINDOW, TIME_BEFORE_WINDOW

HOT_PERCENTS = (99, 90, 50)
BUCKET_US = 300_000_000


def machine_mean_cpu(tu: DataFrame) -> DataFrame:
    """Plain mean of non-NULL CPU rates per machine, all tasks together.

    Rows without a machine id (a mandatory field) are not a machine and are
    left out. Stating that filter here keeps every use of the machine means
    in one plan identical -- a join on machine id would otherwise push the
    same filter into only some of them -- so Spark computes them once.

    Rates are summed as decimals, which give the same sum in any order, so
    every use sees the same mean to the last bit. Rates that no decimal can
    hold (NaN, infinite, a billion or more) are summed apart, as doubles.
    """
    plain = F.abs("cpu_rate") < 1e9
    exact = F.sum(F.when(plain, F.col("cpu_rate").cast("decimal(38,18)"))).cast("double")
    other = F.sum(F.when(~plain, F.col("cpu_rate")))
    return (tu.where(F.col("cpu_rate").isNotNull() & F.col("machine_id").isNotNull()).groupBy("machine_id")
            .agg(((F.coalesce(other, F.lit(0.0)) + F.coalesce(exact, F.lit(0.0))) / F.count("cpu_rate")).alias("mean_cpu")))


def machine_cpu_thresholds(tu: DataFrame, percents: Sequence[int] = HOT_PERCENTS) -> DataFrame:
    """Exact upper order statistic of machine means for each percent."""
    return exact_order_statistics(machine_mean_cpu(tu), "mean_cpu", percents)


def approx_machine_cpu_thresholds(tu: DataFrame, percents: Sequence[int] = HOT_PERCENTS,
                                  accuracy: int = 100000) -> DataFrame:
    """One-pass sketch estimate of the machine-mean thresholds."""
    return approx_order_statistics(machine_mean_cpu(tu), "mean_cpu", percents, accuracy)


def hot_machines(tu: DataFrame, percents: Sequence[int] = HOT_PERCENTS) -> DataFrame:
    """(pct, machine, mean) for machines at or above each percent's threshold.

    The thresholds table has one row per percent, so it is broadcast and
    the comparison runs where the machine means already are.
    """
    means = machine_mean_cpu(tu)
    thresholds = exact_order_statistics(means, "mean_cpu", percents)
    return (means.join(F.broadcast(thresholds), F.col("mean_cpu") >= F.col("threshold"))
            .select("pct", "machine_id", "mean_cpu"))


def hot_machine_events(te: DataFrame, tu: DataFrame, percent: int = 99) -> DataFrame:
    """Every task event on the machines of one cohort, columns unchanged.

    A left semi join with a broadcast of the cohort's machine ids alone: eight
    bytes for each machine in the top percents, whatever the number of events.
    The events stay where they are read, so a busy machine loads no single task.
    """
    cohort = hot_machines(tu, [percent]).select("machine_id")
    events = te.where(F.col("machine_id").isNotNull())
    return events.join(F.broadcast(cohort), "machine_id", "left_semi").select(*te.columns)


def hot_machine_event_distribution(te: DataFrame, tu: DataFrame,
                                   percents: Sequence[int] = HOT_PERCENTS) -> DataFrame:
    """Event-type frequencies of task events on each cohort's machines."""
    per_machine = (te.where(F.col("machine_id").isNotNull())
                   .groupBy("machine_id", "event_type").agg(F.count(F.lit(1)).alias("n")))
    cohorts = hot_machines(tu, percents).select("pct", "machine_id")
    return (per_machine.join(cohorts, "machine_id")
            .groupBy("pct", "event_type").agg(F.sum("n").alias("n_events")))


def hot_machine_event_histogram(te: DataFrame, tu: DataFrame, percents: Sequence[int] = HOT_PERCENTS,
                                bins: int = 10) -> DataFrame:
    """Equal-width histogram of event codes per cohort, from its lowest to highest code.

    Bin i holds lo + i*w <= x < lo + (i+1)*w with w = (hi - lo) / bins, the
    last bin closed; when lo = hi every row lands in the middle bin. Integer
    arithmetic on the codes keeps bin edges exact. The window runs over the
    event distribution, a handful of rows per cohort.
    """
    dist = hot_machine_event_distribution(te, tu, percents)
    w = Window.partitionBy("pct")
    ranged = dist.select("pct", "event_type", "n_events",
                         F.min("event_type").over(w).alias("lo"), F.max("event_type").over(w).alias("hi"))
    width = F.col("hi") - F.col("lo")
    raw_bin = F.floor((F.lit(bins) * (F.col("event_type") - F.col("lo"))) / width)
    b = F.when(width == 0, F.lit(bins // 2)).otherwise(F.least(raw_bin, F.lit(bins - 1)))
    return ranged.groupBy("pct", b.cast("int").alias("bin")).agg(F.sum("n_events").alias("n_events"))


def load_peaks_vs_evictions(te: DataFrame, tu: DataFrame, bucket_us: int = BUCKET_US) -> DataFrame:
    """Per (machine, five-minute bucket): CPU load beside the eviction count.

    Both sides are aggregated to the (machine, bucket) grain before a full
    outer join on that key, so neither the busiest machine nor a hot job is
    ever joined row by row.
    """
    def in_window(c: str) -> F.Column:
        return (F.col(c) != TIME_BEFORE_WINDOW) & (F.col(c) != TIME_AFTER_WINDOW)

    load = (tu.where(in_window("start_time_us") & F.col("machine_id").isNotNull())
            .groupBy("machine_id", floor_div("start_time_us", bucket_us).alias("bucket"))
            .agg(F.sum("cpu_rate").alias("cpu_load")))
    evictions = (te.where((F.col("event_type") == EVICT) & in_window("time_us") & F.col("machine_id").isNotNull())
                 .groupBy("machine_id", floor_div("time_us", bucket_us).alias("bucket"))
                 .agg(F.count(F.lit(1)).alias("n_evictions")))
    joined = load.join(evictions, ["machine_id", "bucket"], "full_outer")
    return joined.select("machine_id", "bucket", "cpu_load",
                         F.coalesce("n_evictions", F.lit(0)).cast("long").alias("n_evictions"))


MACHINE_MEAN_CPU_SQL = """
SELECT machine_id, avg(cpu_rate) AS mean_cpu FROM task_usage
WHERE cpu_rate IS NOT NULL AND machine_id IS NOT NULL GROUP BY 1
"""

_PERCENTS = "(VALUES (99), (90), (50)) AS p(pct)"

MACHINE_CPU_THRESHOLDS_SQL = f"""
WITH m AS ({MACHINE_MEAN_CPU_SQL}),
r AS (SELECT mean_cpu, row_number() OVER (ORDER BY mean_cpu) - 1 AS pos, count(*) OVER () AS n FROM m)
SELECT CAST(p.pct AS INTEGER) AS pct, r.mean_cpu AS threshold
FROM {_PERCENTS} JOIN r ON r.pos = (p.pct * r.n) // 100
"""

HOT_MACHINES_SQL = f"""
WITH m AS ({MACHINE_MEAN_CPU_SQL}), t AS ({MACHINE_CPU_THRESHOLDS_SQL})
SELECT t.pct, m.machine_id, m.mean_cpu FROM m JOIN t ON m.mean_cpu >= t.threshold
"""

HOT_MACHINE_EVENTS_SQL = f"""
SELECT * FROM task_events
WHERE machine_id IN (SELECT machine_id FROM ({HOT_MACHINES_SQL}) WHERE pct = 99)
"""

HOT_MACHINE_EVENT_DISTRIBUTION_SQL = f"""
SELECT h.pct, e.event_type, count(*) AS n_events
FROM task_events e JOIN ({HOT_MACHINES_SQL}) h USING (machine_id)
GROUP BY h.pct, e.event_type
"""

HOT_MACHINE_EVENT_HISTOGRAM_SQL = f"""
WITH d AS ({HOT_MACHINE_EVENT_DISTRIBUTION_SQL}),
r AS (SELECT *, min(event_type) OVER (PARTITION BY pct) AS lo, max(event_type) OVER (PARTITION BY pct) AS hi FROM d)
SELECT pct, CAST(CASE WHEN hi = lo THEN 5 ELSE least((10 * (event_type - lo)) // (hi - lo), 9) END AS INTEGER) AS bin,
       sum(n_events) AS n_events
FROM r GROUP BY 1, 2
"""

LOAD_PEAKS_VS_EVICTIONS_SQL = """
WITH l AS (
  SELECT machine_id, start_time_us // 300000000 AS bucket, sum(cpu_rate) AS cpu_load FROM task_usage
  WHERE start_time_us NOT IN (0, 9223372036854775807) AND machine_id IS NOT NULL GROUP BY 1, 2),
e AS (
  SELECT machine_id, time_us // 300000000 AS bucket, count(*) AS n_evictions FROM task_events
  WHERE event_type = 2 AND time_us NOT IN (0, 9223372036854775807) AND machine_id IS NOT NULL GROUP BY 1, 2)
SELECT machine_id, bucket, l.cpu_load, coalesce(e.n_evictions, 0) AS n_evictions
FROM l FULL OUTER JOIN e USING (machine_id, bucket)
"""

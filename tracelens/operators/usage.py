"""Requested versus consumed CPU, per task, per slot and per priority.

A task is the pair (job_id, task_index). Requests come from task events,
consumption from the usage table's measurement periods. Per-task means are
computed as grouped aggregates on both sides, so the join between them is
a one-to-one join of two tables already hash-partitioned on the task key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions import floor_div, modal_value

TASK_KEY = ["job_id", "task_index"]
SLOT_KEY = ["machine_id", "task_index"]
US_PER_SECOND = 1_000_000
US_PER_HOUR = 3_600_000_000


def task_mean_cpu_request(te: DataFrame) -> DataFrame:
    """Mean non-NULL CPU request per task over all of its events."""
    return (te.where(F.col("cpu_request").isNotNull()).groupBy(*TASK_KEY)
            .agg(F.avg("cpu_request").alias("mean_cpu_request")))


def task_mean_cpu_usage(tu: DataFrame) -> DataFrame:
    """Plain mean of non-NULL CPU rates per task, unweighted by period length."""
    return (tu.where(F.col("cpu_rate").isNotNull()).groupBy(*TASK_KEY)
            .agg(F.avg("cpu_rate").alias("mean_cpu_usage")))


def task_request_vs_usage(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per task present on both sides: mean request beside mean usage."""
    return task_mean_cpu_request(te).join(task_mean_cpu_usage(tu), TASK_KEY, "inner")


def sample_request_vs_usage(te: DataFrame, tu: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """A seeded sample of ``n`` tasks without replacement.

    Tasks are ordered by a 64-bit hash of (seed, task) with the task key as
    tie-break, and the first ``n`` kept: a distributed top-n, independent of
    partitioning. Fewer than ``n`` tasks returns them all.
    """
    return sample_tasks(task_request_vs_usage(te, tu), n, seed)


def sample_tasks(pairs: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """The seeded top-n sample of per-task request/usage rows."""
    order = F.xxhash64(F.lit(int(seed)), F.col("job_id"), F.col("task_index"))
    return pairs.orderBy(order, *TASK_KEY).limit(int(n)).select(
        "job_id", "task_index", "mean_cpu_request", "mean_cpu_usage")


def task_modal_priority(te: DataFrame) -> DataFrame:
    """Most frequent priority per task, ties to the smallest."""
    return modal_value(te, TASK_KEY, "priority")


def task_priority_vs_usage(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per task present on both sides: modal priority beside mean usage."""
    return task_modal_priority(te).join(task_mean_cpu_usage(tu), TASK_KEY, "inner")


def cpu_usage_by_priority(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per priority, the sum (not the mean) of per-task mean CPU usage."""
    return task_priority_vs_usage(te, tu).groupBy("priority").agg(F.sum("mean_cpu_usage").alias("total_mean_cpu"))


def priority_mean_cpu(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Per priority: task count, mean and total of per-task mean CPU usage."""
    return task_priority_vs_usage(te, tu).groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_tasks"), F.avg("mean_cpu_usage").alias("mean_cpu"),
        F.sum("mean_cpu_usage").alias("total_cpu"))


def approx_task_usage_quantiles(te: DataFrame, tu: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Per priority: exact task count, sketch median and 95th percentile usage."""
    return task_priority_vs_usage(te, tu).groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.percentile_approx("mean_cpu_usage", [0.5, 0.95], accuracy).alias("q"),
    ).select("priority", "n_tasks", F.col("q")[0].alias("p50_cpu"), F.col("q")[1].alias("p95_cpu"))


def _pearson(x: str, y: str):
    """Count, covariance and variances; a column whose means differ by rounding alone has variance 0."""

    def variance(c: str) -> Column:
        spread = F.var_pop(c)
        return F.when(F.sqrt(spread) <= 1e-12 * F.max(F.abs(c)), F.lit(0.0)).otherwise(spread)

    return F.count(F.lit(1)), F.covar_pop(x, y), variance(x), variance(y)


def request_usage_correlation(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Pearson correlation of per-task mean request and mean usage; one row."""
    return pairs_correlation(task_request_vs_usage(te, tu))


def pairs_correlation(pairs: DataFrame) -> DataFrame:
    """Correlation of per-task request/usage rows: n_tasks and correlation."""
    n, cov, vx, vy = _pearson("mean_cpu_request", "mean_cpu_usage")
    s = pairs.agg(n.alias("n_tasks"), cov.alias("cov"), vx.alias("vx"), vy.alias("vy"))
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))
    ok = (F.col("n_tasks") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return s.select("n_tasks", F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def request_usage_regression(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Least-squares line of mean usage on mean request, with r squared; one row."""
    n, cov, vx, vy = _pearson("mean_cpu_request", "mean_cpu_usage")
    s = task_request_vs_usage(te, tu).agg(
        n.alias("n_tasks"), cov.alias("cov"), vx.alias("vx"), vy.alias("vy"),
        F.avg("mean_cpu_request").alias("mx"), F.avg("mean_cpu_usage").alias("my"))
    ok = (F.col("n_tasks") >= 2) & (F.col("vx") > 0)
    slope = F.col("cov") / F.col("vx")
    r2 = F.least(F.lit(1.0), F.try_divide(F.col("cov") * F.col("cov"), F.col("vx") * F.col("vy")))
    return s.select(
        "n_tasks",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.when(F.col("vy") > 0, r2).otherwise(F.lit(None))).cast("double").alias("r_squared"),
    )


def slot_cpu_observations(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Bag of CPU values per slot (machine, task index): requests and sampled usage."""
    requests = te.select("machine_id", "task_index", F.lit(0).alias("source"),
                         "time_us", F.col("cpu_request").alias("cpu"))
    usage = tu.select("machine_id", "task_index", F.lit(1).alias("source"),
                      F.col("start_time_us").alias("time_us"), F.col("sampled_cpu_usage").alias("cpu"))
    return requests.unionByName(usage)


def slot_request_usage_pairs(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Slots holding exactly two CPU observations, as an ordered value pair.

    A request comes before a usage sample; two of a kind are ordered by time,
    then value, NULLs first. One hash aggregation with constant state per
    slot decides this, so the slot of pending tasks (NULL machine), which is
    very large, is combined on the map side and neither table is sorted.
    """
    obs = slot_cpu_observations(te, tu).withColumn("at", F.coalesce("time_us", F.lit(-(1 << 63)).cast("long")))
    per_slot = obs.groupBy(*SLOT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("source") == 0).alias("n_requests"),
        F.max(F.when(F.col("source") == 0, F.col("cpu"))).alias("request"),
        F.max(F.when(F.col("source") == 1, F.col("cpu"))).alias("usage"),
        F.min("at").alias("start"), F.max("at").alias("end"),
        F.min_by("cpu", "at").alias("early"), F.max_by("cpu", "at").alias("late"),
        F.count("cpu").alias("n_cpu"), F.min("cpu").alias("low"), F.max("cpu").alias("high"))
    mixed, apart = F.col("n_requests") == 1, F.col("start") < F.col("end")
    first = F.when(mixed, F.col("request")).when(apart, F.col("early")).when(F.col("n_cpu") == 2, F.col("low"))
    second = F.when(mixed, F.col("usage")).when(apart, F.col("late")).otherwise(F.col("high"))
    return per_slot.where(F.col("n") == 2).select(
        "machine_id", "task_index", first.alias("first_cpu"), second.alias("second_cpu"), "n_requests")


def sorted_slot_pairs(te: DataFrame, tu: DataFrame) -> DataFrame:
    """Complete slot value pairs in ascending (first, second) order."""
    pairs = slot_request_usage_pairs(te, tu)
    return (pairs.where(F.col("first_cpu").isNotNull() & F.col("second_cpu").isNotNull())
            .select("first_cpu", "second_cpu").orderBy("first_cpu", "second_cpu"))


def slot_pair_extremes(te: DataFrame, tu: DataFrame) -> DataFrame:
    """First and last pair of the sorted slot pairs; one row."""
    pairs = slot_request_usage_pairs(te, tu).where(
        F.col("first_cpu").isNotNull() & F.col("second_cpu").isNotNull())
    s = pairs.agg(F.min(F.struct("first_cpu", "second_cpu")).alias("lo"),
                  F.max(F.struct("first_cpu", "second_cpu")).alias("hi"))
    return s.select(F.col("lo.first_cpu").alias("low_first"), F.col("lo.second_cpu").alias("low_second"),
                    F.col("hi.first_cpu").alias("high_first"), F.col("hi.second_cpu").alias("high_second"))


def _period_us() -> F.Column:
    return F.try_subtract(F.col("end_time_us"), F.col("start_time_us"))


def task_time_weighted_cpu(tu: DataFrame) -> DataFrame:
    """Per task: core-seconds used and CPU rate weighted by period length."""
    length = _period_us()
    rows = tu.where(F.col("cpu_rate").isNotNull() & (length > 0)).select(
        *TASK_KEY, (F.col("cpu_rate") * length / F.lit(US_PER_SECOND)).alias("cs"),
        (length / F.lit(US_PER_SECOND)).alias("secs"))
    per_task = rows.groupBy(*TASK_KEY).agg(F.sum("cs").alias("core_seconds"), F.sum("secs").alias("secs"))
    return per_task.select(*TASK_KEY, "core_seconds", (F.col("core_seconds") / F.col("secs")).alias("weighted_cpu"))


def cluster_hourly_cpu_usage(tu: DataFrame) -> DataFrame:
    """Core-hours per trace hour, each period credited to the hour it starts in."""
    contrib = F.col("cpu_rate") * _period_us() / F.lit(US_PER_HOUR)
    per_hour = tu.groupBy(floor_div("start_time_us", US_PER_HOUR).alias("hour")).agg(
        F.sum(contrib).alias("core_hours"), F.count(F.lit(1)).alias("n_rows"))
    return per_hour.select("hour", F.coalesce("core_hours", F.lit(0.0)).alias("core_hours"), "n_rows")


def job_users(je: DataFrame) -> DataFrame:
    """A job's user: its most frequent non-NULL user hash, ties to the smallest."""
    return modal_value(je.where(F.col("user_hash").isNotNull()), ["job_id"], "user_hash")


def user_cpu_consumption(je: DataFrame, tu: DataFrame) -> DataFrame:
    """Core-seconds consumed per user across all of their jobs' tasks.

    Usage is reduced to one row per job before meeting the job-to-user
    table, so a service job holding a large share of usage rows costs one
    row in the join.
    """
    cs = F.col("cpu_rate") * _period_us() / F.lit(US_PER_SECOND)
    per_job = tu.groupBy("job_id").agg(F.sum(cs).alias("core_seconds"))
    with_user = per_job.join(job_users(je), "job_id", "left")
    per_user = with_user.groupBy("user_hash").agg(
        F.sum("core_seconds").alias("core_seconds"), F.count(F.lit(1)).alias("n_jobs"))
    return per_user.select("user_hash", F.coalesce("core_seconds", F.lit(0.0)).alias("core_seconds"), "n_jobs")


TASK_MEAN_CPU_REQUEST_SQL = """
SELECT job_id, task_index, avg(cpu_request) AS mean_cpu_request FROM task_events
WHERE cpu_request IS NOT NULL GROUP BY 1, 2
"""

TASK_MEAN_CPU_USAGE_SQL = """
SELECT job_id, task_index, avg(cpu_rate) AS mean_cpu_usage FROM task_usage
WHERE cpu_rate IS NOT NULL GROUP BY 1, 2
"""

TASK_REQUEST_VS_USAGE_SQL = f"""
SELECT r.job_id, r.task_index, r.mean_cpu_request, u.mean_cpu_usage
FROM ({TASK_MEAN_CPU_REQUEST_SQL}) r JOIN ({TASK_MEAN_CPU_USAGE_SQL}) u USING (job_id, task_index)
"""

_TASK_MODAL_PRIORITY = """
SELECT job_id, task_index, priority FROM (
  SELECT job_id, task_index, priority,
         row_number() OVER (PARTITION BY job_id, task_index ORDER BY n DESC, priority) AS rn
  FROM (SELECT job_id, task_index, priority, count(*) AS n FROM task_events GROUP BY 1, 2, 3))
WHERE rn = 1
"""

TASK_PRIORITY_VS_USAGE_SQL = f"""
SELECT p.job_id, p.task_index, p.priority, u.mean_cpu_usage
FROM ({_TASK_MODAL_PRIORITY}) p JOIN ({TASK_MEAN_CPU_USAGE_SQL}) u USING (job_id, task_index)
"""

CPU_USAGE_BY_PRIORITY_SQL = f"""
SELECT priority, sum(mean_cpu_usage) AS total_mean_cpu FROM ({TASK_PRIORITY_VS_USAGE_SQL}) GROUP BY priority
"""

PRIORITY_MEAN_CPU_SQL = f"""
SELECT priority, count(*) AS n_tasks, avg(mean_cpu_usage) AS mean_cpu, sum(mean_cpu_usage) AS total_cpu
FROM ({TASK_PRIORITY_VS_USAGE_SQL}) GROUP BY priority
"""

REQUEST_USAGE_CORRELATION_SQL = f"""
SELECT count(*) AS n_tasks,
       CASE WHEN count(*) >= 2 AND var_pop(mean_cpu_request) > 0 AND var_pop(mean_cpu_usage) > 0
            THEN greatest(-1.0, least(1.0, covar_pop(mean_cpu_request, mean_cpu_usage)
                 / sqrt(var_pop(mean_cpu_request) * var_pop(mean_cpu_usage)))) END AS correlation
FROM ({TASK_REQUEST_VS_USAGE_SQL})
"""

REQUEST_USAGE_REGRESSION_SQL = f"""
SELECT count(*) AS n_tasks,
       CASE WHEN count(*) >= 2 AND var_pop(mean_cpu_request) > 0
            THEN covar_pop(mean_cpu_request, mean_cpu_usage) / var_pop(mean_cpu_request) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(mean_cpu_request) > 0
            THEN avg(mean_cpu_usage) - covar_pop(mean_cpu_request, mean_cpu_usage) / var_pop(mean_cpu_request)
                 * avg(mean_cpu_request) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(mean_cpu_request) > 0 AND var_pop(mean_cpu_usage) > 0
            THEN least(1.0, covar_pop(mean_cpu_request, mean_cpu_usage) * covar_pop(mean_cpu_request, mean_cpu_usage)
                 / (var_pop(mean_cpu_request) * var_pop(mean_cpu_usage))) END AS r_squared
FROM ({TASK_REQUEST_VS_USAGE_SQL})
"""

SLOT_CPU_OBSERVATIONS_SQL = """
SELECT machine_id, task_index, 0 AS source, time_us, cpu_request AS cpu FROM task_events
UNION ALL
SELECT machine_id, task_index, 1 AS source, start_time_us AS time_us, sampled_cpu_usage AS cpu FROM task_usage
"""

SLOT_REQUEST_USAGE_PAIRS_SQL = f"""
WITH o AS ({SLOT_CPU_OBSERVATIONS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY machine_id, task_index
                                   ORDER BY source, time_us, cpu NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY machine_id, task_index) AS n
      FROM o)
SELECT machine_id, task_index, max(CASE WHEN rn = 1 THEN cpu END) AS first_cpu,
       max(CASE WHEN rn = 2 THEN cpu END) AS second_cpu,
       CAST(sum(CASE WHEN source = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_requests
FROM r WHERE n = 2 GROUP BY machine_id, task_index
"""

SORTED_SLOT_PAIRS_SQL = f"""
SELECT first_cpu, second_cpu FROM ({SLOT_REQUEST_USAGE_PAIRS_SQL})
WHERE first_cpu IS NOT NULL AND second_cpu IS NOT NULL ORDER BY first_cpu, second_cpu
"""

SLOT_PAIR_EXTREMES_SQL = f"""
WITH p AS ({SORTED_SLOT_PAIRS_SQL}),
lo AS (SELECT first_cpu, second_cpu FROM p ORDER BY first_cpu, second_cpu LIMIT 1),
hi AS (SELECT first_cpu, second_cpu FROM p ORDER BY first_cpu DESC, second_cpu DESC LIMIT 1)
SELECT (SELECT first_cpu FROM lo) AS low_first, (SELECT second_cpu FROM lo) AS low_second,
       (SELECT first_cpu FROM hi) AS high_first, (SELECT second_cpu FROM hi) AS high_second
"""

TASK_TIME_WEIGHTED_CPU_SQL = """
SELECT job_id, task_index, sum(cpu_rate * (end_time_us - start_time_us) / 1000000.0) AS core_seconds,
       sum(cpu_rate * (end_time_us - start_time_us) / 1000000.0)
         / sum((end_time_us - start_time_us) / 1000000.0) AS weighted_cpu
FROM task_usage WHERE cpu_rate IS NOT NULL AND end_time_us - start_time_us > 0 GROUP BY 1, 2
"""

CLUSTER_HOURLY_CPU_USAGE_SQL = """
SELECT CAST(floor(start_time_us / 3600000000) AS BIGINT) AS hour,
       coalesce(sum(cpu_rate * (end_time_us - start_time_us) / 3600000000.0), 0) AS core_hours,
       count(*) AS n_rows
FROM task_usage GROUP BY 1
"""

USER_CPU_CONSUMPTION_SQL = """
WITH u AS (
  SELECT job_id, user_hash FROM (
    SELECT job_id, user_hash, row_number() OVER (PARTITION BY job_id ORDER BY n DESC, user_hash) AS rn
    FROM (SELECT job_id, user_hash, count(*) AS n FROM job_events WHERE user_hash IS NOT NULL GROUP BY 1, 2))
  WHERE rn = 1),
j AS (SELECT job_id, sum(cpu_rate * (end_time_us - start_time_us) / 1000000.0) AS cs FROM task_usage GROUP BY 1)
SELECT u.user_hash, coalesce(sum(j.cs), 0) AS core_seconds, count(*) AS n_jobs
FROM j LEFT JOIN u USING (job_id) GROUP BY u.user_hash
"""

"""Job sizes: task event rows per job, distinct tasks and machines per job.

"Job size" here is the number of task event rows of a job, repeats and
resubmissions included; the distinct-task and
distinct-machine operators answer the questions that measure stands in for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import modal_value
from tracelens.operators.lifecycle import job_durations
from tracelens.sources.schemas import EVICT


def events_per_job(te: DataFrame) -> DataFrame:
    """Task event rows per job, all event types and repeats counted."""
    return te.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_events"))


def mean_events_per_job(te: DataFrame) -> DataFrame:
    """Mean task event rows per job; one row, NULL for an empty table."""
    return events_per_job(te).agg(F.avg("n_events").alias("mean_events"))


def job_size_distribution(te: DataFrame) -> DataFrame:
    """How many jobs have each number of task event rows."""
    return events_per_job(te).groupBy("n_events").agg(F.count(F.lit(1)).alias("n_jobs"))


def job_size_histogram(te: DataFrame) -> DataFrame:
    """Unit-width histogram of job sizes with edges 0..k+1, k = distinct sizes.

    Bin b < k holds jobs of size b; the last bin k holds sizes k and k+1
    (the closed last edge of a plotting histogram). Larger jobs fall outside
    every bin. Works on the size distribution, one row per distinct size.
    """
    dist = job_size_distribution(te)
    k = dist.agg(F.count(F.lit(1)).alias("k"))
    binned = (dist.join(F.broadcast(k), how="cross")
              .where(F.col("n_events") <= F.col("k") + 1)
              .select(F.least("n_events", "k").alias("bin"), "n_jobs"))
    return binned.groupBy("bin").agg(F.sum("n_jobs").alias("n_jobs"))


def distinct_tasks_per_job(te: DataFrame) -> DataFrame:
    """Number of jobs and mean distinct task indexes per job; one row."""
    per_job = te.select("job_id", "task_index").distinct().groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_tasks"))
    return per_job.agg(F.count(F.lit(1)).alias("n_jobs"), F.avg("n_tasks").alias("mean_tasks"))


def machines_per_job(te: DataFrame) -> DataFrame:
    """Distinct tasks and machines per job, and whether it stayed on one machine."""
    per_job = te.groupBy("job_id").agg(
        F.count_distinct("task_index").alias("n_tasks"),
        F.count_distinct("machine_id").alias("n_machines"),
    )
    return per_job.select("job_id", "n_tasks", "n_machines",
                          (F.col("n_machines") == 1).alias("single_machine"))


def job_summary(je: DataFrame, te: DataFrame, tu: DataFrame) -> DataFrame:
    """One row per job of any table: user, class, duration, outcome, tasks, machines, evictions and CPU use.

    Each measure is first reduced to one row per job, tasks of a large job
    on the map side; one aggregation then brings the measures together.
    Counts and core-seconds are 0 for jobs without rows to count.
    """
    tasks = te.groupBy("job_id", "task_index").agg(F.max((F.col("event_type") == EVICT).cast("int")).alias("evicted"))
    machines = te.where(F.col("machine_id").isNotNull()).select("job_id", "machine_id").distinct()
    seconds = F.col("cpu_rate") * (F.col("end_time_us") - F.col("start_time_us")) / 1_000_000
    measures = [
        modal_value(je, ["job_id"], "user_hash"),
        modal_value(je, ["job_id"], "scheduling_class"),
        job_durations(je).drop("end_time_us"),
        tasks.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_tasks"), F.sum("evicted").alias("n_evicted_tasks")),
        machines.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_machines")),
        tu.groupBy("job_id").agg(F.sum(seconds).alias("core_seconds")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), measures)
    known = ["user_hash", "scheduling_class", "submit_time_us", "duration_us", "end_event"]
    counted = ["n_tasks", "n_machines", "n_evicted_tasks"]
    return rows.groupBy("job_id").agg(
        *[F.max(name).alias(name) for name in known], *[F.coalesce(F.max(name), F.lit(0)).alias(name) for name in counted],
        F.coalesce(F.max("core_seconds"), F.lit(0.0)).alias("core_seconds"))


def approx_distinct_machines_per_job(te: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct machines per job.

    Each job holds a fixed 2^12-register sketch (about 3 KB at rsd 0.02)
    however many machines it touched, and sketches merge on the map side.
    """
    return te.groupBy("job_id").agg(F.approx_count_distinct("machine_id", rsd).cast("long").alias("n_machines"))


EVENTS_PER_JOB_SQL = "SELECT job_id, count(*) AS n_events FROM task_events GROUP BY job_id"

MEAN_EVENTS_PER_JOB_SQL = """
SELECT avg(n) AS mean_events FROM (SELECT job_id, count(*) AS n FROM task_events GROUP BY job_id)
"""

JOB_SIZE_DISTRIBUTION_SQL = """
SELECT n AS n_events, count(*) AS n_jobs FROM (SELECT job_id, count(*) AS n FROM task_events GROUP BY job_id)
GROUP BY n
"""

JOB_SIZE_HISTOGRAM_SQL = """
WITH sizes AS (SELECT job_id, count(*) AS n FROM task_events GROUP BY job_id),
k AS (SELECT count(DISTINCT n) AS k FROM sizes)
SELECT least(n, k) AS bin, count(*) AS n_jobs FROM sizes, k WHERE n <= k + 1 GROUP BY least(n, k)
"""

DISTINCT_TASKS_PER_JOB_SQL = """
SELECT count(*) AS n_jobs, avg(t) AS mean_tasks
FROM (SELECT job_id, count(DISTINCT task_index) AS t FROM task_events GROUP BY job_id)
"""

MACHINES_PER_JOB_SQL = """
SELECT job_id, count(DISTINCT task_index) AS n_tasks, count(DISTINCT machine_id) AS n_machines,
       count(DISTINCT machine_id) = 1 AS single_machine
FROM task_events GROUP BY job_id
"""

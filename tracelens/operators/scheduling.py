"""Scheduling class and priority: mixes, class agreement, eviction rates.

Jobs carry a scheduling class (0-3, 3 most latency-sensitive) on their job
events, and each task event repeats a class and a priority (0-11, 11
highest). These operators compare job and task classes, count priority
and class frequencies and relate priority to eviction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import modal_value, pack_count_value, unpack_value
from tracelens.operators.lifecycle import task_attempt_outcomes
from tracelens.sources.schemas import EVICT

LOW_PRIORITY_MAX = 3


def low_priority_events(te: DataFrame, max_priority: int = LOW_PRIORITY_MAX) -> DataFrame:
    """Task events at or below ``max_priority`` (inclusive)."""
    return te.where(F.col("priority") <= max_priority)


def class_distribution(te: DataFrame) -> DataFrame:
    """Task event rows per scheduling class; NULL is a class of its own."""
    return te.groupBy("scheduling_class").agg(F.count(F.lit(1)).alias("n_events"))


def low_priority_class_distribution(te: DataFrame, max_priority: int = LOW_PRIORITY_MAX) -> DataFrame:
    """Scheduling class mix of low-priority task event rows."""
    return class_distribution(low_priority_events(te, max_priority))


def priority_by_class(te: DataFrame) -> DataFrame:
    """Task event rows per (scheduling class, priority)."""
    return te.groupBy("scheduling_class", "priority").agg(F.count(F.lit(1)).alias("n_events"))


def frequency_rank(counts: DataFrame, value: str, count_col: str, by: tuple[str, ...] = (),
                   rank_col: str = "freq_rank") -> DataFrame:
    """Rank values by descending frequency within ``by``, ties to the smaller value.

    Applied to an already aggregated table (one row per category), so each
    window partition holds only a group's distinct values.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(count_col), F.asc(value))
    return counts.withColumn(rank_col, F.row_number().over(w))


def priority_frequency_rank(te: DataFrame) -> DataFrame:
    """Priorities ranked by frequency within each scheduling class."""
    return frequency_rank(priority_by_class(te), "priority", "n_events", ("scheduling_class",)).select(
        "scheduling_class", "priority", "n_events", "freq_rank")


def job_modal_task_class(te: DataFrame) -> DataFrame:
    """Most frequent scheduling class over each job's task events."""
    return modal_value(te, ["job_id"], "scheduling_class")


def job_class_observations(je: DataFrame, te: DataFrame) -> DataFrame:
    """Every job event's class plus each job's modal task class; NULLs dropped."""
    return job_class_observations_from_modal(je, job_modal_task_class(te))


def job_class_observations_from_modal(je: DataFrame, modal: DataFrame) -> DataFrame:
    """Observations from job events and an already computed modal task class per job."""
    from_jobs = je.select("job_id", "scheduling_class")
    return from_jobs.unionByName(modal.select("job_id", "scheduling_class")).where(
        F.col("scheduling_class").isNotNull())


def job_class_agreement(je: DataFrame, te: DataFrame) -> DataFrame:
    """Per job: its class when all observations agree, else -1."""
    return job_class_agreement_from_modal(je, job_modal_task_class(te))


def job_class_agreement_from_modal(je: DataFrame, modal: DataFrame) -> DataFrame:
    """Class agreement given job events and the modal task class per job."""
    per_job = job_class_observations_from_modal(je, modal).groupBy("job_id").agg(
        F.min("scheduling_class").alias("lo"), F.max("scheduling_class").alias("hi"))
    return per_job.select(
        "job_id", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.lit(-1)).cast("int").alias("agreed_class"))


def class_agreement_counts(je: DataFrame, te: DataFrame) -> DataFrame:
    """Jobs per class-agreement outcome."""
    return job_class_agreement(je, te).groupBy("agreed_class").agg(F.count(F.lit(1)).alias("n_jobs"))


def modal_from_counts(counts: DataFrame, keys: list[str], value: str, count_col: str = "n") -> DataFrame:
    """Most frequent non-NULL integer ``value`` per key from pre-aggregated counts.

    ``counts`` may hold several rows per (key, value); they are summed first.
    Ties go to the smallest value; a key whose values are all NULL gets NULL.
    """
    per_value = counts.groupBy(*keys, value).agg(F.sum(count_col).alias("_n"))
    best = per_value.groupBy(*keys).agg(
        F.max(F.when(F.col(value).isNotNull(), pack_count_value(F.col("_n"), F.col(value)))).alias("_best"))
    return best.select(*keys, unpack_value(F.col("_best"), counts.schema[value].dataType).alias(value))


def task_modal_priority(te: DataFrame) -> DataFrame:
    """Most frequent priority of each task (job_id, task_index), ties to the smallest."""
    return modal_value(te, ["job_id", "task_index"], "priority")


def eviction_rate_by_priority(te: DataFrame) -> DataFrame:
    """Share of tasks ever evicted, per modal task priority.

    One scan: counts per (task, priority) carry an evicted flag; a
    per-task hash aggregation keeps the modal priority (count and value
    packed in one decimal) and whether any row was an eviction; then a
    per-priority count.
    """
    per_value = te.groupBy("job_id", "task_index", "priority").agg(
        F.count(F.lit(1)).alias("_n"), F.max((F.col("event_type") == EVICT).cast("int")).alias("_ev"))
    per_task = per_value.groupBy("job_id", "task_index").agg(
        F.max(pack_count_value(F.col("_n"), F.col("priority"))).alias("_best"), F.max("_ev").alias("evicted"))
    per_priority = per_task.groupBy(unpack_value(F.col("_best"), "int").alias("priority")).agg(
        F.count(F.lit(1)).alias("n_tasks"), F.sum("evicted").cast("long").alias("n_evicted"))
    return per_priority.select("priority", "n_tasks", "n_evicted",
                               (F.col("n_evicted") / F.col("n_tasks")).alias("eviction_rate"))


def task_resubmissions_by_priority(te: DataFrame) -> DataFrame:
    """Per modal task priority: how often tasks are submitted again.

    Submissions, evictions and failures of a task are its distinct event
    times of each type (as in the attempt outcomes). Both per-task tables
    are aggregated on the task key, so their join needs no further shuffle.
    """
    per_task = task_attempt_outcomes(te).join(task_modal_priority(te), ["job_id", "task_index"])
    return per_task.groupBy("priority").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.avg("n_submit").alias("mean_submissions"),
        F.avg((F.col("n_submit") > 1).cast("double")).alias("resubmitted_share"),
        F.sum("n_evict").alias("n_evictions"),
        F.sum("n_fail").alias("n_failures"))


LOW_PRIORITY_EVENTS_SQL = "SELECT * FROM task_events WHERE priority <= 3"

CLASS_DISTRIBUTION_SQL = "SELECT scheduling_class, count(*) AS n_events FROM task_events GROUP BY 1"

LOW_PRIORITY_CLASS_DISTRIBUTION_SQL = """
SELECT scheduling_class, count(*) AS n_events FROM task_events WHERE priority <= 3 GROUP BY 1
"""

PRIORITY_BY_CLASS_SQL = """
SELECT scheduling_class, priority, count(*) AS n_events FROM task_events GROUP BY 1, 2
"""

FREQUENCY_RANK_SQL = """
SELECT scheduling_class, priority, n_events,
       CAST(row_number() OVER (PARTITION BY scheduling_class ORDER BY n_events DESC, priority) AS INTEGER) AS freq_rank
FROM (SELECT scheduling_class, priority, count(*) AS n_events FROM task_events GROUP BY 1, 2)
"""

_JOB_MODAL_TASK_CLASS = """
SELECT job_id, max(CASE WHEN rn = 1 THEN scheduling_class END) AS scheduling_class FROM (
  SELECT job_id, scheduling_class,
         row_number() OVER (PARTITION BY job_id ORDER BY (scheduling_class IS NULL), n DESC, scheduling_class) AS rn
  FROM (SELECT job_id, scheduling_class, count(*) AS n FROM task_events GROUP BY 1, 2))
GROUP BY job_id
"""

JOB_MODAL_TASK_CLASS_SQL = _JOB_MODAL_TASK_CLASS

JOB_CLASS_OBSERVATIONS_SQL = f"""
SELECT job_id, scheduling_class FROM job_events WHERE scheduling_class IS NOT NULL
UNION ALL
SELECT job_id, scheduling_class FROM ({_JOB_MODAL_TASK_CLASS}) WHERE scheduling_class IS NOT NULL
"""

JOB_CLASS_AGREEMENT_SQL = f"""
SELECT job_id, CAST(CASE WHEN min(scheduling_class) = max(scheduling_class) THEN min(scheduling_class) ELSE -1 END AS INTEGER) AS agreed_class
FROM ({JOB_CLASS_OBSERVATIONS_SQL}) GROUP BY job_id
"""

CLASS_AGREEMENT_COUNTS_SQL = f"""
SELECT agreed_class, count(*) AS n_jobs FROM ({JOB_CLASS_AGREEMENT_SQL}) GROUP BY agreed_class
"""

TASK_MODAL_PRIORITY_SQL = """
SELECT job_id, task_index, priority FROM (
  SELECT job_id, task_index, priority,
         row_number() OVER (PARTITION BY job_id, task_index ORDER BY n DESC, priority) AS rn
  FROM (SELECT job_id, task_index, priority, count(*) AS n FROM task_events GROUP BY 1, 2, 3))
WHERE rn = 1
"""

EVICTION_RATE_BY_PRIORITY_SQL = f"""
WITH p AS ({TASK_MODAL_PRIORITY_SQL}),
e AS (SELECT job_id, task_index, max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS ev
      FROM task_events GROUP BY 1, 2)
SELECT priority, count(*) AS n_tasks, sum(ev) AS n_evicted, sum(ev) / count(*) AS eviction_rate
FROM p JOIN e USING (job_id, task_index) GROUP BY priority
"""

TASK_RESUBMISSIONS_BY_PRIORITY_SQL = f"""
WITH o AS (
  SELECT job_id, task_index,
         count(DISTINCT CASE WHEN event_type = 0 THEN time_us END) AS n_submit,
         count(DISTINCT CASE WHEN event_type = 2 THEN time_us END) AS n_evict,
         count(DISTINCT CASE WHEN event_type = 3 THEN time_us END) AS n_fail
  FROM task_events GROUP BY 1, 2),
p AS ({TASK_MODAL_PRIORITY_SQL})
SELECT priority, count(*) AS n_tasks, avg(n_submit) AS mean_submissions,
       avg(CASE WHEN n_submit > 1 THEN 1.0 ELSE 0.0 END) AS resubmitted_share,
       sum(n_evict) AS n_evictions, sum(n_fail) AS n_failures
FROM o JOIN p USING (job_id, task_index) GROUP BY priority
"""

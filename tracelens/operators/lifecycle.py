"""Job and task life cycles: durations, waits, attempt outcomes, current state.

Current-state operators reduce a stream of state changes to one row per
entity with an associative merge (the maximum of an ordering struct plus
a row count), so a table can be built from all rows at once or by merging
batches in any order with :mod:`tracelens.sources.state_table`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import floor_div
from tracelens.sources.schemas import (
    END_EVENTS, EVICT, FAIL, FINISH, KILL, LOST, MACHINE_REMOVE, SCHEDULE, SUBMIT,
    TIME_AFTER_WINDOW, TIME_BEFORE_WINDOW,
)

TASK_KEY = ["job_id", "task_index"]


def job_durations(je: DataFrame) -> DataFrame:
    """Per job: first in-window SUBMIT to last end event, with the kind of end."""
    submit = F.when((F.col("event_type") == SUBMIT) & (F.col("time_us") > TIME_BEFORE_WINDOW), F.col("time_us"))
    is_end = F.col("event_type").isin(*END_EVENTS) & (F.col("time_us") < TIME_AFTER_WINDOW)
    per_job = je.groupBy("job_id").agg(
        F.min(submit).alias("submit_time_us"),
        F.max(F.when(is_end, F.struct("time_us", "event_type"))).alias("end"))
    return (per_job.where(F.col("submit_time_us").isNotNull() & F.col("end").isNotNull()
                          & (F.col("end.time_us") >= F.col("submit_time_us")))
            .select("job_id", "submit_time_us", F.col("end.time_us").alias("end_time_us"),
                    (F.col("end.time_us") - F.col("submit_time_us")).alias("duration_us"),
                    F.col("end.event_type").alias("end_event")))


HOUR_US = 3_600_000_000


def task_wait_times(te: DataFrame) -> DataFrame:
    """Per task: first in-window submission to the first scheduling at or after it.

    Schedule rows are first reduced to the earliest of each task and hour,
    which decides all hours after that of the submission. Only within that
    hour do single schedule times count, and they are joined on task and hour.
    """
    submit = (F.col("event_type") == SUBMIT) & (F.col("time_us") > TIME_BEFORE_WINDOW) & (
        F.col("time_us") < TIME_AFTER_WINDOW)
    schedule = (F.col("event_type") == SCHEDULE) & (F.col("time_us") < TIME_AFTER_WINDOW)
    hour = floor_div("time_us", HOUR_US).alias("hour")
    first = te.where(submit).groupBy(*TASK_KEY).agg(F.min("time_us").alias("first_submit_us"))
    first = first.withColumn("submit_hour", floor_div("first_submit_us", HOUR_US))
    schedules = te.where(schedule).select(*TASK_KEY, hour, F.col("time_us").alias("t"))
    later = (schedules.groupBy(*TASK_KEY, "hour").agg(F.min("t").alias("t"))
             .join(first, TASK_KEY).where(F.col("hour") > F.col("submit_hour")))
    same = (schedules.distinct().join(first.withColumnRenamed("submit_hour", "hour"), [*TASK_KEY, "hour"])
            .where(F.col("t") >= F.col("first_submit_us")))
    columns = [*TASK_KEY, "first_submit_us", "t"]
    waits = (later.select(*columns).union(same.select(*columns))
             .groupBy(*TASK_KEY, "first_submit_us").agg(F.min("t").alias("first_schedule_us")))
    return waits.select(*TASK_KEY, "first_submit_us", "first_schedule_us",
                        (F.col("first_schedule_us") - F.col("first_submit_us")).alias("wait_us"))


OUTCOME_COLUMNS = (("n_submit", SUBMIT), ("n_schedule", SCHEDULE), ("n_evict", EVICT), ("n_fail", FAIL),
                   ("n_finish", FINISH), ("n_kill", KILL), ("n_lost", LOST))


def task_attempt_outcomes(te: DataFrame) -> DataFrame:
    """Per task, distinct event times of each life-cycle event type.

    Every task gets a row, one whose only events are updates included,
    with zero counts where a type is absent. Exact repeats collapse in the
    distinct step, which combines them on the map side.
    """
    distinct_events = te.select(*TASK_KEY, "event_type", "time_us").distinct()
    return distinct_events.groupBy(*TASK_KEY).agg(*[
        F.count_if(F.col("event_type") == code).alias(name) for name, code in OUTCOME_COLUMNS])


def task_state_partials(te: DataFrame) -> DataFrame:
    """Mergeable per-task state: latest ordering struct and a row count."""
    order = F.struct("time_us", "event_type", "machine_id", "priority")
    return te.groupBy(*TASK_KEY).agg(F.max(order).alias("latest"), F.count(F.lit(1)).alias("n_events"))


def merge_task_state(partials: DataFrame) -> DataFrame:
    """Combine partial task states (from any batches) into one per task."""
    return partials.groupBy(*TASK_KEY).agg(F.max("latest").alias("latest"), F.sum("n_events").alias("n_events"))


def task_state_view(state: DataFrame) -> DataFrame:
    """Flatten merged task state into the current-state columns."""
    return state.select(*TASK_KEY, F.col("latest.time_us").alias("time_us"),
                        F.col("latest.event_type").alias("event_type"),
                        F.col("latest.machine_id").alias("machine_id"),
                        F.col("latest.priority").alias("priority"),
                        F.col("n_events").cast("long").alias("n_events"))


def task_current_state(te: DataFrame) -> DataFrame:
    """One row per task from its latest event (time, then code, machine, priority)."""
    return task_state_view(task_state_partials(te))


def machine_state_partials(me: DataFrame) -> DataFrame:
    """Mergeable per-machine state: latest event and latest known capacities."""
    return me.groupBy("machine_id").agg(
        F.max(F.struct("time_us", "event_type")).alias("latest"),
        F.max(F.when(F.col("cpus").isNotNull(), F.struct("time_us", "cpus"))).alias("cpu"),
        F.max(F.when(F.col("memory").isNotNull(), F.struct("time_us", "memory"))).alias("mem"))


def merge_machine_state(partials: DataFrame) -> DataFrame:
    """Combine partial machine states (from any batches) into one per machine."""
    return partials.groupBy("machine_id").agg(
        F.max("latest").alias("latest"), F.max("cpu").alias("cpu"), F.max("mem").alias("mem"))


def machine_state_view(state: DataFrame) -> DataFrame:
    """Flatten merged machine state into the current-state columns."""
    return state.select(
        "machine_id", F.col("latest.time_us").alias("last_time_us"), F.col("latest.event_type").alias("last_event"),
        (F.col("latest.event_type") != MACHINE_REMOVE).alias("in_service"),
        F.col("cpu.cpus").alias("cpus"), F.col("mem.memory").alias("memory"))


def machine_current_state(me: DataFrame) -> DataFrame:
    """One row per machine: latest event, in-service flag, latest known capacities."""
    return machine_state_view(machine_state_partials(me))


JOB_DURATIONS_SQL = """
WITH s AS (SELECT job_id, min(time_us) AS submit_time_us FROM job_events
           WHERE event_type = 0 AND time_us > 0 GROUP BY 1),
e AS (SELECT job_id, time_us AS end_time_us, event_type AS end_event FROM (
        SELECT job_id, time_us, event_type,
               row_number() OVER (PARTITION BY job_id ORDER BY time_us DESC, event_type DESC) AS rn
        FROM job_events WHERE event_type IN (2, 3, 4, 5, 6) AND time_us < 9223372036854775807) WHERE rn = 1)
SELECT job_id, submit_time_us, end_time_us, end_time_us - submit_time_us AS duration_us, end_event
FROM s JOIN e USING (job_id) WHERE end_time_us >= submit_time_us
"""

TASK_WAIT_TIMES_SQL = """
WITH s AS (SELECT job_id, task_index, min(time_us) AS first_submit_us FROM task_events
           WHERE event_type = 0 AND time_us > 0 AND time_us < 9223372036854775807 GROUP BY 1, 2)
SELECT s.job_id, s.task_index, s.first_submit_us, min(t.time_us) AS first_schedule_us,
       min(t.time_us) - s.first_submit_us AS wait_us
FROM s JOIN task_events t ON t.job_id = s.job_id AND t.task_index = s.task_index
WHERE t.event_type = 1 AND t.time_us >= s.first_submit_us AND t.time_us < 9223372036854775807
GROUP BY 1, 2, 3
"""

TASK_ATTEMPT_OUTCOMES_SQL = """
SELECT job_id, task_index,
       count(DISTINCT CASE WHEN event_type = 0 THEN time_us END) AS n_submit,
       count(DISTINCT CASE WHEN event_type = 1 THEN time_us END) AS n_schedule,
       count(DISTINCT CASE WHEN event_type = 2 THEN time_us END) AS n_evict,
       count(DISTINCT CASE WHEN event_type = 3 THEN time_us END) AS n_fail,
       count(DISTINCT CASE WHEN event_type = 4 THEN time_us END) AS n_finish,
       count(DISTINCT CASE WHEN event_type = 5 THEN time_us END) AS n_kill,
       count(DISTINCT CASE WHEN event_type = 6 THEN time_us END) AS n_lost
FROM task_events GROUP BY 1, 2
"""

TASK_CURRENT_STATE_SQL = """
SELECT job_id, task_index, time_us, event_type, machine_id, priority, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, task_index
                               ORDER BY time_us DESC, event_type DESC, machine_id DESC NULLS LAST, priority DESC) AS rn,
         count(*) OVER (PARTITION BY job_id, task_index) AS n_events
  FROM task_events) WHERE rn = 1
"""

MACHINE_CURRENT_STATE_SQL = """
WITH l AS (SELECT machine_id, time_us AS last_time_us, event_type AS last_event FROM (
             SELECT machine_id, time_us, event_type,
                    row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, event_type DESC) AS rn
             FROM machine_events) WHERE rn = 1),
c AS (SELECT machine_id, cpus FROM (
        SELECT machine_id, cpus, row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, cpus DESC) AS rn
        FROM machine_events WHERE cpus IS NOT NULL) WHERE rn = 1),
m AS (SELECT machine_id, memory FROM (
        SELECT machine_id, memory, row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, memory DESC) AS rn
        FROM machine_events WHERE memory IS NOT NULL) WHERE rn = 1)
SELECT l.machine_id, l.last_time_us, l.last_event, l.last_event <> 1 AS in_service, c.cpus, m.memory
FROM l LEFT JOIN c USING (machine_id) LEFT JOIN m USING (machine_id)
"""

"""The keyed summaries kept current from streams (or merged from batches).

Each summary reduces rows to per-key aggregates -- counts, sums and maxima
of ordering structs -- with one grouped aggregation, which a stream runs as
its stateful aggregation; the same aggregates merge associatively, so
arrival order and batch boundaries do not change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import floor_div
from tracelens.operators import constraints, lifecycle
from tracelens.sources.schemas import END_EVENTS, TIME_AFTER_WINDOW
from tracelens.streaming.keyed_upsert import Summary

US_PER_HOUR = 3_600_000_000


def _machine_load_partials(tu: DataFrame) -> DataFrame:
    return tu.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("cpu_rate").alias("cpu_sum"), F.count("cpu_rate").alias("cpu_n"))


def _machine_load_merge(p: DataFrame) -> DataFrame:
    return p.groupBy("machine_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("cpu_sum").alias("cpu_sum"), F.sum("cpu_n").alias("cpu_n"))


def _machine_load_view(s: DataFrame) -> DataFrame:
    return s.select("machine_id", F.col("n_rows").cast("long").alias("n_rows"),
                    F.when(F.col("cpu_n") > 0, F.col("cpu_sum") / F.col("cpu_n")).alias("mean_cpu"))


# Usage rows per machine and the plain mean of their CPU rates.
MACHINE_LOAD = Summary(["machine_id"], _machine_load_partials, _machine_load_merge, _machine_load_view)


def _hourly_partials(te: DataFrame) -> DataFrame:
    return (te.where(F.col("time_us") != TIME_AFTER_WINDOW)
            .groupBy(floor_div("time_us", US_PER_HOUR).alias("hour"), "event_type")
            .agg(F.count(F.lit(1)).alias("n_events")))


def _hourly_merge(p: DataFrame) -> DataFrame:
    return p.groupBy("hour", "event_type").agg(F.sum("n_events").alias("n_events"))


def _hourly_view(s: DataFrame) -> DataFrame:
    return s.select("hour", "event_type", F.col("n_events").cast("long").alias("n_events"))


# Task events per event-time hour and event type (the after-window sentinel left out).
TASK_EVENT_HOURLY_COUNTS = Summary(["hour", "event_type"], _hourly_partials, _hourly_merge, _hourly_view)


def _job_state_partials(je: DataFrame) -> DataFrame:
    return je.groupBy("job_id").agg(
        F.max(F.struct("time_us", "event_type")).alias("latest"),
        F.max(F.col("event_type").isin(*END_EVENTS)).alias("ended"),
        F.count(F.lit(1)).alias("n_events"))


def _job_state_merge(p: DataFrame) -> DataFrame:
    return p.groupBy("job_id").agg(F.max("latest").alias("latest"), F.max("ended").alias("ended"),
                                   F.sum("n_events").alias("n_events"))


def _job_state_view(s: DataFrame) -> DataFrame:
    return s.select("job_id", F.col("latest.time_us").alias("last_time_us"),
                    F.col("latest.event_type").alias("last_event"), "ended",
                    F.col("n_events").cast("long").alias("n_events"))


# Each job's latest event and whether it has ended.
JOB_STATE = Summary(["job_id"], _job_state_partials, _job_state_merge, _job_state_view)

# Each task's latest event, machine and priority.
TASK_STATE = Summary(["job_id", "task_index"], lifecycle.task_state_partials, lifecycle.merge_task_state,
                     lifecycle.task_state_view)

# Each machine's service state and latest known capacities.
MACHINE_STATE = Summary(["machine_id"], lifecycle.machine_state_partials, lifecycle.merge_machine_state,
                        lifecycle.machine_state_view)

# Each machine's current attribute values.
ATTRIBUTE_SNAPSHOT = Summary(["machine_id", "attribute_name"], constraints.attribute_snapshot_partials,
                             constraints.merge_attribute_snapshot, constraints.attribute_snapshot_view)


MACHINE_LOAD_SQL = """
SELECT machine_id, count(*) AS n_rows, avg(cpu_rate) AS mean_cpu FROM task_usage GROUP BY machine_id
"""

TASK_EVENT_HOURLY_COUNTS_SQL = """
SELECT CAST(floor(time_us / 3600000000) AS BIGINT) AS hour, event_type, count(*) AS n_events
FROM task_events WHERE time_us <> 9223372036854775807 GROUP BY 1, 2
"""

JOB_STATE_SQL = """
SELECT job_id, time_us AS last_time_us, event_type AS last_event, ended, n_events FROM (
  SELECT job_id, time_us, event_type,
         row_number() OVER (PARTITION BY job_id ORDER BY time_us DESC, event_type DESC) AS rn,
         bool_or(event_type IN (2, 3, 4, 5, 6)) OVER (PARTITION BY job_id) AS ended,
         count(*) OVER (PARTITION BY job_id) AS n_events
  FROM job_events) WHERE rn = 1
"""

"""Machine capacity: event-row distributions, capacity sums and downtime.

The trace's machine events record capacity on every ADD, REMOVE and UPDATE
row. The event-row operators count and sum rows as they are (repeats and
every event of a machine included); the per-machine operators first reduce
each machine to its latest known values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import floor_div
from tracelens.sources.schemas import MACHINE_ADD, MACHINE_REMOVE

STANDARD_CPU_LEVELS = (0.25, 0.5, 1.0)


def standard_cpu_events(me: DataFrame, levels: Sequence[float] = STANDARD_CPU_LEVELS) -> DataFrame:
    """Machine events whose CPU capacity is exactly one of ``levels``."""
    return me.where(F.col("cpus").isin(*[float(x) for x in levels]))


def known_capacity_events(me: DataFrame, resource: str = "cpus") -> DataFrame:
    """Machine events whose ``resource`` capacity (cpus or memory) is present."""
    if resource not in ("cpus", "memory"):
        raise ValueError("resource must be 'cpus' or 'memory'")
    return me.where(F.col(resource).isNotNull())


def capacity_pairs(me: DataFrame) -> DataFrame:
    """(cpus, memory) of every event row where at least one is present."""
    return me.select("cpus", "memory").where(F.col("cpus").isNotNull() | F.col("memory").isNotNull())


def machine_removals(me: DataFrame) -> DataFrame:
    """REMOVE events, whether or not the machine comes back."""
    return me.where(F.col("event_type") == MACHINE_REMOVE)


def cpu_capacity_distribution(me: DataFrame, levels: Sequence[float] = STANDARD_CPU_LEVELS) -> DataFrame:
    """Event rows per standard CPU capacity level (an event count, not machines)."""
    return standard_cpu_events(me, levels).groupBy("cpus").agg(F.count(F.lit(1)).alias("n_events"))


def cpu_memory_distribution(me: DataFrame) -> DataFrame:
    """Event rows per (cpus, memory) pair; NULL is a group value of its own."""
    return capacity_pairs(me).groupBy("cpus", "memory").agg(F.count(F.lit(1)).alias("n_events"))


def total_capacity(me: DataFrame) -> DataFrame:
    """Sums of cpus and memory over all event rows, each skipping its NULLs."""
    return me.agg(F.sum("cpus").alias("total_cpu"), F.sum("memory").alias("total_memory"))


def removed_capacity(me: DataFrame) -> DataFrame:
    """Sums of cpus and memory over REMOVE rows."""
    return machine_removals(me).agg(F.sum("cpus").alias("removed_cpu"), F.sum("memory").alias("removed_memory"))


def capacity_removal_summary(me: DataFrame) -> DataFrame:
    """Total and removed capacity with the removed share, in one scan."""
    removed = F.col("event_type") == MACHINE_REMOVE
    sums = me.agg(
        F.sum("cpus").alias("total_cpu"),
        F.sum(F.when(removed, F.col("cpus"))).alias("removed_cpu"),
        F.sum("memory").alias("total_memory"),
        F.sum(F.when(removed, F.col("memory"))).alias("removed_memory"),
    )
    return sums.select(
        "total_cpu", "removed_cpu",
        F.try_divide("removed_cpu", "total_cpu").alias("removed_cpu_share"),
        "total_memory", "removed_memory",
        F.try_divide("removed_memory", "total_memory").alias("removed_memory_share"),
    )


def latest_machine_capacity(me: DataFrame) -> DataFrame:
    """Per machine: its latest non-NULL cpus and memory, larger value on time ties."""
    per_machine = me.groupBy("machine_id").agg(
        F.max(F.when(F.col("cpus").isNotNull(), F.struct("time_us", "cpus"))).alias("c"),
        F.max(F.when(F.col("memory").isNotNull(), F.struct("time_us", "memory"))).alias("m"),
    )
    return per_machine.select("machine_id", F.col("c.cpus").alias("cpus"), F.col("m.memory").alias("memory"))


def distinct_machines_per_cpu_capacity(me: DataFrame) -> DataFrame:
    """Distinct machines per latest known CPU capacity."""
    caps = latest_machine_capacity(me).where(F.col("cpus").isNotNull())
    return caps.groupBy("cpus").agg(F.count(F.lit(1)).alias("n_machines"))


def distinct_machines_per_capacity_pair(me: DataFrame) -> DataFrame:
    """Distinct machines per latest known (cpus, memory) pair."""
    caps = latest_machine_capacity(me).where(F.col("cpus").isNotNull() | F.col("memory").isNotNull())
    return caps.groupBy("cpus", "memory").agg(F.count(F.lit(1)).alias("n_machines"))


TRACE_WINDOW_START_US = 600_000_000
TRACE_WINDOW_END_US = 2_506_200_000_000


def downtime_capacity_loss(me: DataFrame, window_start_us: int = TRACE_WINDOW_START_US,
                           window_end_us: int = TRACE_WINDOW_END_US) -> DataFrame:
    """Share of capacity-time lost while machines were out of service.

    Each machine's events, in time order, split the trace window into
    intervals; the machine is in service after an ADD and out after a
    REMOVE (UPDATE keeps the state), with the capacity last known at the
    interval's start. Times clamp to the window, so events at time 0 start
    at the window's start and the last interval runs to its end. Capacity
    lost = capacity x out-of-service time; the share divides it by capacity x
    time over all intervals. Hours are capacity-hours (normalised capacity
    times hours). One row.
    """
    t = F.least(F.greatest(F.col("time_us"), F.lit(window_start_us)), F.lit(window_end_us))
    w = Window.partitionBy("machine_id").orderBy("time_us", "event_type", "cpus", "memory")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state_code = F.when(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE), F.col("event_type"))
    # Exact repeats add only zero-length intervals: collapse them on the
    # map side before the per-machine window sorts each machine's events.
    events = me.select("machine_id", "event_type", "cpus", "memory", "time_us", t.alias("t")).distinct()
    intervals = events.select(
        "machine_id",
        F.last(state_code, ignorenulls=True).over(running).alias("state"),
        F.last("cpus", ignorenulls=True).over(running).alias("cpu_now"),
        F.last("memory", ignorenulls=True).over(running).alias("mem_now"),
        ((F.coalesce(F.lead("t").over(w), F.lit(window_end_us)) - F.col("t")) / F.lit(3_600_000_000)).alias("hours"),
    ).where(F.col("state").isNotNull())
    out = F.col("state") == MACHINE_REMOVE
    sums = intervals.agg(
        F.sum(F.col("cpu_now") * F.col("hours")).alias("cpu_capacity_hours"),
        F.sum(F.when(out, F.col("cpu_now") * F.col("hours"))).alias("cpu_hours_lost"),
        F.sum(F.col("mem_now") * F.col("hours")).alias("memory_capacity_hours"),
        F.sum(F.when(out, F.col("mem_now") * F.col("hours"))).alias("memory_hours_lost"),
        F.sum(F.when(out, F.col("hours"))).alias("machine_hours_down"),
    )
    return sums.select(
        "cpu_capacity_hours", F.coalesce("cpu_hours_lost", F.lit(0.0)).alias("cpu_hours_lost"),
        F.try_divide(F.coalesce("cpu_hours_lost", F.lit(0.0)), "cpu_capacity_hours").alias("cpu_loss_share"),
        "memory_capacity_hours", F.coalesce("memory_hours_lost", F.lit(0.0)).alias("memory_hours_lost"),
        F.try_divide(F.coalesce("memory_hours_lost", F.lit(0.0)), "memory_capacity_hours").alias("memory_loss_share"),
        F.coalesce("machine_hours_down", F.lit(0.0)).alias("machine_hours_down"),
    )


def capacity_timeline(me: DataFrame, window_start_us: int = TRACE_WINDOW_START_US,
                      window_end_us: int = TRACE_WINDOW_END_US) -> DataFrame:
    """Machines and capacity in service at the end of each trace hour with events.

    Each machine event changes the machine's contribution (its latest known
    capacity while in service after an ADD, nothing after a REMOVE); the
    change is credited to the hour of the event, with times clamped to the
    trace window. Per-hour sums of those changes are accumulated over the
    hours, a table of at most one row per trace hour, so the running total
    needs no large window. Hours without events carry the previous value.
    """
    t = F.least(F.greatest(F.col("time_us"), F.lit(window_start_us)), F.lit(window_end_us))
    w = Window.partitionBy("machine_id").orderBy("time_us", "event_type", "cpus", "memory")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state_code = F.when(F.col("event_type").isin(MACHINE_ADD, MACHINE_REMOVE), F.col("event_type"))
    up = F.last(state_code, ignorenulls=True).over(running) == MACHINE_ADD
    # Exact repeats are collapsed with a count first, so a machine with very
    # many repeated rows costs one row per distinct event in the window.
    events = (me.select("machine_id", "event_type", "cpus", "memory", "time_us", t.alias("t"))
              .groupBy("machine_id", "event_type", "cpus", "memory", "time_us", "t").agg(F.count(F.lit(1)).alias("n")))
    contrib = events.select(
        "machine_id", "time_us", "t", "event_type", "cpus", "memory", "n",
        F.when(up, F.coalesce(F.last("cpus", ignorenulls=True).over(running), F.lit(0.0))).otherwise(0.0).alias("c"),
        F.when(up, F.coalesce(F.last("memory", ignorenulls=True).over(running), F.lit(0.0))).otherwise(0.0).alias("m"),
        F.when(up, F.lit(1)).otherwise(F.lit(0)).alias("u"))
    # Same order as the running state, so each machine's changes telescope
    # to its state after its last event.
    deltas = contrib.select(
        floor_div("t", 3_600_000_000).alias("hour"),
        (F.col("c") - F.coalesce(F.lag("c").over(w), F.lit(0.0))).alias("dc"),
        (F.col("m") - F.coalesce(F.lag("m").over(w), F.lit(0.0))).alias("dm"),
        (F.col("u") - F.coalesce(F.lag("u").over(w), F.lit(0))).alias("du"), "n")
    per_hour = deltas.groupBy("hour").agg(F.sum("dc").alias("dc"), F.sum("dm").alias("dm"),
                                          F.sum("du").alias("du"), F.sum("n").alias("n_events"))
    upto = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_hour.select(
        "hour", F.sum("du").over(upto).cast("long").alias("machines_in_service"),
        F.sum("dc").over(upto).alias("cpu_in_service"), F.sum("dm").over(upto).alias("memory_in_service"),
        "n_events")


# DuckDB statements over views named after the trace tables, each stating
# what the query of the same name returns.
CPU_CAPACITY_DISTRIBUTION_SQL = """
SELECT cpus, count(*) AS n_events FROM machine_events
WHERE cpus IN (0.25, 0.5, 1.0) GROUP BY cpus
"""

STANDARD_CPU_EVENTS_SQL = "SELECT * FROM machine_events WHERE cpus IN (0.25, 0.5, 1.0)"

KNOWN_CAPACITY_EVENTS_SQL = "SELECT * FROM machine_events WHERE cpus IS NOT NULL"

CAPACITY_PAIRS_SQL = "SELECT cpus, memory FROM machine_events WHERE cpus IS NOT NULL OR memory IS NOT NULL"

MACHINE_REMOVALS_SQL = "SELECT * FROM machine_events WHERE event_type = 1"

CPU_MEMORY_DISTRIBUTION_SQL = """
SELECT cpus, memory, count(*) AS n_events FROM machine_events
WHERE cpus IS NOT NULL OR memory IS NOT NULL GROUP BY cpus, memory
"""

TOTAL_CAPACITY_SQL = "SELECT sum(cpus) AS total_cpu, sum(memory) AS total_memory FROM machine_events"

REMOVED_CAPACITY_SQL = """
SELECT sum(cpus) AS removed_cpu, sum(memory) AS removed_memory FROM machine_events WHERE event_type = 1
"""

CAPACITY_REMOVAL_SUMMARY_SQL = """
WITH s AS (
  SELECT sum(cpus) AS total_cpu, sum(CASE WHEN event_type = 1 THEN cpus END) AS removed_cpu,
         sum(memory) AS total_memory, sum(CASE WHEN event_type = 1 THEN memory END) AS removed_memory
  FROM machine_events)
SELECT total_cpu, removed_cpu,
       CASE WHEN total_cpu <> 0 THEN removed_cpu / total_cpu END AS removed_cpu_share,
       total_memory, removed_memory,
       CASE WHEN total_memory <> 0 THEN removed_memory / total_memory END AS removed_memory_share
FROM s
"""

CAPACITY_TIMELINE_SQL = """
WITH e AS (
  SELECT machine_id, event_type, cpus, memory, least(greatest(time_us, 600000000), 2506200000000) AS t
  FROM machine_events),
s AS (
  SELECT machine_id, t,
         last_value(CASE WHEN event_type IN (0, 1) THEN event_type END IGNORE NULLS) OVER w = 0 AS up,
         last_value(cpus IGNORE NULLS) OVER w AS cpu_now, last_value(memory IGNORE NULLS) OVER w AS mem_now,
         row_number() OVER w AS rn
  FROM e WINDOW w AS (PARTITION BY machine_id ORDER BY t, event_type, cpus NULLS FIRST, memory NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (
  SELECT machine_id, t, rn,
         CASE WHEN up THEN coalesce(cpu_now, 0) ELSE 0 END AS c,
         CASE WHEN up THEN coalesce(mem_now, 0) ELSE 0 END AS m,
         CASE WHEN up THEN 1 ELSE 0 END AS u
  FROM s),
d AS (
  SELECT CAST(floor(t / 3600000000) AS BIGINT) AS hour,
         c - coalesce(lag(c) OVER (PARTITION BY machine_id ORDER BY rn), 0) AS dc,
         m - coalesce(lag(m) OVER (PARTITION BY machine_id ORDER BY rn), 0) AS dm,
         u - coalesce(lag(u) OVER (PARTITION BY machine_id ORDER BY rn), 0) AS du
  FROM c),
h AS (SELECT hour, sum(dc) AS dc, sum(dm) AS dm, sum(du) AS du, count(*) AS n_events FROM d GROUP BY hour)
SELECT hour, CAST(sum(du) OVER (ORDER BY hour) AS BIGINT) AS machines_in_service,
       sum(dc) OVER (ORDER BY hour) AS cpu_in_service, sum(dm) OVER (ORDER BY hour) AS memory_in_service, n_events
FROM h
"""

DISTINCT_MACHINES_PER_CPU_CAPACITY_SQL = """
WITH ranked AS (
  SELECT machine_id, cpus,
         row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, cpus DESC) AS rn
  FROM machine_events WHERE cpus IS NOT NULL)
SELECT cpus, count(*) AS n_machines FROM ranked WHERE rn = 1 GROUP BY cpus
"""

DISTINCT_MACHINES_PER_CAPACITY_PAIR_SQL = """
WITH c AS (
  SELECT machine_id, cpus FROM (
    SELECT machine_id, cpus, row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, cpus DESC) AS rn
    FROM machine_events WHERE cpus IS NOT NULL) WHERE rn = 1),
m AS (
  SELECT machine_id, memory FROM (
    SELECT machine_id, memory, row_number() OVER (PARTITION BY machine_id ORDER BY time_us DESC, memory DESC) AS rn
    FROM machine_events WHERE memory IS NOT NULL) WHERE rn = 1),
ids AS (SELECT DISTINCT machine_id FROM machine_events)
SELECT c.cpus, m.memory, count(*) AS n_machines
FROM ids LEFT JOIN c USING (machine_id) LEFT JOIN m USING (machine_id)
WHERE c.cpus IS NOT NULL OR m.memory IS NOT NULL
GROUP BY c.cpus, m.memory
"""

"""What tasks ask of machines while they run: overlapping requests, evictions, requests in force.

These questions follow a machine or a task through time. The busiest machine
may hold a large share of all rows, so its time line is cut into hours that
are handled apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import floor_div, look_back
from tracelens.operators.capacity import latest_machine_capacity
from tracelens.operators.usage import TASK_KEY, US_PER_HOUR, task_mean_cpu_request, task_modal_priority
from tracelens.sources.schemas import END_EVENTS, EVICT, SCHEDULE, TIME_AFTER_WINDOW, TIME_BEFORE_WINDOW


def task_presence_changes(tu: DataFrame, te: DataFrame) -> DataFrame:
    """When tasks begin and end to run on a machine, with the CPU they request.

    Measurement periods of a task that touch or overlap are one stretch, so
    a task that runs for days gives two rows: ``change`` is 1 where it
    begins and -1 where it ends. ``cpu`` is its mean request, 0 without one.
    """
    periods = (tu.where(F.col("end_time_us") > F.col("start_time_us"))
               .groupBy("machine_id", *TASK_KEY, "start_time_us").agg(F.max("end_time_us").alias("end_time_us")))
    cpu = F.coalesce(F.col("mean_cpu_request").try_cast("decimal(38,18)"), F.lit(0).cast("decimal(38,18)"))
    periods = periods.join(task_mean_cpu_request(te), TASK_KEY, "left").withColumn("cpu", cpu)

    line = Window.partitionBy("machine_id", *TASK_KEY).orderBy("start_time_us")
    until = F.max("end_time_us").over(line.rowsBetween(Window.unboundedPreceding, -1))
    stretches = periods.select("machine_id", "cpu", "start_time_us", until.alias("before"),
                               F.greatest(until, "end_time_us").alias("until"), F.lead("start_time_us").over(line).alias("next"))
    begins = F.when(F.col("before").isNull() | (F.col("start_time_us") > F.col("before")),
                    F.struct(F.col("start_time_us").alias("time_us"), F.lit(1).alias("change")))
    ends = F.when(F.col("next").isNull() | (F.col("next") > F.col("until")),
                  F.struct(F.col("until").alias("time_us"), F.lit(-1).alias("change")))
    return (stretches.select("machine_id", "cpu", F.explode(F.array_compact(F.array(begins, ends))).alias("c"))
            .select("machine_id", "c.time_us", "c.change", "cpu"))


def machine_peak_requests(tu: DataFrame, te: DataFrame, me: DataFrame) -> DataFrame:
    """Per machine: most tasks at one instant, most CPU requested at one instant, and capacity.

    Within each hour of a machine, running sums over the changes give the
    highest level relative to the hour's start. The level at that start is
    the sum of all changes before, from one row for each hour. Requests are
    summed as decimals: what begins and ends leaves nothing behind. Machines
    without a period of positive length have no row.
    """
    changes = task_presence_changes(tu, te).withColumn("hour", floor_div("time_us", US_PER_HOUR))
    # A task that ends makes room before another one begins.
    so_far = (Window.partitionBy("machine_id", "hour").orderBy("time_us", "change")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    asked = F.when(F.col("change") > 0, F.col("cpu")).otherwise(-F.col("cpu"))  # a product would round
    levels = changes.select("machine_id", "hour", "change", asked.alias("asked"), F.sum("change").over(so_far).alias("tasks"),
                            F.sum(asked).over(so_far).alias("requested"))
    hours = levels.groupBy("machine_id", "hour").agg(
        F.sum("change").alias("change"), F.sum("asked").alias("asked"), F.max("tasks").alias("tasks"), F.max("requested").alias("requested"))
    before = Window.partitionBy("machine_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("machine_id", (F.col("tasks") + F.coalesce(F.sum("change").over(before), F.lit(0))).alias("tasks"),
                         (F.col("requested") + F.coalesce(F.sum("asked").over(before), F.lit(0))).alias("requested"))
    peaks = hours.groupBy("machine_id").agg(F.max("tasks").alias("peak_tasks"), F.max("requested").cast("double").alias("peak_requested_cpu"))
    return (peaks.join(latest_machine_capacity(me).select("machine_id", "cpus"), "machine_id", "left")
            .withColumn("request_ratio", F.try_divide("peak_requested_cpu", "cpus")))


def eviction_successors(te: DataFrame) -> DataFrame:
    """Per eviction: the priority of the next other task scheduled on the machine, and the delay.

    Schedule rows of a machine are ordered by time and, at one instant, by
    falling priority: the successor is the first row at or after the eviction
    that names another task. If the very next row names the evicted task
    itself, it is the first row after that task's unbroken run of rows. So
    two looks ahead suffice, one for the next row and one for the next change
    of task. Rows without a machine or with a time outside the window are
    left out, and repeated rows change nothing.
    """
    task = F.struct(*TASK_KEY)
    events = (te.where(F.col("event_type").isin(SCHEDULE, EVICT) & F.col("machine_id").isNotNull()
                       & ~F.col("time_us").isin(TIME_BEFORE_WINDOW, TIME_AFTER_WINDOW))
              .groupBy("machine_id", "time_us", "event_type", *TASK_KEY).agg(F.max("priority").alias("priority")))
    # From the last row to the first; at one instant evictions come last and so see all schedule rows.
    events = events.select("machine_id", "time_us", *TASK_KEY, "priority", (-floor_div("time_us", US_PER_HOUR)).alias("piece"),
                           (-F.col("time_us")).alias("back"), (F.col("event_type") == EVICT).alias("evicted"))
    order = ["back", "evicted", "priority", "job_id", "task_index"]
    scheduled = F.when(~F.col("evicted"), F.struct("time_us", "priority", task.alias("task")))
    events = look_back(events, ["machine_id"], "piece", order, {"next": scheduled})
    changed = F.when(~F.col("evicted") & (F.col("next.task") != task), F.col("next"))
    events = look_back(events, ["machine_id"], "piece", order, {"other": changed}).where("evicted")
    successor = F.when(F.col("next.task") != task, F.col("next")).otherwise(F.col("other"))
    return (events.withColumn("successor", successor)
            .select(*TASK_KEY, "machine_id", "time_us", "priority", F.col("successor.priority").alias("next_priority"),
                    (F.col("successor.time_us") - F.col("time_us")).alias("delay_us")))


def usage_vs_request_in_force(tu: DataFrame, te: DataFrame) -> DataFrame:
    """Each measurement period beside the CPU and memory requests valid when it starts.

    A request holds from its event until the task's next one that states the
    same resource; of several at one time the largest counts. Periods before
    any request have NULL. Every usage row gives one row, repeats included.
    """
    measures = ["end_time_us", "machine_id", "cpu_rate", "canonical_memory_usage"]
    requests = (te.groupBy(*TASK_KEY, "time_us")
                .agg(F.max("cpu_request").alias("asked_cpu"), F.max("memory_request").alias("asked_memory")))
    periods = tu.select(*TASK_KEY, F.col("start_time_us").alias("time_us"), F.lit(True).alias("used"), *measures)
    line = requests.withColumn("used", F.lit(False)).unionByName(periods, allowMissingColumns=True)
    line = look_back(line.withColumn("hour", floor_div("time_us", US_PER_HOUR)), TASK_KEY, "hour", ["time_us", "used"],
                     {"cpu_request": F.col("asked_cpu"), "memory_request": F.col("asked_memory")})
    return line.where("used").select(F.col("time_us").alias("start_time_us"), "end_time_us", *TASK_KEY, "machine_id",
                                     "cpu_rate", "cpu_request", "canonical_memory_usage", "memory_request")


def cpu_time_by_outcome(tu: DataFrame, te: DataFrame) -> DataFrame:
    """Core-hours per task priority and way in which the run ended that they went into.

    A period belongs to the run that ends with the task's next end event after
    the period's start; the outcome is NULL if none follows. Periods without
    positive length are left out, and NULL rates add nothing. A task that was
    evicted and finished later counts under both outcomes.
    """
    ends = (te.where(F.col("event_type").isin(*END_EVENTS)).groupBy(*TASK_KEY, "time_us")
            .agg(F.max("event_type").alias("end_event")).withColumn("ended", F.lit(True)))
    used = F.col("cpu_rate") * (F.col("end_time_us") - F.col("start_time_us")) / US_PER_HOUR
    periods = tu.where(F.col("end_time_us") > F.col("start_time_us")).select(
        *TASK_KEY, F.col("start_time_us").alias("time_us"), used.alias("core_hours"), F.lit(False).alias("ended"))
    # From the last row to the first; at one instant periods come first and so miss an end at their start.
    line = periods.unionByName(ends, allowMissingColumns=True).select(
        "*", (-floor_div("time_us", US_PER_HOUR)).alias("piece"), (-F.col("time_us")).alias("back"))
    line = look_back(line, TASK_KEY, "piece", ["back", "ended"], {"outcome": F.col("end_event")}).where("not ended")
    runs = line.groupBy(*TASK_KEY, "outcome").agg(F.sum("core_hours").alias("core_hours"))
    spent = (runs.join(task_modal_priority(te), TASK_KEY, "left").groupBy("priority", "outcome")
             .agg(F.coalesce(F.sum("core_hours"), F.lit(0.0)).alias("core_hours"), F.count(F.lit(1)).alias("n_tasks")))
    return spent.withColumn("core_share", F.try_divide("core_hours", F.sum("core_hours").over(Window.partitionBy("priority"))))

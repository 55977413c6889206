"""Recurring programs: jobs that run the same program again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.functions import floor_div, look_back, modal_value
from tracelens.operators.usage import US_PER_HOUR, US_PER_SECOND
from tracelens.sources.schemas import SUBMIT, TIME_AFTER_WINDOW, TIME_BEFORE_WINDOW


def program_runs(je: DataFrame, tu: DataFrame) -> DataFrame:
    """Per job: its program, first submission inside the trace window and core-seconds used.

    The program is the job's most frequent logical name. Jobs that lack one
    of the three are left out.
    """
    inside = (F.col("time_us") > TIME_BEFORE_WINDOW) & (F.col("time_us") < TIME_AFTER_WINDOW)
    submitted = je.where((F.col("event_type") == SUBMIT) & inside).groupBy("job_id").agg(F.min("time_us").alias("submit_time_us"))
    seconds = F.col("cpu_rate") * (F.col("end_time_us") - F.col("start_time_us")) / US_PER_SECOND
    used = tu.where(F.col("cpu_rate").isNotNull()).groupBy("job_id").agg(F.sum(seconds).alias("core_seconds"))
    named = modal_value(je, ["job_id"], "logical_job_name").where(F.col("logical_job_name").isNotNull())
    return named.join(submitted, "job_id").join(used, "job_id")


def program_run_comparison(je: DataFrame, tu: DataFrame) -> DataFrame:
    """Each run of a program with its number, its core-seconds and those of the run before.

    Runs are numbered by submission, then job id. A program may account for
    most jobs: its runs are numbered hour by hour. ``growth`` is NULL for the
    first run and after a run that used nothing.
    """
    runs = program_runs(je, tu).withColumn("hour", floor_div("submit_time_us", US_PER_HOUR))
    runs = look_back(runs, ["logical_job_name"], "hour", ["submit_time_us", "job_id"],
                     {"previous_core_seconds": F.col("core_seconds")}, position="run")
    return runs.select("job_id", "logical_job_name", "submit_time_us", "run", "core_seconds", "previous_core_seconds",
                       F.try_divide("core_seconds", "previous_core_seconds").alias("growth"))

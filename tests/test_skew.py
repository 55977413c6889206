"""A machine holding a third of all task events: the cohort semi join spreads it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tracelens.operators import hotspots
from tracelens.sources.schemas import TASK_EVENTS, TASK_USAGE

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
}


def _typed(df, schema):
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def test_hot_machine_rows_are_spread(spark):
    # Invented rows: machine 0 carries a third of the task events and the
    # highest usage, so it sits in every cohort.
    n = 600_000
    te = _typed(spark.range(n).select(
        F.col("id").alias("time_us"), (F.col("id") % 5000).alias("job_id"), F.lit(0).alias("task_index"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 400).alias("machine_id"),
        (F.col("id") % 9).alias("event_type"), F.lit(0).alias("priority")), TASK_EVENTS)
    tu = _typed(spark.range(4000).select(
        F.col("id").alias("start_time_us"), (F.col("id") + 300).alias("end_time_us"), F.lit(1).alias("job_id"),
        F.lit(0).alias("task_index"), (F.col("id") % 400).alias("machine_id"),
        F.when(F.col("id") % 400 == 0, F.lit(1.0)).otherwise((F.col("id") % 400) / 1000).alias("cpu_rate")),
        TASK_USAGE)
    saved = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    try:
        for k, v in SKEW_CONF.items():
            spark.conf.set(k, v)
        df = hotspots.hot_machine_events(te, tu, percent=50)
        got = df.count()
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    cohort = {r.machine_id for r in hotspots.hot_machines(tu, [50]).collect()}
    assert got == te.where(F.col("machine_id").isin(*cohort)).count()
    # Only the cohort's ids move: the hot machine's events stay in the tasks that read them.
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_wait_times_same_with_a_hot_task(spark, data_dir):
    from tracelens.operators import lifecycle
    from tracelens.sources.tables import read_table

    te = read_table(spark, f"{data_dir}/odd", "task_events")
    normal = sorted(tuple(r) for r in lifecycle.task_wait_times(te).collect())
    # One task's rows are repeated a thousand times; no wait changes by that.
    first = te.where("event_type = 1").select("job_id", "task_index").first()
    hot = te.where((F.col("job_id") == first[0]) & (F.col("task_index") == first[1]))
    repeated = te.unionByName(hot.crossJoin(spark.range(1000)).drop("id"))
    assert normal == sorted(tuple(r) for r in lifecycle.task_wait_times(repeated).collect()) and normal

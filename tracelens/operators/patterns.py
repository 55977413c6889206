"""Frequent patterns: attributes that tasks constrain together, and what happens before evictions.

Tasks of a job mostly look alike, so both questions first reduce tasks to
their distinct attribute sets or histories with a count, and work on those.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.operators.usage import TASK_KEY
from tracelens.sources.schemas import EVICT


def frequent_constraint_sets(tc: DataFrame, min_percent: float = 1) -> DataFrame:
    """Sets of two or more attributes that at least ``min_percent`` of constrained tasks constrain together.

    FP-growth finds the sets with their task counts. Jobs are counted from
    the attribute sets of their tasks: jobs with the same sets are one row.
    """
    tasks = tc.groupBy(*TASK_KEY).agg(F.array_sort(F.collect_set("attribute_name")).alias("attributes"))
    jobs = tasks.groupBy("job_id").agg(F.array_sort(F.collect_set("attributes")).alias("kinds"))
    jobs = jobs.groupBy("kinds").agg(F.count(F.lit(1)).alias("n_jobs"))

    # A little less support than asked for: the exact comparison follows.
    growth = FPGrowth(itemsCol="attributes", minSupport=min_percent / 100 * (1 - 1e-9))
    sets = growth.fit(tasks.select("attributes")).freqItemsets.where(F.size("items") > 1)
    sets = sets.select(F.array_sort("items").alias("attribute_names"), F.col("freq").alias("n_tasks"))
    enough = F.col("n_tasks") * 100 >= F.lit(min_percent) * tasks.agg(F.count(F.lit(1))).scalar()
    sets = sets.where(enough).withColumn("attribute", F.col("attribute_names")[0])

    held = jobs.select("kinds", "n_jobs", F.explode("kinds").alias("kind")).withColumn("attribute", F.explode("kind"))
    held = held.join(sets, "attribute").where(F.size(F.array_except("attribute_names", "kind")) == 0)
    return (held.select("attribute_names", "n_tasks", "kinds", "n_jobs").distinct()
            .groupBy("attribute_names", "n_tasks").agg(F.sum("n_jobs").alias("n_jobs")))


def task_histories(te: DataFrame) -> DataFrame:
    """Distinct histories, each the event types of a task in order of time, with their number of tasks."""
    events = F.array_sort(F.collect_set(F.struct("time_us", "event_type")))
    tasks = te.groupBy(*TASK_KEY).agg(events["event_type"].alias("history"))
    return tasks.groupBy("history").agg(F.count(F.lit(1)).alias("n"))


def frequent_task_histories(te: DataFrame, min_percent: float = 1) -> DataFrame:
    """Sequences of events right before at least ``min_percent`` of evictions, and how often they lead to one.

    At most 100 / ``min_percent`` sequences of each length can be frequent, and
    only where one ends can a longer one be frequent that ends there. So
    lengths are tried in growing batches until none is left, and the frequent
    sequences are few enough to be kept by the driver. The history of a single
    task has to fit into one row.
    """
    schema = "events array<int>, n_evictions bigint, n_occurrences bigint"
    histories = task_histories(te).persist()
    evictions = F.size(F.filter("history", lambda e: e == EVICT)) * F.col("n")
    total = histories.agg(F.sum(evictions)).first()[0]
    places = histories.select("history", "n", F.posexplode("history").alias("place", "event")).withColumn("end", F.col("place") + 1)
    evicted = F.coalesce(F.get("history", F.col("end")) == EVICT, F.lit(False))

    found, shortest, batch = [], 1, 8
    while total:
        longest = F.least("end", F.lit(shortest + batch - 1))
        length = F.explode(F.when(F.col("end") >= shortest, F.sequence(F.lit(shortest), longest)))
        lengths = places.withColumn("evicted", evicted).withColumn("length", length)
        counts = lengths.groupBy(F.slice("history", F.col("end") - F.col("length") + 1, F.col("length")).alias("events")).agg(
            F.sum(F.when(F.col("evicted"), F.col("n"))).alias("n_evictions"), F.sum("n").alias("n_occurrences"))
        frequent = counts.where(F.col("n_evictions") * 100 >= min_percent * total).collect()
        found += frequent
        shortest, batch = shortest + batch, 2 * batch
        last = [(row["events"],) for row in frequent if len(row["events"]) == shortest - 1]
        if not last:
            break
        ending = te.sparkSession.createDataFrame(last, "ending array<int>")
        tail = F.when(F.col("end") >= shortest - 1, F.slice("history", F.col("end") - shortest + 2, shortest - 1))
        places = places.withColumn("ending", tail).join(F.broadcast(ending), "ending", "left_semi").drop("ending")
    histories.unpersist()
    return (te.sparkSession.createDataFrame(found, schema)
            .withColumn("eviction_share", F.col("n_evictions") / F.col("n_occurrences")))

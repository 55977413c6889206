"""Eviction risk: learn how likely a task attempt is to end in eviction.

Every end event (EVICT, FAIL, FINISH, KILL or LOST) closes one task attempt;
the label is whether that end is an eviction. Features are the attempt's
priority and scheduling class (one-hot) and its CPU, memory and disk
requests, with an indicator for each missing request. A logistic
regression is fitted with Spark ML, whose optimiser aggregates gradients
across partitions, and every task is then scored from its modal priority,
modal class and mean requests.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.functions.aggregates import pack_count_value, unpack_value
from tracelens.sources.schemas import END_EVENTS, EVICT

TASK_KEY = ["job_id", "task_index"]
REQUESTS = ("cpu_request", "memory_request", "disk_request")
MAX_PRIORITY = 11
MAX_CLASS = 3


def _features(df: DataFrame) -> DataFrame:
    """Clamped category codes and NULL-safe request columns with indicators."""
    cols = [
        F.least(F.greatest(F.coalesce("priority", F.lit(0)), F.lit(0)), F.lit(MAX_PRIORITY)).cast("double").alias("p_code"),
        F.least(F.greatest(F.coalesce("scheduling_class", F.lit(0)), F.lit(0)), F.lit(MAX_CLASS)).cast("double").alias("c_code"),
    ]
    for r in REQUESTS:
        cols.append(F.coalesce(F.col(r), F.lit(0.0)).alias(f"{r}_v"))
        cols.append(F.col(r).isNull().cast("double").alias(f"{r}_missing"))
    return df.select("*", *cols)


def _pipeline(reg_param: float) -> Pipeline:
    onehot = OneHotEncoder(inputCols=["p_code", "c_code"], outputCols=["p_vec", "c_vec"], dropLast=False,
                           handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["p_vec", "c_vec"] + [f"{r}_v" for r in REQUESTS] + [f"{r}_missing" for r in REQUESTS],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=reg_param,
                            standardization=True)
    return Pipeline(stages=[onehot, assembler, lr])


def eviction_training_rows(te: DataFrame) -> DataFrame:
    """One row per task attempt end, labelled 1.0 when it is an eviction."""
    ends = te.where(F.col("event_type").isin(*END_EVENTS))
    return _features(ends).withColumn("label", (F.col("event_type") == EVICT).cast("double"))


def fit_eviction_model(te: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the eviction model on every attempt end in ``te``."""
    return _pipeline(reg_param).fit(eviction_training_rows(te))


def task_profiles(te: DataFrame) -> DataFrame:
    """Per task: modal priority, modal class and mean requests, from one scan.

    Events are first reduced to counts and request sums per task, priority
    and class. Grouping sets then add these up per priority and per class.
    """
    sums = [F.sum(r).alias(r) for r in REQUESTS] + [F.count(r).alias(f"{r}_n") for r in REQUESTS]
    counts = te.groupBy(*TASK_KEY, "priority", "scheduling_class").agg(F.count(F.lit(1)).alias("n"), *sums)
    key = [F.col(k) for k in TASK_KEY]
    sets = [[*key, F.col("priority")], [*key, F.col("scheduling_class")]]
    again = [F.sum(c).alias(c) for c in ("n", *REQUESTS, *(f"{r}_n" for r in REQUESTS))]
    per_value = counts.groupingSets(sets, *key, "priority", "scheduling_class").agg(
        F.grouping("scheduling_class").alias("of_priority"), *again)
    of_priority = F.col("of_priority") == 1

    def mode(rows: Column, value: str) -> Column:
        return F.max(F.when(rows & F.col(value).isNotNull(), pack_count_value(F.col("n"), F.col(value)))).alias(value)

    # Either grouping holds every event once; the requests are read from one of them.
    totals = [F.sum(F.when(of_priority, F.col(c))).alias(c) for r in REQUESTS for c in (r, f"{r}_n")]
    best = per_value.groupBy(*TASK_KEY).agg(mode(of_priority, "priority"), mode(~of_priority, "scheduling_class"), *totals)
    return best.select(*TASK_KEY, *[unpack_value(F.col(c), "int").alias(c) for c in ("priority", "scheduling_class")],
                       *[F.try_divide(F.col(r), F.col(f"{r}_n")).alias(r) for r in REQUESTS])


def score_tasks(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Eviction probability of each task profile under ``model``."""
    scored = model.transform(_features(profiles))
    return scored.select(*TASK_KEY, "priority", "scheduling_class", *REQUESTS,
                         vector_to_array("probability")[1].alias("eviction_risk"))


def eviction_risk_model(te: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on all attempt ends and score every task."""
    return score_tasks(fit_eviction_model(te, reg_param), task_profiles(te))

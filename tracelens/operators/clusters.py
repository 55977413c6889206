"""Workload types: tasks grouped by CPU use, memory use and running time.

Spark ML's k-means finds the centres. A few closing passes make sure that no
cluster is empty and that tasks lie in the cluster whose mean is nearest.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.operators.usage import TASK_KEY, US_PER_SECOND

MEASURES = ("mean_cpu", "mean_memory", "seconds")
MISPLACED_SHARE = 0.01
# Logarithms that differ by less are the same value, averaged in another order.
ROUNDING = 1e-9


def task_measures(tu: DataFrame) -> DataFrame:
    """Per task: mean CPU, mean memory and seconds measured, where all are positive and finite."""
    seconds = (F.col("end_time_us") - F.col("start_time_us")) / US_PER_SECOND
    tasks = tu.groupBy(*TASK_KEY).agg(F.avg("cpu_rate").alias("mean_cpu"), F.avg("canonical_memory_usage").alias("mean_memory"),
                                      F.sum(seconds).alias("seconds"))
    for name in MEASURES:
        tasks = tasks.where((F.col(name) > 0) & (F.col(name) < float("inf")))
    return tasks


def _point(tasks: DataFrame) -> Column:
    """Logarithms of the measures, scaled to mean 0 and variance 1; a constant measure is 0."""
    logs = {name: F.log(name) for name in MEASURES}
    found = tasks.agg(*[f(log).alias(f"{f.__name__}_{name}") for name, log in logs.items()
                        for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()

    def scaled(name: str) -> Column:
        if found[f"max_{name}"] - found[f"min_{name}"] < ROUNDING:
            return F.lit(0.0)
        return (logs[name] - found[f"avg_{name}"]) / found[f"stddev_pop_{name}"]

    return F.array(*map(scaled, MEASURES))


def _nearest(centres: list[list[float] | None]) -> Column:
    """Squared distance to the nearest centre, and its number."""
    def distance(centre: list[float]) -> Column:
        return sum(((F.col("point")[i] - x) * (F.col("point")[i] - x) for i, x in enumerate(centre)), F.lit(0.0))

    return F.array_min(F.array(*[F.struct(distance(centre).alias("distance"), F.lit(number).alias("cluster"))
                                 for number, centre in enumerate(centres) if centre]))


def _settle(points: DataFrame, centres: list[list[float] | None]) -> list[list[float] | None]:
    """Move centres until nearly all points are nearest to the mean of their own cluster.

    A cluster without points starts again at the point farthest from its
    centre, which lowers the sum of distances, so this ends. If every point
    lies on its centre, there are fewer different points than clusters.
    """
    while True:
        mine = points.select("point", _nearest(centres).alias("near"))
        groups = mine.groupBy("near.cluster").agg(
            F.array(*[F.avg(F.col("point")[i]) for i in range(len(MEASURES))]).alias("mean"),
            F.max(F.struct("near.distance", "point")).alias("farthest"), F.count(F.lit(1)).alias("n")).collect()
        means: list[list[float] | None] = [None] * len(centres)
        for group in groups:
            means[group["cluster"]] = group["mean"]
        farthest = max(group["farthest"] for group in groups)
        if None in means and farthest["distance"] > 0:
            means[means.index(None)] = farthest["point"]
        else:
            misplaced = mine.where(F.col("near.cluster") != _nearest(means)["cluster"]).count()
            if misplaced <= MISPLACED_SHARE * sum(group["n"] for group in groups):
                return centres
        centres = means


def task_usage_clusters(tu: DataFrame, k: int = 8, seed: int = 42) -> DataFrame:
    """Per task with positive measures: these and its cluster, a number from 0 to k - 1.

    Clusters form in the logarithms of the measures, so that a factor counts
    alike for small and for large tasks. Equal tasks share a cluster. With
    fewer than k different tasks, each kind has its own and some numbers stay
    unused. The driver holds k centres and nothing else.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    tasks = task_measures(tu).persist()
    if tasks.isEmpty():
        return tasks.unpersist().withColumn("cluster", F.lit(0))
    point = _point(tasks)
    points = tasks.select(point.alias("point"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-5).fit(points.select(array_to_vector("point").alias("features")))
    found = [[float(x) for x in centre] for centre in model.clusterCenters()]
    centres = _settle(points, found + [None] * (k - len(found)))
    tasks.unpersist()
    return (tasks.withColumn("point", point)
            .select(*TASK_KEY, *MEASURES, _nearest(centres)["cluster"].alias("cluster")))

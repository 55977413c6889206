"""Order statistics that stay distributed.

``exact_order_statistics`` finds the value at given zero-based positions of
a column's ascending order without moving the column into one task. A
one-pass quantile sketch cuts the value range into ``buckets`` slices of
roughly equal size; each slice is ranked on its own (a window partitioned by
slice), and slice offsets come from a running sum over the slice sizes, a
table of at most ``buckets`` rows. Equal values always share a slice and are
first collapsed into one row with a count, so a value held by a third of
all rows costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _check_percents(percents: Sequence[int]) -> list[int]:
    out = [int(p) for p in percents]
    for p in out:
        if not 0 <= p < 100:
            raise ValueError(f"percent must be an integer 0 <= p < 100, got {p}")
    return out


def exact_order_statistics(values: DataFrame, value: str, percents: Sequence[int],
                           buckets: int = 256, accuracy: int = 100000) -> DataFrame:
    """Upper order statistic per percent: the value at position floor(p*n/100).

    ``values`` holds one row per item (NULL values are ignored). Returns
    ``pct int, threshold double`` with one row per percent when n > 0, and
    no rows when there are no values. Integer arithmetic fixes the position,
    so on 1..100 the 50th percent gives 51.
    """
    percents = _check_percents(percents)
    vals = values.select(F.col(value).alias("v")).where(F.col("v").isNotNull())

    cut_points = [i / buckets for i in range(1, buckets)]
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", cut_points, accuracy).alias("cuts"),
    )

    # Slice of a value = number of cut points strictly below it.
    sliced = vals.join(F.broadcast(stats.select("cuts")), how="cross").select(
        F.size(F.filter("cuts", lambda c: c < F.col("v"))).alias("slice"), "v")
    by_value = sliced.groupBy("slice", "v").agg(F.count(F.lit(1)).alias("cnt"))

    slice_sizes = by_value.groupBy("slice").agg(F.sum("cnt").alias("slice_n"))
    # At most ``buckets`` rows: a global running sum here is cheap.
    offsets = slice_sizes.select(
        "slice", "slice_n",
        (F.sum("slice_n").over(Window.orderBy("slice")) - F.col("slice_n")).alias("slice_start"))

    targets = stats.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("pct"), F.expr(f"({p} * n) div 100").alias("pos"))
        for p in percents])).alias("t")).where(F.col("t.pos").isNotNull()).select("t.*")
    target_slices = (targets.join(F.broadcast(offsets),
                                  (F.col("pos") >= F.col("slice_start"))
                                  & (F.col("pos") < F.col("slice_start") + F.col("slice_n")))
                     .select("pct", "pos", "slice", "slice_start"))

    within = by_value.select(
        "slice", "v", "cnt",
        (F.sum("cnt").over(Window.partitionBy("slice").orderBy("v")) - F.col("cnt")).alias("before"))
    hit = (within.join(F.broadcast(target_slices), "slice")
           .where((F.col("pos") >= F.col("slice_start") + F.col("before"))
                  & (F.col("pos") < F.col("slice_start") + F.col("before") + F.col("cnt"))))
    return hit.select(F.col("pct").cast("int").alias("pct"), F.col("v").cast("double").alias("threshold"))


def approx_order_statistics(values: DataFrame, value: str, percents: Sequence[int],
                            accuracy: int = 100000) -> DataFrame:
    """One-pass sketch estimate of the same upper order statistics.

    ``percentile_approx`` returns an actual data value whose one-based rank
    is ceil(q*n) up to n/accuracy positions; asking for q = p/100 + 1e-9
    turns that into the zero-based position floor(p*n/100) whenever the
    sketch is exact, which it is for small inputs.
    """
    percents = _check_percents(percents)
    qs = [min(p / 100 + 1e-9, 1.0) for p in percents]
    stats = values.where(F.col(value).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, qs, accuracy).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in percents]).alias("pct"), F.col("q").alias("threshold"))
    return (stats.where(F.col("n") > 0)
            .select(F.explode(rows).alias("r"))
            .select(F.col("r.pct").cast("int").alias("pct"), F.col("r.threshold").cast("double").alias("threshold")))

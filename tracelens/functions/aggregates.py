"""Reusable aggregation building blocks, all built-in Spark expressions.

Each helper keeps aggregate state constant per group (counts, sums and
struct maxima), so Spark combines partial results on the map side before
any shuffle. A hot key -- one job, machine or slot holding a large share of
the rows -- is therefore reduced to one partial row per input partition
before it reaches its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_INTEGRAL = {"tinyint", "smallint", "int"}
_LOW32 = 1 << 32
_INT_MAX = (1 << 31) - 1


def pack_count_value(count: Column, value: Column) -> Column:
    """A decimal ordering (count, -value): larger count first, then smaller value.

    Twenty digits hold any bigint count beside the ten of the value.
    """
    place = F.lit(_LOW32).cast("decimal(10,0)")
    return count.cast("decimal(20,0)") * place + (F.lit(_INT_MAX) - value.cast("long")).cast("decimal(10,0)")


def unpack_value(packed: Column, dtype) -> Column:
    """The value stored by :func:`pack_count_value`."""
    return (F.lit(_INT_MAX) - F.pmod(packed, F.lit(_LOW32).cast("decimal(10,0)")).cast("long")).cast(dtype)


def modal_value(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None) -> DataFrame:
    """Most frequent non-NULL ``value`` per key, ties to the smallest value.

    Every distinct key gets a row; the value is NULL when all of the key's
    values are NULL. Repeated rows count each time. Runs as two hash
    aggregations: counts per (key, value), then the best (count, value)
    pair per key -- the highest count and, among equal counts, the smallest
    value.

    For integer values the pair is packed into one decimal, the count times
    2^32 plus ``2^31 - 1 - value``, so the second step is a plain ``max``
    that Spark keeps in its code-generated hash aggregate. Any number of
    rows fits. Other types (strings) use the minimum of a
    ``(-count, value)`` struct, which Spark aggregates by sorting.
    """
    alias = alias or value
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    if df.schema[value].dataType.simpleString() in _INTEGRAL:
        packed = pack_count_value(F.col("_n"), F.col(value))
        best = counts.groupBy(*keys).agg(F.max(F.when(F.col(value).isNotNull(), packed)).alias("_best"))
        return best.select(*keys, unpack_value(F.col("_best"), df.schema[value].dataType).alias(alias))
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("neg_n"), F.col(value).alias("v"))))
    return counts.groupBy(*keys).agg(best.alias("_best")).select(*keys, F.col("_best.v").alias(alias))


def floor_div(col: Column | str, divisor: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant.

    ``c - pmod(c, d)`` is a multiple of ``d``, so integer division, which
    rounds towards zero, is exact for negative values too.
    """
    c = F.col(col) if isinstance(col, str) else col
    d = F.lit(int(divisor)).cast("long")
    return F.call_function("div", c - F.pmod(c, d), d)


SALT_BUCKETS = 32


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                buckets: int = SALT_BUCKETS, spread_copies: bool = False) -> DataFrame:
    """Join a large table that may have hot keys with a smaller one.

    Each row of ``big`` gets a salt bucket and ``small`` is repeated once
    per bucket, so a key holding a large share of ``big`` is spread over
    ``buckets`` join partitions instead of one, without relying on the
    shape of the plan. Every big row meets exactly one copy of its small
    match, so inner, left, semi and anti joins return the same rows as the
    plain join. ``small`` should be bounded by something other than the
    data volume (machines, attribute names, constraint sets): it grows
    ``buckets`` times.

    The salt is a hash of the row's values, so a recomputed task assigns
    the same buckets. Exact copies of a row share a bucket; with
    ``spread_copies`` the row's position is used instead, which also
    spreads copies and is stable when ``big`` is read straight from files.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    basis = F.monotonically_increasing_id() if spread_copies else F.xxhash64(*big.columns)
    salted_big = big.withColumn("_salt", F.pmod(basis, F.lit(buckets)))
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return salted_big.join(repeated, [*on, "_salt"], how).drop("_salt")

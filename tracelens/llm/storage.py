"""Intermediate tables in the cluster's shared folder, size-checked broadcasts, and joins that split hot keys."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a result that several later steps read, and read it back.

    This cuts the lineage: a lost executor costs later steps nothing that was written here.
    """
    spark = df.sparkSession
    path = shared_folder(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of short rows for broadcasting if it has at most ``most`` rows.

    A larger one is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def spread_join(rows: DataFrame, values: DataFrame, key: str, order: Column | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Left join of rows to the one row of ``values`` with their key, where one key may hold most rows.

    A key with more than a thousandth of all rows is dealt out in parts of about that size, each with its own copy
    of the value. There are fewer than a thousand such keys and two thousand such parts, however large the table.
    ``order`` deals the rows out and has to be the same if a task runs again. Without it that is their
    place in the table, which suits rows that are read from files. ``keys`` has the keys of all rows
    where those are cheaper to read elsewhere.
    """
    keys = rows if keys is None else keys
    total = keys.count()
    counts = keys.groupBy(F.col(key).alias("_key")).count().filter(F.col("count") * 1000 > total)
    hot = F.broadcast(stored(counts.select("_key", F.ceil(F.col("count") * 1000 / F.lit(total)).alias("_parts"))))
    is_hot, parts = F.col(key).eqNullSafe(F.col("_key")), F.coalesce("_parts", F.lit(1))
    order = F.monotonically_increasing_id() if order is None else order
    dealt = rows.join(hot, is_hot, "left").withColumn("_part", F.pmod(order, parts)).drop("_key", "_parts")
    copies = values.join(hot, is_hot, "left").withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_key", "_parts")
    return dealt.join(copies, [key, "_part"], "left").drop("_part")

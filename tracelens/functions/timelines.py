"""Looking back along a key's rows in order, when one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def look_back(rows: DataFrame, keys: Sequence[str], piece: str, order: Sequence[str],
              values: Mapping[str, Column], position: str | None = None) -> DataFrame:
    """Add to each row the last non-NULL value of the rows before it, and its position.

    Rows of a key are ordered by ``order``, ascending. ``piece`` is a column
    that never falls along that order, such as the hour of a time; it cuts a
    key into parts that different tasks handle. Within a part, a window looks
    back. What earlier parts hold comes from one summary row of each part, so
    no task meets all rows of a hot key. ``position`` counts from 1.
    """
    near = Window.partitionBy(*keys, piece).orderBy(*order)
    before = near.rowsBetween(Window.unboundedPreceding, -1)
    found = rows.select("*", F.row_number().over(near).alias("_row"),
                        *[F.last(value, ignorenulls=True).over(before).alias(f"_near_{name}")
                          for name, value in values.items()])

    place = F.struct(*order)
    parts = rows.groupBy(*keys, piece).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max_by(value, F.when(value.isNotNull(), place)).alias(name) for name, value in values.items()])
    earlier = Window.partitionBy(*keys).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, piece, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rows_before"),
                         *[F.last(name, ignorenulls=True).over(earlier).alias(f"_far_{name}") for name in values])

    joined = found.join(parts, [*keys, piece], "left")
    added = [F.coalesce(f"_near_{name}", f"_far_{name}").alias(name) for name in values]
    if position:
        added.append((F.col("_row") + F.col("_rows_before")).alias(position))
    return joined.select(*rows.columns, *added)

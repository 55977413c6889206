"""Placement constraints and the machine attributes they refer to.

A task constraint names a machine attribute, a comparison operator (0
equal, 1 not equal, 2 less than, 3 greater than) and a value. Machine
attributes change over time; the snapshot keeps each machine's current
value of each attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions import look_back, salted_join

TASK_KEY = ["job_id", "task_index"]
BLOCK_MACHINES = 32_768


def constraint_attribute_frequency(tc: DataFrame) -> DataFrame:
    """Distinct tasks, distinct jobs and rows per (attribute, operator)."""
    return tc.groupBy("attribute_name", "comparison_operator").agg(
        F.count_distinct("job_id", "task_index").alias("n_tasks"),
        F.count_distinct("job_id").alias("n_jobs"),
        F.count(F.lit(1)).alias("n_rows"))


def attribute_snapshot_partials(ma: DataFrame) -> DataFrame:
    """Mergeable per-(machine, attribute) state: the winning change so far.

    The latest change wins; on equal times a deletion wins, then the larger
    value with NULL lowest -- exactly the order of the struct below.
    """
    return ma.groupBy("machine_id", "attribute_name").agg(
        F.max(F.struct("time_us", "attribute_deleted", "attribute_value")).alias("latest"))


def merge_attribute_snapshot(partials: DataFrame) -> DataFrame:
    """Combine partial attribute states from any batches."""
    return partials.groupBy("machine_id", "attribute_name").agg(F.max("latest").alias("latest"))


def attribute_snapshot_view(state: DataFrame) -> DataFrame:
    """Current (machine, attribute, value, set time), deletions left out."""
    return state.where(~F.col("latest.attribute_deleted")).select(
        "machine_id", "attribute_name", F.col("latest.attribute_value").alias("attribute_value"),
        F.col("latest.time_us").alias("set_time_us"))


def machine_attribute_snapshot(ma: DataFrame) -> DataFrame:
    """Attribute values of every machine at the end of the trace."""
    return attribute_snapshot_view(attribute_snapshot_partials(ma))


def _as_int(x: F.Column) -> F.Column:
    """An attribute value read as an integer, NULL when it is not one."""
    return x.try_cast("long")


def _numbered_machines(ma: DataFrame) -> DataFrame:
    """Each machine's bit: machines are numbered from 1 and 32,768 of them share a ``block``."""
    machines = ma.select("machine_id").distinct().withColumn("part", F.pmod(F.xxhash64("machine_id"), F.lit(256)))
    numbered = look_back(machines, [], "part", ["part", "machine_id"], {}, position="number")
    return numbered.select("machine_id", F.bitmap_bucket_number("number").alias("block"), F.bitmap_bit_position("number").alias("bit"))


def _inverted(bitmap: F.Column) -> F.Column:
    digits = "0123456789ABCDEF"
    return F.unhex(F.translate(F.hex(bitmap), digits, digits[::-1]))


def _machines_in_range(values: DataFrame, limits: DataFrame) -> DataFrame:
    """Bitmaps of the machines with an integer value below (operator 2) or above (3) each limit.

    The limits of an attribute cut its values into slices. Going through
    these in order gathers the machines that satisfy each limit, so the work
    grows with slices plus limits, not with their product.
    """
    ordered = limits.groupBy("attribute_name").agg(F.array_sort(F.collect_set("limit")).alias("limits"))
    value = _as_int(F.col("attribute_value"))
    placed = salted_join(values.withColumn("value", value).where("value is not null"), ordered, ["attribute_name"])

    def below(x: str, inclusive: bool) -> F.Column:
        return F.size(F.filter("limits", lambda t: (t <= F.col(x)) if inclusive else (t < F.col(x))))

    # A machine satisfies a limit if its slice is not beyond the limit's place.
    slices = placed.select("attribute_name", "block", "bit", F.explode(F.array(
        F.struct(F.lit(2).alias("comparison_operator"), below("value", True).alias("slice")),
        F.struct(F.lit(3).alias("comparison_operator"), (-below("value", False)).alias("slice")))).alias("s"))
    slices = (slices.groupBy("attribute_name", "block", "s.comparison_operator", "s.slice")
              .agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    places = limits.join(ordered, "attribute_name").withColumn("slice", F.when(
        F.col("comparison_operator") == 2, below("limit", False)).otherwise(-below("limit", True))).drop("limits", "limit")
    group = ["attribute_name", "comparison_operator"]
    places = slices.select(*group, "block").distinct().join(places, group)
    in_order = Window.partitionBy(*group, "block").orderBy("slice").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (slices.unionByName(places, allowMissingColumns=True).withColumn("bitmap", F.bitmap_or_agg("bitmap").over(in_order))
            .where("c is not null").select("c", "block", "bitmap"))


def constrained_task_candidate_machines(tc: DataFrame, ma: DataFrame) -> DataFrame:
    """Per constrained task: machines whose current attributes satisfy all its constraints.

    Each distinct constraint becomes bitmaps of the machines it names, one
    for each block of 32,768 machines, and the bitmaps of a constraint set are
    combined. Tasks with the same set share the result. So a set costs one
    bitmap for each of its constraints and blocks, never a row for each machine.

    Equal with a blank value means the attribute must be absent; not equal
    with a blank value means it must be present, and with another value that
    it may be absent. Less and greater than compare integers and fail when
    the machine lacks the attribute or either side is not an integer.
    Machines are those in the attribute table.
    """
    constraint = F.struct("attribute_name", "comparison_operator", "attribute_value")
    per_task = tc.groupBy(*TASK_KEY).agg(F.array_sort(F.collect_set(constraint)).alias("sig"))
    wanted = tc.select("attribute_name", "comparison_operator", "attribute_value").distinct().withColumn("c", constraint)

    machines = _numbered_machines(ma)
    named = wanted.select("attribute_name").distinct()
    values = salted_join(machine_attribute_snapshot(ma), named, ["attribute_name"], "left_semi").join(machines, "machine_id")
    same = wanted.where(F.col("comparison_operator").isin(0, 1))
    constants = same.select("attribute_name", "attribute_value").distinct()
    equal = (salted_join(values, constants.where("attribute_value is not null"), ["attribute_name", "attribute_value"], "left_semi")
             .groupBy("attribute_name", "attribute_value", "block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    present = (salted_join(values, constants.where("attribute_value is null").select("attribute_name"), ["attribute_name"], "left_semi")
               .groupBy("attribute_name", "block").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    limits = (wanted.where(F.col("comparison_operator").isin(2, 3)).withColumn("limit", _as_int(F.col("attribute_value")))
              .where("limit is not null").drop("attribute_value"))
    held = (same.join(equal, ["attribute_name", "attribute_value"]).select("c", "block", "bitmap")
            .unionByName(same.where("attribute_value is null").join(present, "attribute_name").select("c", "block", "bitmap"))
            .unionByName(_machines_in_range(values, limits)))

    def excludes(c: F.Column) -> F.Column:
        """Whether the bitmaps of a constraint hold the machines that it rules out."""
        blank = c["attribute_value"].isNull()
        return ((c["comparison_operator"] == 0) & blank) | ((c["comparison_operator"] == 1) & ~blank)

    held = held.withColumn("bitmap", F.when(excludes(F.col("c")), _inverted(F.col("bitmap"))).otherwise(F.col("bitmap")))
    sigs = per_task.select("sig").distinct().withColumn("n_needed", F.size(F.filter("sig", lambda c: ~excludes(c))))
    blocks = (sigs.select("sig", "n_needed", F.explode("sig").alias("c")).join(held, "c").groupBy("sig", "n_needed", "block")
              .agg(F.bitmap_count(F.bitmap_and_agg("bitmap")).alias("n"), F.count_if(~excludes(F.col("c"))).alias("n_found")))
    # Without a constraint that names machines to take, all but the excluded ones remain.
    found = blocks.groupBy("sig").agg(
        F.sum(F.when(F.col("n_needed") == 0, F.col("n") - BLOCK_MACHINES).when(F.col("n_found") == F.col("n_needed"), F.col("n"))).alias("n"))
    counted = sigs.join(found, "sig", "left").select("sig", (F.coalesce("n", F.lit(0)) + F.when(
        F.col("n_needed") == 0, machines.agg(F.count(F.lit(1))).scalar()).otherwise(0)).alias("n"))
    return (salted_join(per_task, counted, ["sig"], "left")
            .select(*TASK_KEY, F.size("sig").alias("n_constraints"), F.col("n").cast("long").alias("n_candidate_machines")))


CONSTRAINT_ATTRIBUTE_FREQUENCY_SQL = """
SELECT attribute_name, comparison_operator, count(DISTINCT (job_id, task_index)) AS n_tasks,
       count(DISTINCT job_id) AS n_jobs, count(*) AS n_rows
FROM task_constraints GROUP BY 1, 2
"""

MACHINE_ATTRIBUTE_SNAPSHOT_SQL = """
SELECT machine_id, attribute_name, attribute_value, time_us AS set_time_us FROM (
  SELECT *, row_number() OVER (PARTITION BY machine_id, attribute_name
                               ORDER BY time_us DESC, attribute_deleted DESC, attribute_value DESC NULLS LAST) AS rn
  FROM machine_attributes) WHERE rn = 1 AND NOT attribute_deleted
"""

"""Two end-to-end trace reports.

The main report covers questions 1-7 (capacity counts and sums, job sizes,
class and priority mixes, slot request-usage pairs) plus the capacity-pair
breakdown; the lab report covers question 7 as sampled per-task request
versus usage, question 8 (usage by priority) and question 9 (events on the
busiest machines). Each returns one long table -- ``question``,
``measure``, ``key``, ``value`` -- built as a single Spark plan, so shared
scans and exchanges are planned together and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.operators import capacity, hotspots, scheduling, usage
from tracelens.sources import tables


def _rows(df: DataFrame, question: str, measure_cols: list[str], key_cols: list[str]) -> DataFrame:
    key = (F.concat_ws(",", *[F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL")))
                              for k in key_cols]) if key_cols else F.lit(None).cast("string"))
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in measure_cols])
    return df.select(F.lit(question).alias("question"), key.alias("key"), F.explode(cells).alias("c")).select(
        "question", "c.measure", "key", "c.value")


def _cells(df: DataFrame, cells: list[tuple[str, str, F.Column, F.Column]]) -> DataFrame:
    """Several report sections from one row source, emitted by a single explode.

    Each cell is (question, measure, key, value); rows whose value is NULL
    are dropped. Emitting all sections from one projection keeps the source
    plan identical for all of them, so it is computed once.
    """
    packed = F.array(*[F.struct(F.lit(q).alias("question"), F.lit(m).alias("measure"), k.cast("string").alias("key"),
                                v.cast("double").alias("value")) for q, m, k, v in cells])
    return df.select(F.explode(packed).alias("c")).select("c.*").where(F.col("value").isNotNull())


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def main_trace_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Questions 1-7 and the capacity-pair breakdown, as one long table.

    Questions 3-6 all read task events through one table of row counts per
    (job, scheduling class, priority): a single scan and partial
    aggregation whose output -- far smaller than the events -- feeds job
    sizes, class agreement and the class and priority mixes.
    """
    me, je = tables.machine_events(spark, root), tables.job_events(spark, root)
    te, tu = tables.task_events(spark, root), tables.task_usage(spark, root)
    counts = te.groupBy("job_id", "scheduling_class", "priority").agg(F.count(F.lit(1)).alias("n"))
    per_job = counts.groupBy("job_id").agg(F.sum("n").alias("n_events"))
    by_class_priority = counts.groupBy("scheduling_class", "priority").agg(F.sum("n").alias("n_events"))
    modal_class = scheduling.modal_from_counts(counts, ["job_id"], "scheduling_class")
    agreement = scheduling.job_class_agreement_from_modal(je, modal_class)
    class_mix = by_class_priority.groupBy("scheduling_class").agg(
        F.sum(F.when(F.col("priority") <= scheduling.LOW_PRIORITY_MAX, F.col("n_events"))).alias("low"),
        F.sum("n_events").alias("all"))
    class_key = F.concat(F.lit("scheduling_class="), F.coalesce(F.col("scheduling_class").cast("string"), F.lit("NULL")))
    # The slot pairs themselves, then one pass over them for their counts and range.
    pairs = usage.slot_request_usage_pairs(te, tu)
    complete = F.col("first_cpu").isNotNull() & F.col("second_cpu").isNotNull()
    pair_stats = pairs.agg(
        *[F.count_if(F.col("n_requests") == k).alias(f"n_{k}") for k in (0, 1, 2)],
        F.min(F.when(complete, F.struct("first_cpu", "second_cpu"))).alias("lo"),
        F.max(F.when(complete, F.struct("first_cpu", "second_cpu"))).alias("hi"))
    return _union([
        _rows(capacity.cpu_capacity_distribution(me), "q1_cpu_capacity", ["n_events"], ["cpus"]),
        _rows(capacity.capacity_removal_summary(me), "q2_capacity_removed",
              ["total_cpu", "removed_cpu", "removed_cpu_share", "total_memory", "removed_memory",
               "removed_memory_share"], []),
        _rows(per_job.agg(F.avg("n_events").alias("mean_events")), "q3_events_per_job", ["mean_events"], []),
        _rows(agreement.groupBy("agreed_class").agg(F.count(F.lit(1)).alias("n_jobs")), "q4_class_agreement",
              ["n_jobs"], ["agreed_class"]),
        _rows(scheduling.frequency_rank(by_class_priority, "priority", "n_events", ("scheduling_class",)),
              "q4_priority_by_class", ["n_events", "freq_rank"], ["scheduling_class", "priority"]),
        _cells(class_mix, [("q5_low_priority_classes", "n_events", class_key, F.col("low")),
                           ("q5_all_classes", "n_events", class_key, F.col("all"))]),
        _rows(per_job.groupBy("n_events").agg(F.count(F.lit(1)).alias("n_jobs")), "q6_job_sizes",
              ["n_jobs"], ["n_events"]),
        _cells(pair_stats, [("q7_slot_pairs", "n_slots", F.lit(f"n_requests={k}"), F.col(f"n_{k}"))
                            for k in (0, 1, 2)]
               + [("q7_slot_pair_range", name, F.lit(None), F.col(field))
                  for name, field in (("low_first", "lo.first_cpu"), ("low_second", "lo.second_cpu"),
                                      ("high_first", "hi.first_cpu"), ("high_second", "hi.second_cpu"))]),
        _rows(pairs.where(complete), "q7_slot_pair", ["first_cpu", "second_cpu"], ["machine_id", "task_index"]),
        _rows(capacity.cpu_memory_distribution(me), "ext_cpu_memory", ["n_events"], ["cpus", "memory"]),
    ])


def lab_trace_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Questions 7-9 (per-task request sample, usage by priority, hot machines).

    The per-task request/usage pairs feed both question-7 sections and the
    per-task mean usage feeds questions 7 and 8; identical subplans are
    computed once.
    """
    te, tu = tables.task_events(spark, root), tables.task_usage(spark, root)
    pairs = usage.task_request_vs_usage(te, tu)
    return _union([
        _rows(usage.sample_tasks(pairs), "q7_sampled_request_vs_usage",
              ["mean_cpu_request", "mean_cpu_usage"], ["job_id", "task_index"]),
        _rows(usage.pairs_correlation(pairs), "q7_request_usage_correlation", ["n_tasks", "correlation"], []),
        _rows(usage.cpu_usage_by_priority(te, tu), "q8_usage_by_priority", ["total_mean_cpu"], ["priority"]),
        _rows(hotspots.machine_cpu_thresholds(tu), "q9_thresholds", ["threshold"], ["pct"]),
        _rows(hotspots.hot_machine_event_distribution(te, tu), "q9_hot_machine_events", ["n_events"],
              ["pct", "event_type"]),
    ])

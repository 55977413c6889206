"""Data-quality reports over the six trace tables.

Each report scans every table once: mandatory-field NULL counts and
out-of-domain code counts are computed by one aggregation per table, then
stacked into a long result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.sources.schemas import CODE_DOMAINS, MANDATORY, TABLE_NAMES


def mandatory_field_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and NULL counts per (table, mandatory column), zero counts included."""
    parts = []
    for name in TABLE_NAMES:
        cols = MANDATORY[name]
        agg = tables[name].agg(F.count(F.lit(1)).alias("n_rows"),
                               *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols])
        rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("n_null")) for c in cols])
        parts.append(agg.select(F.lit(name).alias("table_name"), "n_rows", F.explode(rows).alias("r"))
                     .select("table_name", "r.column_name", "n_rows", "r.n_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and the surplus of exact repeats per table.

    Grouping on every column treats NULLs as equal and combines repeats on
    the map side, so a row repeated very many times costs one partial row
    per input partition.
    """
    parts = []
    for name in TABLE_NAMES:
        df = tables[name]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
                                 F.count(F.lit(1)).alias("n_distinct"))
                     .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct",
                             (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_domain_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL coded values outside their declared domain, with row counts."""
    parts = []
    for name, domains in CODE_DOMAINS.items():
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value"),
                                   F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                          for c, (lo, hi) in domains.items()])
        # Clean rows, nearly all, end at the scan.
        any_bad = reduce(or_, [(F.col(c) < lo) | (F.col(c) > hi) for c, (lo, hi) in domains.items()])
        bad = (tables[name].where(any_bad).select(F.explode(cells).alias("x")).select("x.*")
               .where(F.col("value").isNotNull() & ((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))))
        parts.append(bad.groupBy(F.lit(name).alias("table_name"), "column_name", "value")
                     .agg(F.count(F.lit(1)).alias("n_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _mandatory_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        for c in MANDATORY[name]:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                         f"count(*) - count({c}) AS n_null FROM {name}")
    return "\nUNION ALL\n".join(parts)


def _duplicates_sql() -> str:
    parts = [f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS n_rows, "
             f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS n_distinct" for n in TABLE_NAMES]
    return ("SELECT table_name, n_rows, n_distinct, n_rows - n_distinct AS n_repeated FROM (\n"
            + "\nUNION ALL\n".join(parts) + ")")


def _domain_sql() -> str:
    parts = []
    for name, domains in CODE_DOMAINS.items():
        for c, (lo, hi) in domains.items():
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, "
                         f"count(*) AS n_rows FROM {name} WHERE {c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi}) "
                         f"GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


# Which key of a table must exist in which other table: (key, table, target).
REFERENCES = (
    ("job", "task_events", "job_events"),
    ("job", "task_usage", "job_events"),
    ("job", "task_constraints", "job_events"),
    ("task", "task_usage", "task_events"),
    ("task", "task_constraints", "task_events"),
    ("machine", "machine_attributes", "machine_events"),
    ("machine", "task_events", "machine_events"),
    ("machine", "task_usage", "machine_events"),
)
KEY_COLUMNS = {"job": ("job_id",), "task": ("job_id", "task_index"), "machine": ("machine_id",)}


def trace_reference_gaps(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference between tables: distinct keys, keys missing in the target, and rows with such keys.

    Every table is read once. Its rows become keys, and one aggregation counts
    each key's rows in every table, so a key is missing where the target's
    count is 0. There is no join, and a hot key is one row after the map
    side. Keys with a NULL part are no keys. Each reference has a row, zeros
    without gaps.
    """
    names = sorted({name for _, *pair in REFERENCES for name in pair})

    def keys_of(name: str) -> DataFrame:
        kinds = sorted({kind for kind, *pair in REFERENCES if name in pair})
        keys = [F.struct(F.lit(kind).alias("kind"), *[
            (F.col(KEY_COLUMNS[kind][i]) if i < len(KEY_COLUMNS[kind]) else F.lit(0)).cast("long").alias(f"part{i}") for i in range(2)])
            for kind in kinds]
        return tables[name].select(F.explode(F.array(*keys)).alias("key"), F.lit(name).alias("name"))

    rows = keys_of(names[0])
    for name in names[1:]:
        rows = rows.unionByName(keys_of(name))
    counts = (rows.select("key.*", "name").where(F.col("part0").isNotNull() & F.col("part1").isNotNull())
              .groupBy("kind", "part0", "part1").agg(*[F.count_if(F.col("name") == name).alias(name) for name in names]))

    def gaps(kind: str, name: str, target: str) -> F.Column:
        here = (F.col("kind") == kind) & (F.col(name) > 0)
        missing = here & (F.col(target) == 0)
        return F.struct(F.lit(name).alias("table_name"), F.lit(kind).alias("key_name"), F.lit(target).alias("target_table"),
                        F.count_if(here).alias("n_keys"), F.count_if(missing).alias("n_missing_keys"),
                        F.coalesce(F.sum(F.when(missing, F.col(name))), F.lit(0)).alias("n_missing_rows"))

    return counts.agg(F.array(*[gaps(*reference) for reference in REFERENCES]).alias("gaps")).select(F.inline("gaps"))


MANDATORY_FIELD_NULLS_SQL = _mandatory_sql()
DUPLICATE_ROW_REPORT_SQL = _duplicates_sql()
OUT_OF_DOMAIN_CODES_SQL = _domain_sql()

"""Readers and loaders for the trace's raw CSV shards.

The trace ships each table as headerless, comma-separated, unquoted gzip
shards (``<table>/part-?????-of-?????.csv.gz``). Gzip is not splittable, so
read parallelism comes from the shard count; Spark matches the glob and
decompresses natively.

Two entry points:

* ``scan_*`` / :func:`scan_table` read shards straight into the declared
  schema: an empty or non-numeric field becomes NULL and every row stays.
* :func:`load_table` is the ingestion job: rows missing a mandatory field
  or holding too many fields are set aside in a quarantine with their shard name, the rest written as
  a typed Parquet table. Both land in one write, partitioned by
  ``load_status``, so the shards are read and parsed exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.session import open_file_per_partition
from tracelens.sources.schemas import MANDATORY, SCHEMAS, SHARD_PATTERN

STATUS_OK = "ok"
STATUS_QUARANTINE = "quarantine"
STATUSES = (STATUS_OK, STATUS_QUARANTINE)
LOAD_EXTRA_COLUMNS = ("shard", "raw_fields")
# Holds the full text of lines whose number of fields is not the declared one.
ODD_LINE = "_odd_line"


def shard_glob(root: str, table: str) -> str:
    """The declared shard pattern of ``table`` under a trace root folder."""
    return f"{root.rstrip('/')}/{SHARD_PATTERN.format(table=table)}"


def raw_schema(table: str) -> T.StructType:
    """All declared fields as strings, in declared order."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in SCHEMAS[table].fields])


def csv_options() -> dict[str, str]:
    """Reader options for the trace's unquoted, headerless CSV."""
    return {
        "header": "false",
        "sep": ",",
        "quote": "",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
    }


def _typed(field: T.StructField) -> Column:
    raw = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        # Flags are written 0/1.
        return (F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False))
                .otherwise(raw.try_cast("boolean")).alias(field.name))
    if isinstance(field.dataType, T.StringType):
        return raw.alias(field.name)
    return raw.try_cast(field.dataType).alias(field.name)


def line_schema(table: str) -> T.StructType:
    """The declared fields as strings, and the text of lines with more or fewer of them."""
    return T.StructType([*raw_schema(table).fields, T.StructField(ODD_LINE, T.StringType(), True)])


def typed_columns(table: str) -> list[Column]:
    """Expressions turning the raw string fields into the declared types."""
    return [_typed(f) for f in SCHEMAS[table].fields]


def read_raw(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """Raw string fields of every shard row, its text if the fields are too many or few, and the shard's path."""
    reader = spark.read.schema(line_schema(table)).options(**csv_options(), columnNameOfCorruptRecord=ODD_LINE)
    raw = reader.csv(paths)
    return raw.select("*", F.col("_metadata.file_path").alias("shard"))


def scan_table(spark: SparkSession, paths: str | list[str], table: str) -> DataFrame:
    """Read shards into the declared schema; bad values become NULL, rows stay."""
    raw = spark.read.schema(raw_schema(table)).options(**csv_options()).csv(paths)
    return raw.select(*typed_columns(table))


def scan_machine_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_table(spark, paths, "machine_events")


def scan_task_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_table(spark, paths, "task_events")


def scan_job_events(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_table(spark, paths, "job_events")


def scan_task_usage(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_table(spark, paths, "task_usage")


def scan_machine_attributes(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_table(spark, paths, "machine_attributes")


def scan_task_constraints(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return scan_table(spark, paths, "task_constraints")


def classify(raw: DataFrame, table: str) -> DataFrame:
    """Typed columns, the shard, the raw fields of bad rows, and a load status.

    A row is quarantined when a mandatory field is empty or does not parse
    as its declared type, or when it has more fields than declared, since a
    separator inside a value shifts the fields after it. All of its original
    strings are kept in ``raw_fields``. A row may lack trailing fields.
    """
    fields = SCHEMAS[table].fields
    pieces = F.transform(F.split(F.col(ODD_LINE), ",", -1), lambda x: F.nullif(x, F.lit("")))
    too_many = F.coalesce(F.size(F.split(F.col(ODD_LINE), ",", -1)) > len(fields), F.lit(False))
    declared = F.array(*[F.col(f.name) for f in fields])
    typed = raw.select(*typed_columns(table), "shard", too_many.alias("_too_many"),
                       F.when(too_many, pieces).otherwise(declared).alias("_raw"))
    bad = F.col("_too_many")
    for c in MANDATORY[table]:
        bad = bad | F.col(c).isNull()
    return typed.select(
        *[f.name for f in fields], "shard",
        F.when(bad, F.col("_raw")).alias("raw_fields"),
        F.when(bad, F.lit(STATUS_QUARANTINE)).otherwise(F.lit(STATUS_OK)).alias("load_status"))


@dataclass(frozen=True)
class LoadedTable:
    """Where a load wrote its output, with readers for both parts."""

    path: str
    table: str

    def typed(self, spark: SparkSession) -> DataFrame:
        return read_loaded(spark, self.path, self.table)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_quarantine(spark, self.path, self.table)


def load_table(spark: SparkSession, paths: str | list[str], table: str, output_path: str) -> LoadedTable:
    """Ingest shards into a typed Parquet table with a quarantine partition.

    ``output_path`` must not exist yet. The rows land under
    ``load_status=ok`` and ``load_status=quarantine`` in one write.
    """
    rows = classify(read_raw(spark, paths, table), table)
    with open_file_per_partition(spark, len(STATUSES)):
        rows.write.partitionBy("load_status").parquet(output_path)
    return LoadedTable(output_path, table)


def _stored_schema(table: str) -> T.StructType:
    return T.StructType(list(SCHEMAS[table].fields) + [
        T.StructField("shard", T.StringType(), True),
        T.StructField("raw_fields", T.ArrayType(T.StringType(), True), True),
        T.StructField("load_status", T.StringType(), True),
    ])


def read_loaded(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The typed rows of a loaded table, declared columns only."""
    stored = spark.read.schema(_stored_schema(table)).parquet(path)
    return stored.where(F.col("load_status") == STATUS_OK).select(*[f.name for f in SCHEMAS[table].fields])


def read_quarantine(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Quarantined rows: shard, original fields and the parsed columns."""
    stored = spark.read.schema(_stored_schema(table)).parquet(path)
    return stored.where(F.col("load_status") == STATUS_QUARANTINE).drop("load_status")

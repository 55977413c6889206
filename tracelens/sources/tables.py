"""Typed trace tables stored as Parquet.

A typed trace store is a folder holding one Parquet table per trace table,
named ``<table>.parquet``; the loaders in :mod:`tracelens.sources.csv_shards`
write exactly this layout. Reading with the declared schema keeps column
types stable and lets Catalyst push filters and projections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one typed table inside a trace store folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one typed trace table, columns in declared order and types."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def machine_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_events")


def machine_attributes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_attributes")


def job_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_events")


def task_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_events")


def task_usage(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_usage")


def task_constraints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "task_constraints")

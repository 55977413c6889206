"""Shard loading: declared types, quarantine of bad rows, round trips."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from tracelens.sources import csv_shards
from tracelens.sources.schemas import SCHEMAS
from tracelens.sources.tables import read_table


def _write(folder, table, shards):
    os.makedirs(f"{folder}/{table}", exist_ok=True)
    for i, text in enumerate(shards):
        with gzip.open(f"{folder}/{table}/part-{i:05d}-of-{len(shards):05d}.csv.gz", "wt") as fh:
            fh.write(text)


def test_task_events_quarantine(spark, tmp_path):
    # Invented rows: a good one, a repeat of it, a blank priority, a
    # non-numeric job id, an empty optional field and a 0/1 flag.
    good = "5,,10,0,7,1,u1,2,9,0.5,0.25,0.01,1\n"
    shards = [good + good + "6,,10,1,,0,u1,,,0.5,,,\n",
              "7,,x1,0,7,1,u1,2,9,0.5,0.25,0.01,0\n8,,11,0,,0,u2,,3,,,,0\n"]
    root = str(tmp_path / "raw")
    _write(root, "task_events", shards)
    out = str(tmp_path / "loaded")
    loaded = csv_shards.load_table(spark, csv_shards.shard_glob(root, "task_events"), "task_events", out)
    typed = loaded.typed(spark)
    assert typed.schema == SCHEMAS["task_events"]
    got = sorted(tuple(r) for r in typed.collect())
    assert got == [
        (5, None, 10, 0, 7, 1, "u1", 2, 9, 0.5, 0.25, 0.01, True),
        (5, None, 10, 0, 7, 1, "u1", 2, 9, 0.5, 0.25, 0.01, True),
        (8, None, 11, 0, None, 0, "u2", None, 3, None, None, None, False),
    ]
    bad = loaded.quarantine(spark).select("time_us", "shard", "raw_fields").collect()
    assert sorted(r.time_us for r in bad) == [6, 7]
    assert all(r.shard.endswith(".csv.gz") for r in bad)
    assert {r.raw_fields[2] for r in bad} == {"10", "x1"}


def test_rows_with_too_many_fields_are_set_aside_whole(spark, tmp_path):
    # Invented rows: the second has a comma inside its value, the third lacks its last field.
    root = str(tmp_path / "raw")
    _write(root, "machine_attributes", ["0,1,attr,v,0\n1,1,attr,a,b,0\n2,1,attr,v\n"])
    loaded = csv_shards.load_table(spark, csv_shards.shard_glob(root, "machine_attributes"),
                                   "machine_attributes", str(tmp_path / "loaded"))
    bad = [r.raw_fields for r in loaded.quarantine(spark).collect()]
    assert ["1", "1", "attr", "a", "b", "0"] in bad
    assert 0 in [r.time_us for r in loaded.typed(spark).collect()]
    assert len(bad) + loaded.typed(spark).count() == 3


def test_usage_rows_with_19_fields(spark, tmp_path):
    # Invented rows in the older 19-field layout and the 20-field layout.
    old = "0,300,1,0,9,0.5,,,,,,,,,,,,,1\n"
    new = "0,300,1,1,9,0.25,,,,,,,,,,,,,0,1.5e-01\n"
    root = str(tmp_path / "raw")
    _write(root, "task_usage", [old + new])
    df = csv_shards.scan_task_usage(spark, csv_shards.shard_glob(root, "task_usage"))
    got = {r.task_index: (r.aggregation_type, r.sampled_cpu_usage) for r in df.collect()}
    assert got == {0: (True, None), 1: (False, 0.15)}


def test_spaces_and_long_values_are_kept(spark, tmp_path):
    value = " spaced value " + "x" * 500
    root = str(tmp_path / "raw")
    _write(root, "machine_attributes", [f"0,1,attr,{value},0\n1,1,attr,,1\n"])
    out = str(tmp_path / "loaded")
    typed = csv_shards.load_table(spark, csv_shards.shard_glob(root, "machine_attributes"),
                                  "machine_attributes", out).typed(spark)
    got = sorted((r.time_us, r.attribute_value, r.attribute_deleted) for r in typed.collect())
    assert got == [(0, value, False), (1, None, True)]


@pytest.mark.parametrize("table", sorted(SCHEMAS))
def test_round_trip_of_typed_tables(spark, data_dir, tmp_path, table):
    """Write a typed table as gzip CSV shards, load it back, compare as bags."""
    source = read_table(spark, f"{data_dir}/sf0.01", table)
    flags = [f.name for f in source.schema.fields if f.dataType.typeName() == "boolean"]
    as_csv = source.select(*[F.col(c).cast("int").alias(c) if c in flags else F.col(c) for c in source.columns])
    staging = str(tmp_path / "csv")
    opts = {k: v for k, v in csv_shards.csv_options().items() if k != "mode"}
    as_csv.repartition(3).write.options(**opts).option("compression", "gzip").csv(staging)
    loaded = csv_shards.load_table(spark, f"{staging}/*.csv.gz", table, str(tmp_path / "out"))
    assert loaded.quarantine(spark).count() == 0
    assert loaded.typed(spark).exceptAll(source).count() == 0
    assert source.exceptAll(loaded.typed(spark)).count() == 0

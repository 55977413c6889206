"""The command-line runner lists analyses and writes a result."""

from __future__ import annotations

import pyarrow.parquet as pq

from tracelens.__main__ import _registry, main


def test_registry_holds_the_jobs():
    names = _registry()
    assert {"cpu_capacity_distribution", "hot_machines", "main_trace_analysis"} <= set(names)


def test_run_writes_parquet(spark, data_dir, tmp_path):
    out = tmp_path / "out"
    assert main(["run", "cpu_capacity_distribution", "--store", f"{data_dir}/sf0.001", "--out", str(out)]) == 0
    table = pq.read_table(str(out))
    assert table.column_names == ["cpus", "n_events"]
    assert table.num_rows > 0

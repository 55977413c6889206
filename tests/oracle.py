"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math

import duckdb

from tracelens.sources.schemas import TABLE_NAMES


def duckdb_connection(store: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{store}/{name}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (str(type(x)), x)) for x in row)


def normalise(rows, places=6, ordered=False):
    """Rows paired with a rounded copy used only for ordering."""
    out = [(tuple(_norm(v, places) for v in row), tuple(row)) for row in rows]
    return out if ordered else sorted(out, key=lambda p: _sort_key(p[0]))


def assert_same(spark_df, con, sql, places=6, ordered=False):
    got = normalise([tuple(r) for r in spark_df.collect()], places, ordered)
    want = normalise(con.execute(sql).fetchall(), places, ordered)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for (_, g), (_, w) in zip(got, want):
        assert len(g) == len(w), f"width {g} vs {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and b is not None:
                # Sums in a different order differ only in the last bits.
                assert math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-12), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"

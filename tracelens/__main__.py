"""Command line: run one analysis on a typed trace store and write the result.

    python -m tracelens list
    python -m tracelens run NAME --store PATH --out PATH [--format parquet|csv] [--master URL]

The result is written with Spark's writer (``--out`` must not exist yet);
nothing is collected to the driver.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tracelens.plans import jobs, reports


def _registry() -> dict:
    found = {}
    for module in (jobs, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("name")
    run.add_argument("--store", required=True, help="folder holding <table>.parquet for each trace table")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = _registry()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.name not in registry:
        parser.error(f"unknown analysis {args.name!r}; see 'list'")

    from pyspark.sql import SparkSession

    from tracelens.session import build_session

    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(app_name=f"tracelens-{args.name}", master=args.master)
    result = registry[args.name](spark, args.store)
    writer = result.write
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job over an input folder and store its result.

    spark-submit --py-files perilscope.zip perilscope/__main__.py hazard_daily_rollup s3://in s3://out/gold

The input folder holds the input tables as ``<table>.parquet``; the result is written
to the output path as Parquet, replacing what was there.  ``--list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from perilscope.plans import costs, feeds, nearest_region, quality, rollup, storms, verification
from perilscope.streaming import ingest, schema_evolution

MODULES = [feeds, storms, rollup, quality, costs, verification, nearest_region, ingest, schema_evolution]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            optional = all(p.default is not p.empty for p in list(signature.parameters.values())[2:])
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and optional
                    and not name.startswith("_")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="perilscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--list", action="store_true", help="name the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs")
    if argv is None:
        argv = sys.argv[1:]
    if "--list" in argv:
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    builder = SparkSession.builder.appName(f"perilscope-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    registry[args.job](spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

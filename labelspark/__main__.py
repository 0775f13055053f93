"""Run one job over a folder of tables and write its result as Parquet.

    python -m labelspark training_set --root /data/herbarium --out /data/out/training_set
    python -m labelspark --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("weak_labels", "reports", "training", "collectors", "files", "ingest",
               "experiment", "streams", "sheets", "records")


def jobs() -> dict:
    """Public job functions ``(spark, root) -> DataFrame`` of the plan modules."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"labelspark.plans.{name}")
        for attr, fn in vars(module).items():
            if not (inspect.isfunction(fn) and not attr.startswith("_")
                    and fn.__module__ == module.__name__):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[attr] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="labelspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--root", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = ((available[name].__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in available or not args.root or not args.out:
        parser.error("give a known job, --root and --out")
    from pyspark.sql import SparkSession

    from labelspark.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    available[args.job](spark, args.root).write.mode("error").parquet(args.out)


if __name__ == "__main__":
    main()

"""Run a ready-made job: ``python -m farelake JOB LANDING_FOLDER [--lake-root URI] [--show N]``.

The job's result is computed in full; its row count and, with ``--show``, its first rows are
printed. Use ``--list`` to see the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from farelake import runs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m farelake", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("folder", nargs="?", help="landing folder holding the four landing datasets")
    parser.add_argument("--lake-root", help="URI under which lakes keep their layers")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if not args.folder:
        parser.error("a landing folder is required")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"farelake {args.job}")
    if args.lake_root:
        builder = builder.config("spark.farelake.lake.root", args.lake_root)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.folder)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

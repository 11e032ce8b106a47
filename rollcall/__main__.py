"""Command line: run one job over a tables folder.

    python -m rollcall list
    python -m rollcall <job> <tables_dir> [--out PATH] [--format parquet|csv] [--show N] [--work FOLDER]

With ``--out`` the job's rows are written (overwriting PATH); otherwise the
first rows are shown.  Under spark-submit the submitted configuration is
used; ``--local N`` starts a local session with N cores instead.  Jobs that keep
a store or a stream's state (``update_and_report``, ``stream_*``) keep it in the
folder given by ``--work`` and go on from there when run again.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import capture_jobs, legacy_jobs, model_jobs, run_jobs, store_jobs, store_updates
from .streaming import jobs as stream_jobs

MODULES = (store_jobs, capture_jobs, run_jobs, legacy_jobs, model_jobs, stream_jobs, store_updates)


def available_jobs() -> dict:
    """Every public function of the job modules that takes (spark, tables_dir)."""
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "d"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    ap = argparse.ArgumentParser(prog="rollcall", description="Run a rollcall job over a tables folder.")
    ap.add_argument("job", help="job name, or 'list'")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("--out")
    ap.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--work", help="folder for the lasting state of jobs that have one")
    ap.add_argument("--local", help="run on a local session with this many cores ('*' for all)")
    args = ap.parse_args(argv)
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        ap.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    options = {"work": args.work} if args.work else {}
    if options and "work" not in inspect.signature(jobs[args.job]).parameters:
        ap.error(f"{args.job} keeps no state; leave out --work")
    if args.local:
        from .session import local_session

        spark = local_session(cores=args.local)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"rollcall-{args.job}").getOrCreate()
    df = jobs[args.job](spark, args.tables_dir, **options)
    if args.out:
        writer = df.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

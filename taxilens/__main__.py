"""Run a named job on a table folder: ``python -m taxilens JOB FOLDER``.

With ``--zones`` or ``--set``, FOLDER holds the trip files themselves and the
trip report JOB runs with the given parameters, for example
``python -m taxilens top_tip_to_zone /data/trips --zones zones.csv --set month=5 --set "zone=City Hall"``.

Prints the first rows (``--show``) or writes the result as Parquet
(``--output``), and the elapsed time from building the plan to the end of
the action. ``--list`` names the jobs. With ``spark-submit`` the session
comes from the submit options; otherwise a local session is created.
"""

from __future__ import annotations

import argparse
import sys
import time

from pyspark.sql import SparkSession

from taxilens.jobs import all_jobs, run_report


def main(argv=None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="taxilens", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the whole result to this Parquet folder instead of printing")
    parser.add_argument("--zones", help="zone dimension as CSV or Parquet; FOLDER then holds trip files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the report")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    with_parameters = bool(args.zones or args.set)
    if not args.folder or not with_parameters and args.job not in jobs:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"taxilens-{args.job}").getOrCreate()
    start = time.perf_counter()
    if with_parameters:
        result = run_report(spark, args.job, args.folder, args.zones, dict(pair.split("=", 1) for pair in args.set))
    else:
        result = jobs[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    print(f"elapsed: {time.perf_counter() - start:.3f} s", file=sys.stderr)
    return 0


if __name__ == "__main__":
    sys.exit(main())

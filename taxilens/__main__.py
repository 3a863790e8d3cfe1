"""Run one job from the command line.

    python -m taxilens JOB DATA_DIR [--out PATH] [--show N]
    python -m taxilens --csv NAME=FILE [--csv NAME=FILE ...] --out PATH
    python -m taxilens --list

DATA_DIR holds the tables as ``<name>.parquet``.  Jobs that write tables
write under ``--out`` (or the session's shared folder); other jobs write
their result as Parquet to ``--out`` when given, else print its first rows.
With ``--csv``, each CSV file is converted to a typed Parquet table PATH/NAME.parquet.
Submit with ``spark-submit -m taxilens ...`` or run locally with Python.
"""

from __future__ import annotations

import argparse
import sys

from taxilens.jobs.registry import all_jobs, writes_output
from taxilens.session import build_session
from taxilens.sources.convert import csv_to_parquet
from taxilens.sources.tables import write_parquet


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="python -m taxilens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--csv", action="append", metavar="NAME=FILE", help="convert this CSV file")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.csv:
        if not args.out or not all("=" in c for c in args.csv):
            parser.error("give each file as NAME=FILE, and the output folder with --out")
        inputs = {f"{name}.parquet": path for name, _, path in (c.partition("=") for c in args.csv)}
        for path in csv_to_parquet(build_session(app_name="taxilens-csv"), inputs, args.out).values():
            print(path)
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"give a job name and a data folder; jobs: {', '.join(sorted(jobs))}")
    spark = build_session(app_name=f"taxilens-{args.job}")
    job = jobs[args.job]
    if writes_output(job):
        result = job(spark, args.data_dir, args.out)
        result.show(args.show, truncate=False)
    else:
        result = job(spark, args.data_dir)
        if args.out:
            write_parquet(result, args.out)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

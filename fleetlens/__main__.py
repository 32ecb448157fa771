"""Run one job from the command line.

    python -m fleetlens allocate_cost /path/to/tables
    python -m fleetlens daily_cost_report /path/to/tables --output /path/to/out --partition-by day
    python -m fleetlens --list
"""

from __future__ import annotations

import argparse
import sys

from fleetlens.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--partition-by", action="append", default=[],
                        help="partition column of the written result (repeatable)")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job from --list and the tables folder")
    from fleetlens.session import build_session
    from fleetlens.sources.sinks import write_partitioned
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        write_partitioned(result, args.output, args.partition_by)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

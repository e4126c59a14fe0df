"""Run one job by name over a folder of tables.

    python -m tiffin list
    python -m tiffin JOB FOLDER [--out PATH] [--rows N]

Without ``--out`` the job's rows are printed (``--rows`` of them, default 50);
with it the whole result is written as Parquet to PATH.
"""

from __future__ import annotations

import argparse
import sys

from tiffin.plans.catalog import jobs
from tiffin.plans.session import session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tiffin", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list' to print every name")
    parser.add_argument("folder", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print when not writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; 'list' prints the job names")
    spark = session(f"tiffin-{args.job}")
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

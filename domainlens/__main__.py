"""Run one job from the command line.

    python -m domainlens JOB BASE [--out PATH] [--show N] [--master URL]

``BASE`` is the folder holding the stored Parquet tables.  With ``--out``
the result is written there as Parquet (replacing it); otherwise the first
``--show`` rows are printed.  ``python -m domainlens --list`` lists jobs.
"""

from __future__ import annotations

import argparse
import sys

from domainlens.catalog import JOBS
from domainlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="domainlens", description="Run a domain-intelligence job.")
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("base", nargs="?", help="folder holding the Parquet tables")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--master", help="Spark master URL (default: from the environment)")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in JOBS or not args.base:
        p.error("give a known job and the tables folder")
    spark = build_session(f"domainlens-{args.job}", master=args.master)
    df = JOBS[args.job](spark, args.base)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

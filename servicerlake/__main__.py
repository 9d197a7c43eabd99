"""Run one job over a folder of landing tables.

    python -m servicerlake list
    python -m servicerlake run monthly_delinquency /data/landing --out /data/marts/monthly_delinquency
    python -m servicerlake run weekly_volume /data/landing --show 20

``--out`` writes the result as Parquet (replacing that path); without it the
first rows are shown.  ``--master`` defaults to ``local[*]``; under
``spark-submit`` the session the cluster provides is used as configured.
"""

from __future__ import annotations

import argparse
import sys

from servicerlake.jobs import registry
from servicerlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="servicerlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default="local[*]")
    run.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    jobs = registry()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = build_session(args.master, f"servicerlake-{args.job}", args.shuffle_partitions)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

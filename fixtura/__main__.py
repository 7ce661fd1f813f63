"""Command line: load the star schema, or run one job over a data folder.

    python -m fixtura load  --data DIR --warehouse DIR
    python -m fixtura run   JOB --data DIR [--out DIR] [--show N]
    python -m fixtura jobs

JOB is the name of a ``run_<job>`` function in ``fixtura.plans`` or
``fixtura.streaming.jobs`` (for example ``favorite_calibration``).  With
``--out`` the result is written as Parquet, otherwise its first rows are
printed.
"""

from __future__ import annotations

import argparse
import sys

from fixtura.plans import charts, forecasts, incremental, ratings, reports, running_charts, serving, spellings, star, streaks, strengths
from fixtura.plans.inputs import read_feeds
from fixtura.session import local_session
from fixtura.sources.warehouse import Warehouse
from fixtura.streaming import jobs as streams

JOB_MODULES = (reports, ratings, serving, star, incremental, charts, running_charts, forecasts, spellings, streaks, strengths, streams)


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for m in JOB_MODULES for n in dir(m) if n.startswith("run_"))


def find_job(name: str):
    for m in JOB_MODULES:
        fn = getattr(m, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown job {name!r}; see `python -m fixtura jobs`")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="fixtura")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="build, validate and publish the star schema")
    load.add_argument("--data", required=True)
    load.add_argument("--warehouse", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    sub.add_parser("jobs", help="list job names")
    parser.add_argument("--cores", default="*")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0
    spark = local_session(args.cores)
    if args.command == "load":
        loaded = star.load_star_schema(read_feeds(spark, args.data), Warehouse(spark, args.warehouse))
        for name, df in loaded.as_dict().items():
            print(f"{name}: {df.count()} rows")
        return 0
    result = find_job(args.job)(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

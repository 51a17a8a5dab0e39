"""Run one named job and write its result.

    spark-submit --py-files sponsornet.zip sponsornet/__main__.py <job> <input> <output> [--format csv]
    python -m sponsornet <job> <input folder> <output folder>

The input folder holds one Parquet dataset per input table. The result is
written to the output folder, which must not exist yet. The network report
also takes a window, the date ages are computed at, and a list of leaders:

    python -m sponsornet leader_network_report <input> <output> --start 2024-01-02 --end 2024-07-02 --leaders 1000 1001
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from sponsornet.plans import jobs

    def runnable(fn) -> bool:
        params = list(inspect.signature(fn).parameters.values())
        return ([p.name for p in params[:2]] == ["spark", "location"]
                and all(p.default is not inspect.Parameter.empty for p in params[2:]))

    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_") and runnable(fn)}


def run_settings(args: argparse.Namespace) -> dict:
    """The job arguments that the command line sets."""
    from sponsornet.params import STANDARD_PARAMS

    changes = {name: getattr(args, name) for name in ("start", "end", "as_of") if getattr(args, name)}
    settings = {"params": STANDARD_PARAMS.with_(**changes)} if changes else {}
    return settings | ({"leaders": args.leaders} if args.leaders else {})


def main(argv=None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="sponsornet", description="Run one sponsornet job.")
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("input", help="folder with one Parquet dataset per input table")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--start", help="first day of the reporting window")
    parser.add_argument("--end", help="day after the reporting window")
    parser.add_argument("--as-of", help="date at which ages are computed")
    parser.add_argument("--leaders", type=int, nargs="+", help="leaders to report on; all of them by default")
    args = parser.parse_args(argv)
    settings = run_settings(args)
    unknown = settings.keys() - inspect.signature(found[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"sponsornet-{args.job}").getOrCreate()
    result = found[args.job](spark, args.input, **settings)
    if args.format == "csv":
        from sponsornet.sources.csv import write_csv

        write_csv(result, args.output)
    else:
        result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

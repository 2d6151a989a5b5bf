"""Command line: run one report over a folder of input tables and write it.

    python -m lagwatch fd_concentration_summary /data/lag /out/summary
    python -m lagwatch intervention_queue /data/lag /out/queue --as-of 2026-08-10 --markets MARKET_1,MARKET_2
    python -m lagwatch --list

On a cluster, submit ``lagwatch/__main__.py`` with spark-submit; the session
and its settings come from the submission.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from dataclasses import replace

from lagwatch import reports
from lagwatch.config import DEFAULT_SCOPE


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == reports.__name__
    }


def report_options(args: argparse.Namespace) -> dict:
    """Keyword arguments for the report from the options that were given."""
    given = {k: v for k, v in vars(args).items() if v is not None}
    scope = {k: given[k] for k in ("start", "end", "as_of") if k in given}
    if "markets" in given:
        scope["markets"] = tuple(given["markets"].split(","))
    options = {k: given[k] for k in ("fulfillment_ds", "logistics_ds", "redo") if k in given}
    return options | ({"scope": replace(DEFAULT_SCOPE, **scope)} if scope else {})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lagwatch", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="output folder (replaced)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--markets", help="comma-separated markets in scope")
    for name, what in (("start", "first fulfillment date"), ("end", "fulfillment date to stop before"), ("as-of", "day of the work lists")):
        parser.add_argument(f"--{name}", type=dt.date.fromisoformat, help=f"{what}, as yyyy-mm-dd")
    parser.add_argument("--fulfillment-ds", help="fulfillment snapshot of a pinned extract")
    parser.add_argument("--logistics-ds", help="logistics snapshot of a pinned extract")
    parser.add_argument("--redo", action="store_true", default=None, help="process snapshots again that are done")
    args = parser.parse_args(argv)
    reps = available()
    if args.list:
        for name, fn in sorted(reps.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.report and args.root and args.out) or args.report not in reps:
        parser.print_usage()
        return 2
    options = report_options(args)
    unknown = sorted(options.keys() - inspect.signature(reps[args.report]).parameters.keys())
    if unknown:
        parser.error(f"{args.report} takes no {', '.join(unknown)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lagwatch-{args.report}").getOrCreate()
    reps[args.report](spark, args.root, **options).write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

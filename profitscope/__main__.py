"""Command line: list reports, run one report, or run a whole job.

    python -m profitscope list
    python -m profitscope report customers_by_channel_month --sources /data/landing --out /data/reports/cbcm
    python -m profitscope job track_a --sources /data/landing --out /data/out/track_a

A report is written as Parquet to ``--out`` (replacing it) or, without
``--out``, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from profitscope.plans import landing, reports, track_a, unit_economics, warehouse
from profitscope.session import build_session

JOBS = {
    "landing": landing.land_files,
    "track_a": track_a.run_track_a,
    "unit_economics": unit_economics.run_unit_economics,
    "warehouse": warehouse.load_warehouse,
}


def report_plans() -> dict:
    """Every report plan of :mod:`profitscope.plans.reports` (public, taking spark and folder)."""
    found = {}
    for name, fn in inspect.getmembers(reports, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == reports.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="profitscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("--sources", required=True)
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)
    job = sub.add_parser("job")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--sources", required=True)
    job.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(report_plans())))
        return 0
    spark = build_session()
    if args.command == "report":
        df = report_plans()[args.name](spark, args.sources)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    else:
        result = JOBS[args.name](spark, args.sources, args.out)
        if hasattr(result, "show"):
            result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line.

    python -m mercator transactions_by_year --data /data --out /out/by_year
    python -m mercator price_extremes --data /data --country Brazil --year 2016 --text --out /out/extremes
    python -m mercator one_report --report transactions_by_flow --data /data --out /out/flows
    python -m mercator withdraw_delivery --data /data --file landing/2001-02-03/tx_001_00001.csv --root /store
    python -m mercator --list

``--data`` names the folder holding the line, manifest, area and
commodity tables. Without ``--out`` the first rows are shown; with it the
result is written as Parquet (or as text for report-text jobs);
``--text`` writes one of the eight standard reports as sorted text instead.
``all_reports_run`` writes its report folders below ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mercator.plans import (
    breakdowns,
    deliveries,
    export_structure,
    loads,
    modeling,
    quality,
    rankings,
    records,
    repairs,
    reports,
    revision_chains,
    statistics,
    steps,
    unit_values,
)
from mercator.session import build_session
from mercator.sinks.files import write_report
from mercator.sources.tables import read_trade_lines

MODULES = (
    reports, breakdowns, rankings, statistics, quality, deliveries, records, loads, repairs, revision_chains, export_structure,
    unit_values, modeling, steps,
)

OPTIONS = ("country", "year", "flow", "by", "report", "file_name", "root")


def jobs() -> dict:
    """Every ``run_*`` job by its name without the prefix."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m mercator", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. transactions_by_year")
    parser.add_argument("--data", help="folder holding trade_lines.parquet and the other tables")
    parser.add_argument("--out", help="output folder; the result replaces what is there")
    parser.add_argument("--country", help="country or area to report on")
    parser.add_argument("--year", help="data year to report on")
    parser.add_argument("--flow", help="flow to report on, e.g. Export")
    parser.add_argument("--by", choices=("year", "category", "flow"), help="label that count_report_text counts by")
    parser.add_argument("--report", choices=reports.REPORT_NAMES, help="report that one_report writes")
    parser.add_argument("--file", dest="file_name", help="delivery that withdraw_delivery takes out")
    parser.add_argument("--root", help="folder of the stored tables that a job keeps up to date")
    parser.add_argument("--text", action="store_true", help="write a standard report as sorted text to --out")
    parser.add_argument("--master", help="Spark master; by default the one spark-submit gives")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data")
    chosen = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    if args.text:
        if args.job not in reports.REPORT_NAMES or not args.out or chosen.keys() - {"country", "year", "flow"}:
            parser.error("--text needs --out and one of " + ", ".join(reports.REPORT_NAMES))
        lines = read_trade_lines(build_session(args.master), args.data)
        write_report(reports.report_texts(lines, **chosen)[args.job](), args.out)
        return 0
    if unknown := chosen.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{min(unknown).removesuffix('_name')}")
    spark = build_session(args.master)
    if args.job == "all_reports_run":
        available[args.job](spark, args.data, output_dir=args.out, **chosen).show(truncate=False)
        return 0
    result = available[args.job](spark, args.data, **chosen)
    if not args.out:
        result.show(20, truncate=False)
    elif args.job.endswith("_report_text") or args.job in ("render_report", "one_report"):
        write_report(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

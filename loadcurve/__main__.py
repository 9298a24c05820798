"""Command line: run a job over a table folder and print or write its result.

    python -m loadcurve <job> <folder> [--out PATH] [--rows N]

``capture-gaps`` and ``nightly-capture-run`` exit with status 1 while there is an
unacknowledged gap, so a scheduler can alert on it.
"""

from __future__ import annotations

import argparse
import sys

from loadcurve.plans import (
    batch_loads,
    content_ledger,
    correlations,
    demand_reports,
    dimension_reports,
    file_checks,
    file_loads,
    landing_to_report,
    load_logs,
    monthly_archive,
    nightly,
    responses,
    table_checks,
)
from loadcurve.streaming import daily_ingest, file_watch, live_series

MODULES = (
    demand_reports, correlations, dimension_reports, table_checks, batch_loads, file_checks, file_loads, load_logs,
    monthly_archive, responses, landing_to_report, nightly, content_ledger, daily_ingest, file_watch, live_series,
)
# Jobs whose exit status tells a scheduler to alert, and which rows of the result call for that.
ALERTS = {"capture_gaps": "true", "nightly_capture_run": "alert"}


def find_job(name: str):
    fn_name = name.replace("-", "_")
    for module in MODULES:
        job = getattr(module, fn_name, None)
        if callable(job) and not fn_name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loadcurve")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    from loadcurve.session import build_session

    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    alert = ALERTS.get(args.job.replace("-", "_"))
    return int(alert is not None and not result.where(alert).isEmpty())


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a load or write a report.

    python -m leasehold full-refresh --root /data/extracts --target /warehouse
    python -m leasehold daily --root /data/extracts --target /warehouse --date 2024-06-30 [--mode append|slice|truncate]
    python -m leasehold full-refresh-csv --prefix /exports/2024-06-28_23-47_ --target /warehouse
    python -m leasehold daily-csv --root /exports --target /warehouse --date 2024-06-30
    python -m leasehold backfill --root /data/extracts --target /warehouse [--start D] [--end D]
    python -m leasehold validate --root /data/extracts --target /quality
    python -m leasehold report tenant_account_balance --root /data/extracts --out /reports/balances

Under ``spark-submit`` the session comes from the submit options; otherwise a
local session is started.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from leasehold.plans import (
    billing, buildings, collections, documents, exits, history, identity, ledger, loads, occupancy, quality,
    reconciliation, risk, validation, warehouse,
)
from leasehold.sinks.writers import Target
from leasehold.sources.tables import Tables

# Reports that can be written by name: each takes (spark, root).
REPORT_MODULES = (billing, buildings, collections, documents, exits, history, identity, ledger, occupancy,
                  quality, reconciliation, risk, warehouse)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and not name.endswith("_df"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leasehold", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for cmd in ("full-refresh", "daily", "backfill", "validate"):
        p = sub.add_parser(cmd)
        p.add_argument("--root", required=True, help="folder of <source>.parquet extracts")
        p.add_argument("--target", required=True, help="folder for the warehouse tables")
        p.add_argument("--format", default="parquet")
        if cmd == "daily":
            p.add_argument("--date", help="run date (default today)")
            p.add_argument("--mode", choices=("append", "slice", "truncate"), default="slice")
        if cmd == "backfill":
            p.add_argument("--start")
            p.add_argument("--end")
            p.add_argument("--batch-days", type=int, default=366)
    for cmd, source, text in (("full-refresh-csv", "--prefix", "what the paths of the CSV exports begin with"),
                              ("daily-csv", "--root", "folder of one folder of CSV exports per day")):
        p = sub.add_parser(cmd)
        p.add_argument(source, required=True, help=text)
        p.add_argument("--target", required=True, help="folder for the warehouse tables")
        p.add_argument("--format", default="parquet")
        if cmd == "daily-csv":
            p.add_argument("--date", help="run date (default today)")
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True, help="folder to write the report to (Parquet)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"leasehold {args.command}").getOrCreate()
    if args.command == "report":
        _report(args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
        return
    target = Target(root=args.target, format=args.format)
    if args.command == "full-refresh-csv":
        loads.refresh_from_exports(spark, args.prefix, target).show(200, truncate=False)
        return
    if args.command == "daily-csv":
        loads.daily_append_from_exports(spark, args.root, target, args.date).show(200, truncate=False)
        return
    tables = Tables.parquet(spark, args.root)
    if args.command == "full-refresh":
        result = loads.full_refresh(spark, tables, target)
    elif args.command == "daily":
        run = {"append": loads.daily_append, "slice": loads.daily_rerun_safe, "truncate": loads.daily_truncate}
        result = run[args.mode](spark, tables, target, args.date)
    elif args.command == "backfill":
        result = loads.backfill(spark, tables, target, args.start, args.end, args.batch_days)
    else:
        result = validation.validate_and_quarantine_to(spark, tables, target).groupBy(
            "table_name", "rule").count()
    result.show(200, truncate=False)


if __name__ == "__main__":
    main()

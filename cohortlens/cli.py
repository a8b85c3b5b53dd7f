"""Command line for the batch jobs (run with spark-submit or python -m cohortlens.cli).

    cohortlens.cli report   --tables DIR --out DIR [--as-of DATE] [--latest-period] [--replace-snapshot]
    cohortlens.cli backfill --tables DIR --out DIR --first DATE --last DATE
    cohortlens.cli extract  --tables DIR --out DIR [--end-date DATE] [--months 3]
    cohortlens.cli query    NAME --tables DIR --out DIR

Single tables may come from elsewhere: ``--table roster=/sheets/roster.csv`` (a
CSV export, a Parquet folder or ``table:NAME`` of the catalog) and, with
``--jdbc-url URL``, ``--jdbc-table daily_sales=recap``.  ``report`` carries all
columns of the roster into the merchant summary.

The run date defaults to today, resolved once per run.  ``query`` writes the
named query of ``cohortlens.queries`` (with its default parameters) as
Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from cohortlens.config import ReportOptions
from cohortlens.session import build_session
from cohortlens.sources.tables import TableSource


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _named(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _source(args: argparse.Namespace) -> TableSource:
    jdbc = {name: {"url": args.jdbc_url, "dbtable": table} for name, table in args.jdbc_table}
    return TableSource(args.tables, tables=dict(args.table), jdbc=jdbc, keep_extra=frozenset(["roster"]))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("report", "backfill", "extract", "query"):
        p = sub.add_parser(name)
        if name == "query":
            p.add_argument("name")
        p.add_argument("--tables", required=name == "query", help="folder with one <table>.parquet per input table")
        if name != "query":
            p.add_argument("--table", type=_named, action="append", default=[], metavar="NAME=LOCATION")
            p.add_argument("--jdbc-url", help="database of the tables named by --jdbc-table")
            p.add_argument("--jdbc-table", type=_named, action="append", default=[], metavar="NAME=DBTABLE")
        p.add_argument("--out", required=True, help="output folder of this job")
        p.add_argument("--checkpoint-dir", help="shared folder for snapshots, when the session has none")
        if name == "report":
            p.add_argument("--as-of", type=_date, default=dt.date.today())
            p.add_argument("--latest-period", action="store_true")
            p.add_argument("--replace-snapshot", action="store_true")
            p.add_argument("--corrected", action="store_true", help="apply all four report corrections")
        if name == "backfill":
            p.add_argument("--first", type=_date, required=True)
            p.add_argument("--last", type=_date, required=True)
        if name == "extract":
            p.add_argument("--end-date", type=_date, default=dt.date.today())
            p.add_argument("--months", type=int, default=3)
    args = parser.parse_args(argv)
    if args.command != "query" and args.jdbc_table and not args.jdbc_url:
        parser.error("--jdbc-table needs --jdbc-url")
    logging.basicConfig(level=logging.INFO)
    spark = build_session(checkpoint_dir=args.checkpoint_dir)
    source = None if args.command == "query" else _source(args)
    if args.command == "report":
        from cohortlens.plans.jobs import run_cohort_job

        options = ReportOptions().corrected() if args.corrected else ReportOptions()
        result = run_cohort_job(
            spark,
            source,
            args.out,
            args.as_of,
            options,
            latest_only=args.latest_period,
            replace_snapshot=args.replace_snapshot,
        )
        logging.info("rows written: %s", result.row_counts)
    elif args.command == "backfill":
        from cohortlens.plans.backfill import run_backfill

        run_backfill(spark, source, args.out, args.first, args.last)
    elif args.command == "extract":
        from cohortlens.plans.extract import run_new_merchant_extract

        run_new_merchant_extract(spark, source, args.out, args.end_date, args.months)
    else:
        from cohortlens import queries

        getattr(queries, args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

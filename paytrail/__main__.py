"""Command line: run one report over an upload folder and export every row.

    spark-submit --py-files paytrail.zip -m paytrail order_settlement s3://.../upload s3://.../out
    python -m paytrail --list
    python -m paytrail ingest <upload folder> <canonical root>
    python -m paytrail close <upload folder> <history root> --month "March 2026"
    python -m paytrail reconcile <upload folder> <history root> --month "March 2026"
    python -m paytrail close-files <folder with portal_files> <history root> --month "March 2026"

Reports are the ``(spark, folder)`` functions of ``paytrail.jobs``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _reports() -> list[str]:
    from paytrail import jobs

    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name in ("export", "ingest_uploads"):
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="paytrail", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="report name, or ingest, close, reconcile or close-files")
    parser.add_argument("folder", nargs="?", help="upload folder with the raw reports")
    parser.add_argument("out", nargs="?", help="output folder")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--month", help="the month to close or reconcile")
    parser.add_argument("--master", default=None, help="Spark master (defaults to the submit setting)")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(_reports()))
        return 0
    if not (args.report and args.folder and args.out):
        parser.error("report, folder and out are required")

    from paytrail import jobs
    from paytrail.session import build_session

    monthly = {"close": jobs.close_month, "reconcile": jobs.reconcile_month, "close-files": jobs.close_month_from_files}
    if args.report in monthly and not args.month:
        parser.error(f"{args.report} needs --month")

    spark = build_session(args.master)
    if args.report == "ingest":
        for name, path in jobs.ingest_uploads(spark, args.folder, args.out).items():
            print(f"{name}\t{path}")
    elif args.report in monthly:
        done = monthly[args.report](spark, args.folder, args.out, args.month)
        if args.report == "close":
            for row in done.collect():
                print(*row, sep="\t")
        else:
            for status, orders in sorted(done.groupBy("payment_status").count().collect()):
                print(status, orders, sep="\t")
    else:
        jobs.export(spark, args.folder, args.report, args.out, fmt=args.format)
        print(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

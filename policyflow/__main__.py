"""Command line: run the daily jobs or print a report.

    python -m policyflow transform --landing DIR --processed DIR
    python -m policyflow load --processed DIR --warehouse DIR --load-time "2026-03-11 07:30:00"
    python -m policyflow ingest --landing DIR --store DIR
    python -m policyflow day --landing DIR --store DIR --processed DIR --warehouse DIR
        --landing-time TIME --transform-time TIME --load-time TIME
    python -m policyflow report NAME --landing DIR

``--landing`` is a landing catalog folder (policy_rows, raw_lines and
landed_files as Parquet). The session comes from spark-submit or, when run
directly, from :func:`policyflow.session.build_session`.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime

from policyflow.plans import day, ingest, load, quality, reports, transform
from policyflow.session import build_session
from policyflow.sources import tables

def utc_time(text: str) -> datetime:
    """A time given as yyyy-MM-dd HH:mm:ss."""
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


REPORTS = {
    "avg_charges_by_region": reports.avg_charges_by_region,
    "region_charges_by_snapshot": reports.region_charges_by_snapshot,
    "charges_by_age_group_and_smoker": reports.charges_by_age_group_and_smoker,
    "charges_by_children": reports.charges_by_children,
    "bmi_category_mix_by_region": reports.bmi_category_mix_by_region,
    "risk_by_age_and_bmi_band": reports.risk_by_age_and_bmi_band,
    "approx_charges_quantiles_by_region": reports.approx_charges_quantiles_by_region,
    "approx_distinct_profiles": reports.approx_distinct_profiles,
    "validation_counts": transform.validation_counts,
    "validation_counts_by_snapshot": transform.validation_counts_by_snapshot,
    "upload_validation_counts": transform.upload_validation_counts,
    "snapshot_file_summary": quality.snapshot_file_summary,
    "incomplete_snapshots": quality.incomplete_snapshots,
    "late_snapshot_files": quality.late_snapshot_files,
    "expect_not_null": quality.expect_not_null,
    "expect_positive": quality.expect_positive,
    "expect_date_format": quality.expect_date_format,
    "expect_no_duplicates": quality.expect_no_duplicates,
    "duplicate_policy_records": quality.duplicate_policy_records,
    "untidy_text_profile": quality.untidy_text_profile,
    "region_spelling_variants": quality.region_spelling_variants,
    "book_changes_between_snapshots": quality.book_changes_between_snapshots,
    "post_load_report": load.post_load_report,
    "top_profiles_by_policy_count": load.top_profiles_by_policy_count,
    "check_foreign_keys": load.check_foreign_keys,
    "orphan_fact_count": load.orphan_fact_count,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="policyflow")
    sub = parser.add_subparsers(dest="command", required=True)
    t = sub.add_parser("transform", help="validate, enrich and write the latest raw snapshot")
    t.add_argument("--landing", required=True)
    t.add_argument("--processed", required=True)
    t.add_argument("--snapshot", help="raw snapshot folder; default: the latest in the listing")
    t.add_argument("--complete-only", action="store_true", help="only consider folders with a _SUCCESS marker")
    t.add_argument("--run-time", type=utc_time, help="UTC; default: an hour after the snapshot's name stamp")
    lo = sub.add_parser("load", help="load the newest processed snapshot into the warehouse")
    lo.add_argument("--processed", required=True)
    lo.add_argument("--warehouse", required=True)
    lo.add_argument("--load-time", type=utc_time, required=True, help="yyyy-MM-dd HH:mm:ss (UTC)")
    ig = sub.add_parser("ingest", help="land the newest partner upload as the next raw snapshot")
    ig.add_argument("--landing", required=True)
    ig.add_argument("--store", help="folder that holds the object store's buckets")
    ig.add_argument("--run-time", type=utc_time, help="UTC; default: a day after the latest snapshot")
    d = sub.add_parser("day", help="land the newest upload, transform the landed files and load them")
    for name in ("landing", "store", "processed", "warehouse"):
        d.add_argument(f"--{name}", required=True)
    for name in ("landing", "transform", "load"):
        d.add_argument(f"--{name}-time", type=utc_time, required=True, help="yyyy-MM-dd HH:mm:ss (UTC)")
    r = sub.add_parser("report", help="print a report")
    r.add_argument("name", choices=sorted(REPORTS))
    r.add_argument("--landing", required=True)
    r.add_argument("--rows", type=int, default=100, help="rows to print")
    r.add_argument("--output", help="new folder to write the whole report to, as CSV, instead of printing it")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session()
    if args.command == "transform":
        folder, counts = transform.transform_latest_snapshot(
            spark, args.landing, args.processed, args.snapshot, args.complete_only, args.run_time
        )
        print(folder, counts)
    elif args.command in ("load", "day"):
        if args.command == "load":
            failures, _ = load.run_load(spark, args.processed, args.warehouse, args.load_time)
        else:
            times = day.RunTimes(args.landing_time, args.transform_time, args.load_time)
            lines = tables.raw_lines(spark, args.landing)
            failures = day.run_day(lines, times, args.store, args.processed, args.warehouse)
        failed = failures.collect()
        for row in failed:
            print(row)
        return 1 if failed else 0
    elif args.command == "ingest":
        _, summary = ingest.run_ingest(spark, args.landing, args.run_time, args.store)
        print(summary)
    else:
        report = REPORTS[args.name](spark, args.landing)
        if args.output:
            report.write.option("header", True).csv(args.output)
        else:
            report.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())

"""Command line for running the jobs as submitted applications.

    python -m lakeshift bronze   --messages URI --logs URI --checkpoints URI [--continuous]
    python -m lakeshift silver   --logs URI --out URI [--continuous]
    python -m lakeshift current  --messages URI --out URI
    python -m lakeshift gold     --tables URI --summary URI
    python -m lakeshift summary --messages URI --out URI
    python -m lakeshift audit    --tables URI [--summary URI]
    python -m lakeshift check    --location URI

Locations are Hadoop URIs; ``s3a://`` credentials come from the standard
AWS environment variables (see :mod:`lakeshift.session`).  ``--kafka``
reads the table topics from a broker instead of message files.
"""

from __future__ import annotations

import argparse

from lakeshift.operators.marts import order_summary
from lakeshift.plans import audits, gold, refresh
from lakeshift.session import build_session
from lakeshift.sources.messages import stream_messages, stream_topic
from lakeshift.sources.keyed import read_current
from lakeshift.sources.storage import check_location
from lakeshift.spec import SHOP_TABLES
from lakeshift.streaming.bronze_stream import run_log_streams
from lakeshift.streaming.silver_stream import run_silver_stream


def _bronze(spark, args):
    def read(topics):
        if args.kafka:
            return stream_topic(spark, args.kafka, topics, args.max_per_trigger)
        return stream_messages(spark, args.messages, args.glob, args.max_per_trigger)

    def source(spec):
        return read(spec.topic())
    run_log_streams(spark, source, args.logs, args.checkpoints, bounded=not args.continuous)


def _silver(spark, args):
    paths = {s.name: f"{args.logs.rstrip('/')}/{s.name}" for s in SHOP_TABLES}
    tables = run_silver_stream(spark, paths, args.out, bounded=not args.continuous,
                               max_files_per_trigger=args.max_per_trigger)
    tables.live(spark).groupBy("table_name").count().show()


def _current(spark, args):
    refresh.silver_all_tables_job(spark, args.messages, args.out).groupBy("table_name").count().show()


def _gold(spark, args):
    tables = [read_current(spark, f"{args.tables.rstrip('/')}/{n}") for n in gold.SUMMARY_TABLES]
    print(gold.write_summary(order_summary(*tables), args.summary).count(), "summary rows")


def _summary(spark, args):
    print(refresh.order_summary_from_messages_job(spark, args.messages, args.out).count(), "summary rows")


def _audit(spark, args):
    tables = [(n, f"{args.tables.rstrip('/')}/{n}") for n in audits.AUDIT_TABLES]
    if args.summary:
        tables.append(("gold_order_summary", args.summary))
    audits.audit_tables(spark, tables).show(truncate=False)


def _check(spark, args):
    print(check_location(spark, args.location), "rows written and read back at", args.location)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="lakeshift")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("bronze", help="topic messages to per-table change logs (one stream per table)")
    p.add_argument("--messages", help="folder of message files")
    p.add_argument("--glob", help="file name filter within the message folder")
    p.add_argument("--kafka", help="bootstrap servers; read the table topics from the broker")
    p.add_argument("--logs", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--continuous", action="store_true", help="trigger every 10 seconds instead of a bounded run")
    p.add_argument("--max-per-trigger", type=int,
                   help="most broker offsets (or message files) per micro-batch")
    p.set_defaults(run=_bronze)
    p = sub.add_parser("silver", help="change logs to current-state tables (one stream)")
    p.add_argument("--logs", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--max-per-trigger", type=int, help="most log files per table per micro-batch")
    p.set_defaults(run=_silver)
    p = sub.add_parser("current", help="new messages to change logs and the six current-state tables")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_current)
    p = sub.add_parser("gold", help="rebuild the order summary from current-state tables")
    p.add_argument("--tables", required=True, help="folder holding orders, customers, payments, order_items")
    p.add_argument("--summary", required=True)
    p.set_defaults(run=_gold)
    p = sub.add_parser("summary", help="new messages to change logs, current tables and the order summary")
    p.add_argument("--messages", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_summary)
    p = sub.add_parser("audit", help="columns and row counts of the current-state tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--summary")
    p.set_defaults(run=_audit)
    p = sub.add_parser("check", help="write two rows to a location and read them back")
    p.add_argument("--location", required=True)
    p.set_defaults(run=_check)
    args = parser.parse_args(argv)
    spark = build_session(f"lakeshift-{args.command}")
    try:
        args.run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()

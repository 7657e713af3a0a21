"""Command line for the scheduled jobs.

    python -m fareline reports-to-files SALES.parquet OUT_FOLDER
    python -m fareline reports-to-db SALES.parquet --url jdbc:postgresql://host/db --user u
    python -m fareline export-to-db EXPORT_FOLDER --url jdbc:postgresql://host/db --user u [--format csv]
    python -m fareline ingest-export EXPORT_FOLDER OUT_FOLDER [--format csv]
    python -m fareline daily-stream LANDING SINK CHECKPOINT

On a cluster, ship the package with ``--py-files`` and run this file with
``spark-submit fareline/__main__.py <command> ...``.

The database password is read from the ``FARELINE_DB_PASSWORD`` environment
variable so it never appears in process listings.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from fareline.plans import jobs
from fareline.sources import export, files, jdbc, schemas
from fareline.streaming import streams


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fareline")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("reports-to-files", help="write the six reports as Parquet folders")
    p.add_argument("source")
    p.add_argument("target")
    p = sub.add_parser("reports-to-db", help="publish the six reports as database tables")
    p.add_argument("source")
    p.add_argument("--url", required=True)
    p.add_argument("--user", required=True)
    p = sub.add_parser("export-to-db", help="type the legacy text export and publish the six reports over it")
    p.add_argument("source")
    p.add_argument("--url", required=True)
    p.add_argument("--user", required=True)
    p.add_argument("--format", default="csv")
    p = sub.add_parser("ingest-export", help="type the legacy text export and store it as Parquet")
    p.add_argument("source")
    p.add_argument("target")
    p.add_argument("--format", default="csv")
    p = sub.add_parser("daily-stream", help="append closed daily totals of arriving sales files")
    p.add_argument("landing")
    p.add_argument("sink")
    p.add_argument("checkpoint")
    p.add_argument("--trigger", default=streams.DEFAULT_TRIGGER)
    p.add_argument("--layout", choices=["feed", "sales"], default="feed", help="column layout of arriving files")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fareline {args.command}").getOrCreate()
    if args.command == "reports-to-files":
        print(jobs.run_file_job(spark, args.source, args.target))
    elif args.command == "reports-to-db":
        db = jdbc.postgres(args.url, args.user, os.environ.get("FARELINE_DB_PASSWORD", ""))
        print(jobs.run_database_job(spark, args.source, db))
    elif args.command == "export-to-db":
        db = jdbc.postgres(args.url, args.user, os.environ.get("FARELINE_DB_PASSWORD", ""))
        print(jobs.run_export_backfill(spark, args.source, db, args.format))
    elif args.command == "ingest-export":
        schema = schemas.SALES_EXPORT if args.format in ("csv", "json") else None
        options = export.FILE_OPTIONS.get(args.format)
        export.ingest_export(files.read(spark, args.source, args.format, schema=schema, options=options), args.target)
    elif args.command == "daily-stream":
        schema = schemas.SALES_FEED if args.layout == "feed" else schemas.TICKET_SALES
        query = streams.start_period_totals(
            spark, args.landing, args.sink, args.checkpoint, schema=schema, trigger=args.trigger
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()

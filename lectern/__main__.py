"""Command line: run any job on a data folder.

    python -m lectern list
    python -m lectern run course_ranking /data/platform --show 20
    python -m lectern run keyword_counts /data/platform --output /out/keywords
    python -m lectern ingest-logs /data/platform /out/logs_parsed /out/logs_quarantine
    python -m lectern quarantine-views /data/platform /out/unscorable_views
    python -m lectern report-hours /data/arriving_view_records /out/hours --every "1 minute"

The data folder holds one ``<table>.parquet`` per table.  Without
``--master`` the session uses whatever spark-submit or the environment sets.
"""

from __future__ import annotations

import argparse
import sys


def _session(master: str | None):
    from lectern.session import build_session
    spark = build_session("lectern", master=master)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m lectern", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--output", help="write the result here as Parquet")
    ingest = sub.add_parser("ingest-logs", help="write parsed log rows and the quarantine")
    ingest.add_argument("data_dir")
    ingest.add_argument("parsed_path")
    ingest.add_argument("quarantine_path")
    quarantine = sub.add_parser("quarantine-views", help="write unscorable chapter views")
    quarantine.add_argument("data_dir")
    quarantine.add_argument("path")
    hours = sub.add_parser("report-hours", help="send trailing-hour viewing totals until stopped")
    hours.add_argument("records_path", help="folder in which Parquet files of view records arrive")
    hours.add_argument("folder", help="where reports and the job's progress are kept")
    hours.add_argument("--every", default="1 minute", help="time between looks for new records")
    hours.add_argument("--once", action="store_true", help="stop when all present records are read")
    args = parser.parse_args(argv)

    from lectern.jobs import JOBS, describe
    if args.command == "list":
        for name in JOBS:
            print(f"{name:32s} {describe(name)}")
        return 0
    spark = _session(args.master)
    if args.command == "run":
        if args.job not in JOBS:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        df = JOBS[args.job](spark, args.data_dir)
        if args.output:
            df.write.parquet(args.output)
        if args.show:
            df.show(args.show, truncate=False)
    elif args.command == "ingest-logs":
        from lectern.plans.logs import write_ingested_logs
        from lectern.sources.tables import read_table
        write_ingested_logs(read_table(spark, args.data_dir, "log_lines"),
                            args.parsed_path, args.quarantine_path)
    elif args.command == "quarantine-views":
        from lectern.plans.engagement import unscorable_views, write_quarantine
        write_quarantine(unscorable_views(spark, args.data_dir), args.path)
    elif args.command == "report-hours":
        from lectern.sources.schemas import VIEW_RECORDS
        from lectern.sources.streams import FILES_PER_BATCH, file_stream
        from lectern.streaming.hour_reports import start_hour_reports
        records = file_stream(spark, args.records_path, VIEW_RECORDS,
                              max_files_per_trigger=FILES_PER_BATCH)
        start_hour_reports(records, args.folder, processing_time=None if args.once else args.every,
                           available_now=args.once).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

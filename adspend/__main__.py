"""Command line: run the reporting jobs with spark-submit or ``python -m adspend``.

    python -m adspend batch   --tables /data/tables --out /shared/adspend/batch
    python -m adspend batch-folder --logs /data/adlog --registry /data/tables/seen_audiences.parquet \
        --out /shared/adspend/batch
    python -m adspend ingest  --tables /data/tables --out /shared/adspend/batch --max-files 100
    python -m adspend report  --tables /data/tables --out /shared/adspend/hourly
    python -m adspend stream-topics --servers host:9092 --topics adlog-events,adlog-events-replay \
        --registry /data/tables/seen_audiences.parquet --out /shared/adspend/stream
    python -m adspend stream-files --logs '/data/adlog/*/*/*/*' \
        --registry /data/tables/seen_audiences.parquet --out /shared/adspend/files
"""

from __future__ import annotations

import argparse

from .plans import jobs, reports
from .session import build_session
from .sources.margins import load_snapshot
from .sources.messages import decode_messages, read_topics
from .sources.text_log import read_text_log_stream
from .streaming import reports as stream_reports


def read_registries(spark, paths: str | None):
    """The union of registry tables (such as the old registry and other jobs' registry folders)."""
    if not paths:
        return None
    cols = ["kind", "AdvertisersID", "ADOrderID", "ADCreativeID", "Uuid", "batch_id"]
    tables = [spark.read.parquet(p).select(*cols) for p in paths.split(",")]
    base = tables[0]
    for t in tables[1:]:
        base = base.unionByName(t)
    return base


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adspend", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("batch", "ingest", "report"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder of <name>.parquet tables")
        p.add_argument("--out", required=True, help="output folder")
        if name == "ingest":
            p.add_argument("--max-files", type=int, default=1000, help="files per batch")
    p = sub.add_parser("batch-folder")
    p.add_argument("--logs", required=True, help="folder of text log files")
    p.add_argument("--margin-docs", help="Parquet path of fetched margin snapshots; spend is grossed up by one")
    p.add_argument("--snapshot-id", type=int, help="margin snapshot to use; default the latest fetched")
    p.add_argument("--registry", help="comma-separated Parquet paths of registries to read as seen keys")
    p.add_argument("--out", required=True, help="output folder")
    p.add_argument("--max-files", type=int, default=None, help="files per batch")
    for name in ("stream-topics", "stream-files"):
        p = sub.add_parser(name)
        p.add_argument("--registry", help="comma-separated Parquet paths of registries to read as seen keys")
        p.add_argument("--out", required=True, help="output and checkpoint folder")
        p.add_argument("--interval", default="60 seconds", help="micro-batch interval")
        p.add_argument("--margin-docs", help="Parquet path of fetched margin snapshots; spend is grossed up by one")
        p.add_argument("--snapshot-id", type=int, help="margin snapshot to use; default the latest fetched")
        if name == "stream-topics":
            p.add_argument("--servers", required=True)
            p.add_argument("--topics", required=True, help="comma-separated topic list")
        else:
            p.add_argument("--logs", required=True, help="folder or glob of arriving log files")
    args = parser.parse_args(argv)
    spark = build_session()

    margins = None
    if getattr(args, "margin_docs", None):
        margins = load_snapshot(spark, spark.read.parquet(args.margin_docs), args.snapshot_id)

    if args.command == "batch":
        jobs.batch_job(spark, args.tables, args.out)
    elif args.command == "batch-folder":
        while jobs.batch_job_over_folder(spark, args.logs, args.out, args.registry, args.max_files,
                                         margins) is not None:
            if args.max_files is None:
                break
    elif args.command == "ingest":
        jobs.ingest_incremental(spark, args.tables, args.out, args.max_files)
    elif args.command == "report":
        reports.hourly_report(spark, args.tables).write.mode("overwrite").parquet(args.out)
    else:
        base = read_registries(spark, args.registry)
        out = stream_reports.StreamOutputs(args.out)
        if args.command == "stream-topics":
            records = decode_messages(read_topics(spark, args.servers, args.topics))
            kind = stream_reports.MESSAGES
        else:
            records = read_text_log_stream(spark, args.logs)
            kind = stream_reports.LOG_FILES
        stream_reports.start_report_stream(spark, records, kind, out, base, interval=args.interval,
                                           margins=margins).awaitTermination()


if __name__ == "__main__":
    main()

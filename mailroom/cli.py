"""Command-line launcher for the batch job and the sender-activity stream.

Run with ``spark-submit`` (or ``python -m mailroom`` for a local session)::

    python -m mailroom batch MAIL_DIR PARQUET_OUT OVERALL_OUT SENDER_OUT [PARQUET_IN ...]
    python -m mailroom report overall|sender START END TARGET PARQUET_IN [PARQUET_IN ...]
    python -m mailroom stream WATCH OUTPUT CHECKPOINT [--late QUARANTINE LATE_CHECKPOINT]

``batch`` ingests MAIL_DIR into PARQUET_OUT, then writes both reports over
all dates of the PARQUET_IN tables (the new table counts only if listed).
``report`` writes one interval report for ``[START, END)``; ``-`` leaves a
bound open. ``stream`` runs the sender-activity stream (and optionally its
late-file quarantine) until stopped. Targets must not exist.

The batch job keeps its intermediate table under the shared folder named by
``spark.checkpoint.dir`` (pass ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from mailroom.plans import ingest, reports
from mailroom.session import build_session
from mailroom.streaming import activity


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailroom", description="E-mail archive analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)

    batch = sub.add_parser("batch", help="ingest a mail folder, then write both reports over all dates")
    batch.add_argument("mail_dir")
    batch.add_argument("parquet_out")
    batch.add_argument("overall_out")
    batch.add_argument("sender_out")
    batch.add_argument("parquet_in", nargs="*")

    report = sub.add_parser("report", help="write one interval report")
    report.add_argument("kind", choices=["overall", "sender"])
    report.add_argument("start")
    report.add_argument("end")
    report.add_argument("target")
    report.add_argument("parquet_in", nargs="+")

    stream = sub.add_parser("stream", help="run the sender-activity stream")
    stream.add_argument("watch")
    stream.add_argument("output")
    stream.add_argument("checkpoint")
    stream.add_argument("--late", nargs=2, metavar=("QUARANTINE", "LATE_CHECKPOINT"))
    stream.add_argument("--delay", default=activity.DEFAULT_DELAY)
    return parser


def _bound(value: str) -> str | None:
    return None if value == "-" else value


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "batch":
        mails = ingest.load_mail_folder(spark, args.mail_dir)
        reports.batch_mail_reports(spark, mails, args.parquet_out, args.parquet_in, args.overall_out, args.sender_out)
    elif args.command == "report":
        write = reports.write_overall_interval_report if args.kind == "overall" else reports.write_sender_interval_report
        write(spark, args.parquet_in, _bound(args.start), _bound(args.end), args.target)
    else:
        activity.start_sender_activity(spark, args.watch, args.output, args.checkpoint, args.delay)
        if args.late:
            activity.start_late_files(spark, args.watch, args.late[0], args.late[1], args.delay)
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()

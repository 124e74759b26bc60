"""Interval reports over stored mail tables, written as one-line JSON.

Each report is one aggregation job over the combined tables and one write:
the date filter reaches the Parquet scan, and the per-sender report gathers
its array inside the plan rather than on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.functions.text import batch_word_count
from mailroom.operators.aggregates import overall_averages, sender_averages
from mailroom.operators.metrics import DateBound, interval_filter, recipient_count
from mailroom.operators.normalize import TOP_LEVEL_FILES_SQL, parsed_mail_sql
from mailroom.schema import MAIL_COLUMNS, OVERALL_REPORT_SCHEMA, SENDER_REPORT_SCHEMA
from mailroom.session import require_absent, shared_root
from mailroom.sources.mail_tables import read_mail_tables, write_mail_table
from mailroom.sources.reports import read_json_report, write_json_array_report, write_json_report


def report_stamp(now: dt.datetime | None = None) -> str:
    """Local wall-clock time of the call as ``yyyy-MM-dd HH:mm:ss``."""
    return (now or dt.datetime.now()).strftime("%Y-%m-%d %H:%M:%S")


def overall_report(mails: DataFrame, stamp: str) -> DataFrame:
    """One row: stamp, average length and average recipient count (0.0 when no mail counts)."""
    averages = overall_averages(mails)
    return averages.select(
        F.lit(stamp).alias("timestamp"),
        F.coalesce(F.col("avgLength"), F.lit(0.0)).alias("avgLength"),
        F.coalesce(F.col("avgNoOfRecipients"), F.lit(0.0)).alias("avgNoOfRecipients"),
    )


def sender_entries(mails: DataFrame) -> DataFrame:
    """One report entry per sender: sender, avgNoOfRecipients, avgLength (correctly labelled)."""
    return sender_averages(mails).select("sender", "avgNoOfRecipients", "avgLength")


def write_overall_interval_report(
    spark: SparkSession,
    paths: Sequence[str],
    start: DateBound,
    end: DateBound,
    target: str,
    stamp: str | None = None,
) -> DataFrame:
    """Write the overall report of the tables at ``paths`` for ``[start, end)``; return it read back."""
    stamp = stamp or report_stamp()
    mails = interval_filter(read_mail_tables(spark, paths), start, end)
    write_json_report(overall_report(mails, stamp), target)
    return read_json_report(spark, target, OVERALL_REPORT_SCHEMA)


def write_sender_interval_report(
    spark: SparkSession,
    paths: Sequence[str],
    start: DateBound,
    end: DateBound,
    target: str,
    stamp: str | None = None,
) -> DataFrame:
    """Write the per-sender report of the tables at ``paths`` for ``[start, end)``; return it read back.

    The per-sender averages are aggregated in parallel and streamed into
    the report in sender order by one writer task.
    """
    stamp = stamp or report_stamp()
    mails = interval_filter(read_mail_tables(spark, paths), start, end)
    write_json_array_report(stamp, sender_entries(mails), "sender", "statistics", target)
    return read_json_report(spark, target, SENDER_REPORT_SCHEMA)


def _sender_sums(mails: DataFrame) -> DataFrame:
    length = batch_word_count(F.col("body"))
    rcpt = recipient_count(F.col("recipients"))
    return mails.groupBy(F.col("from").alias("sender")).agg(
        F.count(F.lit(1)).alias("mails"),
        F.sum(length).alias("len_sum"),
        F.count(length).alias("len_n"),
        F.sum(rcpt).alias("rcpt_sum"),
        F.count(rcpt).alias("rcpt_n"),
    )


def batch_mail_reports(
    spark: SparkSession,
    mails_in: DataFrame,
    ingest_target: str,
    report_paths: Sequence[str],
    overall_target: str,
    sender_target: str,
    stamp: str | None = None,
) -> DataFrame:
    """Ingest mails to Parquet, then write both reports over all dates of ``report_paths``.

    ``report_paths`` may name ``ingest_target``; the ingested table counts
    only if it is listed. Per-sender sums are computed once and checkpointed;
    both reports and the returned flat table derive from them. Nothing is
    written if a target exists or no checkpoint folder is set. Returns one
    ``overall`` row and one ``sender`` row per sender.
    """
    shared_root(spark)
    require_absent(spark, ingest_target, overall_target, sender_target)
    stamp = stamp or report_stamp()
    write_mail_table(mails_in.select(*MAIL_COLUMNS), ingest_target)
    mails = interval_filter(read_mail_tables(spark, report_paths))
    sums = _sender_sums(mails).checkpoint()

    def ratio(num: str, den: str) -> F.Column:
        return (F.col(num) / F.col(den)).cast("double")

    per_sender = sums.select(
        F.lit("sender").alias("scope"),
        "sender",
        F.col("mails").cast("bigint").alias("mails"),
        ratio("len_sum", "len_n").alias("avgLength"),
        ratio("rcpt_sum", "rcpt_n").alias("avgNoOfRecipients"),
    )
    totals = sums.agg(
        F.coalesce(F.sum("mails"), F.lit(0)).cast("bigint").alias("mails"),
        F.sum("len_sum").alias("len_sum"),
        F.sum("len_n").alias("len_n"),
        F.sum("rcpt_sum").alias("rcpt_sum"),
        F.sum("rcpt_n").alias("rcpt_n"),
    )
    overall = totals.select(
        F.lit("overall").alias("scope"),
        F.lit(None).cast("string").alias("sender"),
        "mails",
        F.coalesce(ratio("len_sum", "len_n"), F.lit(0.0)).alias("avgLength"),
        F.coalesce(ratio("rcpt_sum", "rcpt_n"), F.lit(0.0)).alias("avgNoOfRecipients"),
    )
    write_json_report(overall.select(F.lit(stamp).alias("timestamp"), "avgLength", "avgNoOfRecipients"), overall_target)
    write_json_array_report(
        stamp, per_sender.select("sender", "avgNoOfRecipients", "avgLength"), "sender", "statistics", sender_target
    )
    return overall.unionByName(per_sender)



# DuckDB statement of the batch job's flat result: the archive's top-level
# files as ingested, plus both stored tables, over every non-null date.
BATCH_MAIL_REPORTS_SQL = (
    "WITH "
    + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive")
    + """
, mails AS (
    SELECT date, "from", recipients, body FROM parsed
    UNION ALL SELECT date, "from", recipients, body FROM mail_store
    UNION ALL SELECT date, "from", recipients, body FROM mail_store_b
), measured AS (
    SELECT "from",
        CASE WHEN body IS NULL THEN NULL
             WHEN body = '' THEN 1
             WHEN rtrim(body, ' ') = '' THEN 0
             ELSE length(rtrim(body, ' ')) - length(replace(rtrim(body, ' '), ' ', '')) + 1
        END AS length,
        len(recipients) AS n_recipients
    FROM mails WHERE date IS NOT NULL
)
SELECT 'overall' AS scope, NULL::VARCHAR AS sender, count(*) AS mails,
       coalesce(avg(length), 0.0)::DOUBLE AS "avgLength", coalesce(avg(n_recipients), 0.0)::DOUBLE AS "avgNoOfRecipients"
FROM measured
UNION ALL
SELECT 'sender', "from", count(*), avg(length)::DOUBLE, avg(n_recipients)::DOUBLE
FROM measured GROUP BY "from"
"""
)

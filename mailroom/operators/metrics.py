"""Per-mail metrics over stored mail tables.

Every function here is a projection or a filter: no shuffle, and the date
filter is a plain column predicate that Catalyst pushes into the Parquet
scan (both bounds appear under ``PushedFilters``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.functions.text import batch_word_count

DateBound = dt.date | str | None


def interval_filter(mails: DataFrame, start: DateBound = None, end: DateBound = None) -> DataFrame:
    """Mails with ``start <= date < end``; a missing bound is open. Null dates never pass."""
    cond = F.col("date").isNotNull()
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(end).cast("date"))
    return mails.where(cond)


def recipient_count(recipients: F.Column) -> F.Column:
    """Number of recipient entries, null entries included; null for a null array."""
    return F.when(recipients.isNotNull(), F.size(recipients))


def with_length(mails: DataFrame) -> DataFrame:
    """Add ``length``, the body's word count as the batch reports count words."""
    return mails.withColumn("length", batch_word_count(F.col("body")))


def mail_metrics(mails: DataFrame) -> DataFrame:
    """Per-mail id, word count, recipient count and sender."""
    return mails.select(
        F.col("id").alias("email_id"),
        batch_word_count(F.col("body")).alias("email_length"),
        recipient_count(F.col("recipients")).alias("recipients_length"),
        F.col("from").alias("sender"),
    )


def mail_month(date: F.Column) -> F.Column:
    """First day of the date's calendar month."""
    return F.trunc(date, "month")


# Names under which the per-mail metrics are visible to Spark SQL.
EMAIL_VIEW = "email_view"
EMAIL_BY_SENDER_VIEW = "email_by_sender_view"

# The interval averages stated in Spark SQL over those views.
OVERALL_AVERAGES_QUERY = (
    "SELECT count(*) AS mails, avg(email_length) AS avgLength, avg(recipients_length) AS avgNoOfRecipients "
    f"FROM {EMAIL_VIEW}"
)
SENDER_AVERAGES_QUERY = (
    "SELECT sender, count(*) AS mails, avg(email_length) AS avgLength, "
    f"avg(recipients_length) AS avgNoOfRecipients FROM {EMAIL_BY_SENDER_VIEW} GROUP BY sender"
)


def register_metrics_views(mails: DataFrame) -> None:
    """Expose the mails' metrics to Spark SQL as session views.

    ``email_view`` has ``email_id, email_length, recipients_length``;
    ``email_by_sender_view`` adds ``sender``. The views are plans, not
    copies: queries over them are optimised together with the scan.
    """
    metrics = mail_metrics(mails)
    metrics.drop("sender").createOrReplaceTempView(EMAIL_VIEW)
    metrics.createOrReplaceTempView(EMAIL_BY_SENDER_VIEW)


def sender_averages_by_sql(spark: SparkSession, mails: DataFrame) -> DataFrame:
    """Per-sender averages of ``mails`` computed in Spark SQL over ``email_by_sender_view``."""
    register_metrics_views(mails)
    return spark.sql(SENDER_AVERAGES_QUERY)


def overall_averages_by_sql(spark: SparkSession, mails: DataFrame) -> DataFrame:
    """Overall averages of ``mails`` computed in Spark SQL over ``email_view``."""
    register_metrics_views(mails)
    return spark.sql(OVERALL_AVERAGES_QUERY)

"""Grouped statistics over stored mail tables.

All groupings use Spark's two-phase hash aggregation: each map task
combines its own rows per key before the shuffle, so a sender that writes a
large share of all mail costs one partial row per task, not one per mail.
The ``*_SQL`` constants state the same results in DuckDB SQL over the
tables ``mail_store`` and ``mail_store_b``; the tests compare against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.text import batch_word_count
from mailroom.operators.metrics import mail_month, recipient_count

# The union of both stored tables with per-mail length and recipient count.
STORED_MAILS_SQL = """
WITH mails AS (
    SELECT id, date, "from", recipients, subject, body FROM mail_store
    UNION ALL
    SELECT id, date, "from", recipients, subject, body FROM mail_store_b
), measured AS (
    SELECT *,
        CASE WHEN body IS NULL THEN NULL
             WHEN body = '' THEN 1
             WHEN rtrim(body, ' ') = '' THEN 0
             ELSE length(rtrim(body, ' ')) - length(replace(rtrim(body, ' '), ' ', '')) + 1
        END::INT AS length,
        len(recipients)::INT AS n_recipients
    FROM mails
)
"""


def sender_averages(mails: DataFrame) -> DataFrame:
    """Per sender: mail count, average length and average recipient count (nulls skipped)."""
    return mails.groupBy(F.col("from").alias("sender")).agg(
        F.count(F.lit(1)).alias("mails"),
        F.avg(batch_word_count(F.col("body"))).alias("avgLength"),
        F.avg(recipient_count(F.col("recipients"))).alias("avgNoOfRecipients"),
    )


SENDER_AVERAGES_SQL = (
    STORED_MAILS_SQL
    + """
SELECT "from" AS sender, count(*) AS mails, avg(length)::DOUBLE AS "avgLength",
       avg(n_recipients)::DOUBLE AS "avgNoOfRecipients"
FROM measured
WHERE date >= DATE '2001-04-01' AND date < DATE '2001-07-01'
GROUP BY "from"
"""
)


def overall_averages(mails: DataFrame) -> DataFrame:
    """One row: mail count, average length and average recipient count (null when empty)."""
    return mails.agg(
        F.count(F.lit(1)).alias("mails"),
        F.avg(batch_word_count(F.col("body"))).alias("avgLength"),
        F.avg(recipient_count(F.col("recipients"))).alias("avgNoOfRecipients"),
    )


def sender_monthly_report(mails: DataFrame) -> DataFrame:
    """Per sender and calendar month: mail count, average length and recipient count."""
    return (
        mails.where(F.col("date").isNotNull())
        .groupBy(F.col("from").alias("sender"), mail_month(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("mails"),
            F.avg(batch_word_count(F.col("body"))).alias("avgLength"),
            F.avg(recipient_count(F.col("recipients"))).alias("avgNoOfRecipients"),
        )
    )


SENDER_MONTHLY_REPORT_SQL = (
    STORED_MAILS_SQL
    + """
SELECT "from" AS sender, date_trunc('month', date)::DATE AS month, count(*) AS mails,
       avg(length)::DOUBLE AS "avgLength", avg(n_recipients)::DOUBLE AS "avgNoOfRecipients"
FROM measured
WHERE date IS NOT NULL
GROUP BY 1, 2
"""
)


def monthly_mail_volume(mails: DataFrame) -> DataFrame:
    """Per calendar month: mails, distinct non-empty senders and total words.

    Distinct senders are counted from a pre-aggregated (month, sender)
    table, so the shuffle is keyed on both and a busy month spreads over
    many tasks.
    """
    per_sender = (
        mails.where(F.col("date").isNotNull())
        .groupBy(mail_month(F.col("date")).alias("month"), F.col("from").alias("sender"))
        .agg(
            F.count(F.lit(1)).alias("mails"),
            F.sum(batch_word_count(F.col("body"))).alias("words"),
        )
    )
    real_sender = F.col("sender").isNotNull() & (F.col("sender") != F.lit(""))
    return per_sender.groupBy("month").agg(
        F.sum("mails").cast("bigint").alias("mails"),
        F.count(F.when(real_sender, F.lit(1))).cast("bigint").alias("senders"),
        F.coalesce(F.sum("words"), F.lit(0)).cast("bigint").alias("total_length"),
    )


MONTHLY_MAIL_VOLUME_SQL = (
    STORED_MAILS_SQL
    + """
SELECT date_trunc('month', date)::DATE AS month, count(*) AS mails,
       count(DISTINCT CASE WHEN "from" <> '' THEN "from" END) AS senders,
       coalesce(sum(length), 0)::BIGINT AS total_length
FROM measured
WHERE date IS NOT NULL
GROUP BY 1
"""
)


def recipient_count_histogram(mails: DataFrame) -> DataFrame:
    """How many mails have each recipient count; a null count is its own row."""
    return mails.groupBy(recipient_count(F.col("recipients")).alias("recipients_length")).agg(
        F.count(F.lit(1)).alias("mails")
    )


RECIPIENT_COUNT_HISTOGRAM_SQL = (
    STORED_MAILS_SQL
    + """
SELECT n_recipients AS recipients_length, count(*) AS mails
FROM measured
GROUP BY 1
"""
)


def sender_recipient_pairs(mails: DataFrame) -> DataFrame:
    """Occurrences of each (sender, recipient entry) pair; null senders and entries are left out."""
    entries = mails.where(F.col("from").isNotNull()).select(
        F.col("from").alias("sender"), F.explode("recipients").alias("recipient")
    )
    return (
        entries.where(F.col("recipient").isNotNull())
        .groupBy("sender", "recipient")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


SENDER_RECIPIENT_PAIRS_SQL = (
    STORED_MAILS_SQL
    + """
, entries AS (
    SELECT "from" AS sender, unnest(recipients) AS recipient
    FROM measured
    WHERE "from" IS NOT NULL
)
SELECT sender, recipient, count(*) AS occurrences
FROM entries
WHERE recipient IS NOT NULL
GROUP BY 1, 2
"""
)


MAIL_LENGTH_SQL = (
    STORED_MAILS_SQL
    + """
SELECT id, date, "from", recipients, subject, body, length FROM measured
"""
)

MAIL_METRICS_SQL = (
    STORED_MAILS_SQL
    + """
SELECT id AS email_id, length AS email_length, n_recipients AS recipients_length, "from" AS sender
FROM measured
"""
)

UNION_MAIL_TABLES_SQL = (
    STORED_MAILS_SQL
    + """
SELECT id, date, "from", recipients, subject, body FROM mails
"""
)

INTERVAL_FILTER_SQL = (
    STORED_MAILS_SQL
    + """
SELECT id, date, "from", recipients, subject, body FROM mails
WHERE date >= DATE '2001-04-01' AND date < DATE '2001-07-01'
"""
)


def sender_daily_activity(mails: DataFrame) -> DataFrame:
    """Per sender and mail date: mails and words (batch word count), null dates left out.

    The batch counterpart of the stream's per-sender activity, keyed on the
    mail's own date rather than its arrival time.
    """
    return (
        mails.where(F.col("date").isNotNull())
        .groupBy(F.col("from").alias("sender"), "date")
        .agg(
            F.count(F.lit(1)).alias("mails"),
            F.sum(batch_word_count(F.col("body"))).cast("bigint").alias("words"),
        )
    )


SENDER_DAILY_ACTIVITY_SQL = (
    STORED_MAILS_SQL
    + """
SELECT "from" AS sender, date, count(*) AS mails, sum(length)::BIGINT AS words
FROM measured WHERE date IS NOT NULL GROUP BY 1, 2
"""
)


def repeated_mails(mails: DataFrame) -> DataFrame:
    """Mail records stored more than once, identical in all six columns, with the number of copies.

    Rows are compared by the SHA-256 digest of their JSON rendering, so the
    shuffle carries 32-byte digests and counts (partially aggregated), not
    bodies; the descriptive columns of a group are taken from one of its rows.
    """
    columns = ["id", "date", "from", "recipients", "subject", "body"]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])).cast("binary"), 256)
    grouped = mails.groupBy(digest.alias("digest")).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"),
        F.first(F.struct("id", "date", "from", "subject")).alias("mail"),
    )
    return grouped.where(F.col("copies") > 1).select("mail.id", "mail.date", "mail.from", "mail.subject", "copies")


REPEATED_MAILS_SQL = (
    STORED_MAILS_SQL
    + """
SELECT id, date, "from", subject, count(*)::BIGINT AS copies
FROM mails GROUP BY id, date, "from", recipients, subject, body HAVING count(*) > 1
"""
)

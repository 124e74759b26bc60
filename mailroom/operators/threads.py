"""Conversation threads: mails grouped by their subject without reply and forward prefixes.

A thread key is the subject with any run of leading ``Re:``, ``Fw:`` and
``Fwd:`` prefixes removed (in any letter case, each followed by optional
blanks), then stripped of surrounding blanks. Mails with an empty or null
key are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailroom.operators.aggregates import STORED_MAILS_SQL

# Leading reply and forward prefixes, repeated, in any letter case.
_PREFIXES = r"^(?i)(\s*(re|fw|fwd)\s*:)+"


def thread_key(subject: Column) -> Column:
    """The subject without leading ``Re:``/``Fw:``/``Fwd:`` prefixes and surrounding blanks."""
    return F.trim(F.regexp_replace(subject, _PREFIXES, ""))


def subject_threads(mails: DataFrame) -> DataFrame:
    """Per thread: mails, distinct non-empty senders and the first and last mail date.

    Senders are counted from a (thread, sender) pre-aggregate, so the
    shuffle is keyed on both and a long thread spreads over many tasks.
    """
    keyed = mails.select(thread_key(F.col("subject")).alias("thread"), F.col("from").alias("sender"), "date")
    per_sender = (
        keyed.where(F.col("thread").isNotNull() & (F.col("thread") != F.lit("")))
        .groupBy("thread", "sender")
        .agg(F.count(F.lit(1)).alias("mails"), F.min("date").alias("first"), F.max("date").alias("last"))
    )
    real_sender = F.col("sender").isNotNull() & (F.col("sender") != F.lit(""))
    return per_sender.groupBy("thread").agg(
        F.sum("mails").cast("bigint").alias("mails"),
        F.count(F.when(real_sender, F.lit(1))).cast("bigint").alias("senders"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


SUBJECT_THREADS_SQL = (
    STORED_MAILS_SQL
    + r"""
, keyed AS (
    SELECT trim(regexp_replace(subject, '^(?i)(\s*(re|fw|fwd)\s*:)+', '')) AS thread, "from", date FROM mails
)
SELECT thread, count(*)::BIGINT AS mails,
       count(DISTINCT CASE WHEN "from" <> '' THEN "from" END)::BIGINT AS senders,
       min(date) AS first_date, max(date) AS last_date
FROM keyed WHERE thread IS NOT NULL AND thread <> '' GROUP BY thread
"""
)

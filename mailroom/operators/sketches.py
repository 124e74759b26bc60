"""Approximate statistics whose shuffle stays small at any data size.

* Distinct senders per month use HyperLogLog++ (``approx_count_distinct``).
* Length quantiles per month use Spark's mergeable quantile summaries
  (``percentile_approx``), which return values that occur in the data.
* Frequent words use Spark's mergeable frequent-items summary
  (``approx_top_k``), which keeps at most ``capacity`` counters per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.text import batch_word_count, body_words
from mailroom.operators.metrics import mail_month


def distinct_senders_approx(mails: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: exact mail count and estimated distinct non-empty senders."""
    sender = F.when(F.col("from") != F.lit(""), F.col("from"))
    return (
        mails.where(F.col("date").isNotNull())
        .groupBy(mail_month(F.col("date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("mails"),
            F.approx_count_distinct(sender, rsd).cast("double").alias("approx_senders"),
        )
    )


def length_quantiles_approx(mails: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per calendar month: count of mails with a length and its approximate p50, p90, p99."""
    length = batch_word_count(F.col("body"))
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    per_month = (
        mails.where(F.col("date").isNotNull() & length.isNotNull())
        .groupBy(mail_month(F.col("date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("mails"), q.alias("q"))
    )
    return per_month.select(
        "month",
        "mails",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def frequent_words_approx(mails: DataFrame, k: int = 20, capacity: int = 10000) -> DataFrame:
    """The k words with the largest estimated occurrences, with the estimates."""
    words = mails.select(F.explode(body_words(F.col("body"))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {capacity})").alias("top"))
    return top.select(F.inline("top").alias("word", "est_occurrences")).orderBy(F.desc("est_occurrences"), "word")

"""Rankings: top senders and most used words, overall and per group.

Counts are computed with partially aggregated ``groupBy``s. Rankings use
``row_number`` filtered to the first k rows, which Spark plans as a
``WindowGroupLimit``: every task keeps only its k best rows per group before
the shuffle, so even a group holding a third of all rows sends at most k rows
per task to the final ranking. Ties are broken by the name in ascending
code-point order (Spark compares strings as UTF-8 bytes, which is the same
order).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailroom.functions.text import batch_word_count, body_words
from mailroom.operators.aggregates import STORED_MAILS_SQL


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name_col: str,
    k: int,
) -> DataFrame:
    """The k rows with the largest ``value_col`` per group, ranked 1..k (ties by name)."""
    order: list[Column] = [F.col(value_col).desc_nulls_last(), F.col(name_col).asc()]
    window = Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(window).cast("int"))
    return ranked.where(F.col("rank") <= k)


def ranked_names(ranked: DataFrame, group_cols: Sequence[str], name_col: str, alias: str) -> DataFrame:
    """Collect the ranked names of each group into an array in rank order (at most k each)."""
    return ranked.groupBy(*group_cols).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("rank"), F.col(name_col).alias("name")))),
            lambda e: e["name"],
        ).alias(alias)
    )


def _real_senders(mails: DataFrame) -> DataFrame:
    return mails.where(F.col("from").isNotNull() & (F.col("from") != F.lit("")))


def sender_mail_counts(mails: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mails per sender (null and ``''`` are not senders)."""
    return (
        _real_senders(mails)
        .groupBy(*group_cols, F.col("from").alias("sender"))
        .agg(F.count(F.lit(1)).alias("mail_count"))
    )


def sender_word_totals(mails: DataFrame, group_cols: Sequence[str] = (), length: Column | None = None) -> DataFrame:
    """Sum of word counts per sender (null and ``''`` are not senders)."""
    words = batch_word_count(F.col("body")) if length is None else length
    return (
        _real_senders(mails)
        .groupBy(*group_cols, F.col("from").alias("sender"))
        .agg(F.coalesce(F.sum(words), F.lit(0)).cast("bigint").alias("total_length"))
    )


def word_counts(mails: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each lower-cased body word."""
    words = mails.select(*group_cols, F.explode(body_words(F.col("body"))).alias("word"))
    return words.groupBy(*group_cols, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def top_senders_by_mails(mails: DataFrame, k: int = 5) -> DataFrame:
    ranked = rank_rows(sender_mail_counts(mails), [], "mail_count", "sender", k)
    return ranked.select("rank", "sender", "mail_count")


def top_senders_by_words(mails: DataFrame, k: int = 5) -> DataFrame:
    ranked = rank_rows(sender_word_totals(mails), [], "total_length", "sender", k)
    return ranked.select("rank", "sender", "total_length")


def most_used_words(mails: DataFrame, k: int = 5) -> DataFrame:
    ranked = rank_rows(word_counts(mails), [], "occurrences", "word", k)
    return ranked.select("rank", "word", "occurrences")


def top_statistics(
    mails: DataFrame,
    group_col: str = "date",
    k: int = 5,
    length: Column | None = None,
) -> DataFrame:
    """Per value of ``group_col``: top k senders by mails and by words, and the k most used words.

    Every non-null group value with a mail gets a row; a group without
    senders or words gets empty arrays.
    """
    dated = mails.where(F.col(group_col).isNotNull())
    keys = [group_col]
    # One aggregation per (group, sender), null and '' included, gives the
    # group list and both sender rankings. It holds one row per sender of a
    # group, however many mails a sender wrote.
    words_per_mail = batch_word_count(F.col("body")) if length is None else length
    per_sender = dated.groupBy(group_col, F.col("from").alias("sender")).agg(
        F.count(F.lit(1)).alias("mail_count"),
        F.coalesce(F.sum(words_per_mail), F.lit(0)).cast("bigint").alias("total_length"),
    )
    real = F.col("sender").isNotNull() & (F.col("sender") != F.lit(""))
    measures = F.array(
        F.struct(F.lit("mails").alias("kind"), F.col("mail_count").alias("value")),
        F.struct(F.lit("words").alias("kind"), F.col("total_length").alias("value")),
    )
    measured = per_sender.where(real).select(group_col, "sender", F.inline(measures))
    top = rank_rows(measured, [group_col, "kind"], "value", "sender", k)

    def top_names(kind: str) -> Column:
        entry = F.struct("rank", F.col("sender").alias("name"))
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == kind, entry))), lambda e: e["name"])

    senders = top.groupBy(group_col).agg(
        top_names("mails").alias("topFiveSendersByMails"),
        top_names("words").alias("topFiveSendersByWord"),
    )
    words = ranked_names(
        rank_rows(word_counts(dated, keys), keys, "occurrences", "word", k),
        keys,
        "word",
        "mostUsedWords",
    )
    empty = F.array().cast("array<string>")
    groups = per_sender.select(group_col).distinct()
    return groups.join(senders, keys, "left").join(words, keys, "left").select(
        F.col(group_col).alias("timestamp"),
        F.coalesce("topFiveSendersByMails", empty).alias("topFiveSendersByMails"),
        F.coalesce("topFiveSendersByWord", empty).alias("topFiveSendersByWord"),
        F.coalesce("mostUsedWords", empty).alias("mostUsedWords"),
    )


# DuckDB statements of the same rankings over ``mail_store`` and ``mail_store_b``.
_RANKING_BASE_SQL = (
    STORED_MAILS_SQL
    + r""", senders AS (
    SELECT * FROM measured WHERE "from" IS NOT NULL AND "from" <> ''
), words AS (
    SELECT date, unnest(list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\x0B]+'), lambda w: w <> '')) AS word
    FROM measured WHERE body IS NOT NULL
)
"""
)

TOP_SENDERS_BY_MAILS_SQL = (
    _RANKING_BASE_SQL
    + """
SELECT row_number() OVER (ORDER BY mail_count DESC, sender)::INT AS rank, sender, mail_count
FROM (SELECT "from" AS sender, count(*) AS mail_count FROM senders GROUP BY 1)
QUALIFY rank <= 5
"""
)

TOP_SENDERS_BY_WORDS_SQL = (
    _RANKING_BASE_SQL
    + """
SELECT row_number() OVER (ORDER BY total_length DESC, sender)::INT AS rank, sender, total_length
FROM (SELECT "from" AS sender, coalesce(sum(length), 0)::BIGINT AS total_length FROM senders GROUP BY 1)
QUALIFY rank <= 5
"""
)

MOST_USED_WORDS_SQL = (
    _RANKING_BASE_SQL
    + """
SELECT row_number() OVER (ORDER BY occurrences DESC, word)::INT AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM words GROUP BY 1)
QUALIFY rank <= 5
"""
)

TOP_STATISTICS_SQL = (
    _RANKING_BASE_SQL
    + """
, by_mails AS (
    SELECT date, list(sender ORDER BY rn) AS names FROM (
        SELECT date, "from" AS sender, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, "from") AS rn
        FROM senders WHERE date IS NOT NULL GROUP BY date, "from") WHERE rn <= 5 GROUP BY date
), by_words AS (
    SELECT date, list(sender ORDER BY rn) AS names FROM (
        SELECT date, "from" AS sender,
               row_number() OVER (PARTITION BY date ORDER BY coalesce(sum(length), 0) DESC, "from") AS rn
        FROM senders WHERE date IS NOT NULL GROUP BY date, "from") WHERE rn <= 5 GROUP BY date
), top_words AS (
    SELECT date, list(word ORDER BY rn) AS names FROM (
        SELECT date, word, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, word) AS rn
        FROM words WHERE date IS NOT NULL GROUP BY date, word) WHERE rn <= 5 GROUP BY date
), dates AS (SELECT DISTINCT date FROM measured WHERE date IS NOT NULL)
SELECT d.date AS timestamp,
       coalesce(m.names, []::VARCHAR[]) AS "topFiveSendersByMails",
       coalesce(w.names, []::VARCHAR[]) AS "topFiveSendersByWord",
       coalesce(t.names, []::VARCHAR[]) AS "mostUsedWords"
FROM dates d LEFT JOIN by_mails m USING (date) LEFT JOIN by_words w USING (date) LEFT JOIN top_words t USING (date)
"""
)

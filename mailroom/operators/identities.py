"""Sender identities: the spellings of one sender counted together.

Stored tables keep the sender exactly as written, so one person appears
under several spellings (case, blanks, display-name form, Unicode form).
The identity report groups spellings by their sender key
(:func:`mailroom.functions.addresses.sender_key`).

Mails are first counted per exact spelling, a partially aggregated shuffle
that absorbs a sender writing a large share of all mail. The key, whose
Unicode step runs in Python, is then computed once per distinct spelling
rather than once per mail, and a second small aggregation groups the
spellings by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.addresses import ADDRESS_PATTERN, SENDER_KEY_SQL, address_key, address_tokens, sender_key
from mailroom.operators.aggregates import STORED_MAILS_SQL


def sender_identities(mails: DataFrame) -> DataFrame:
    """Per sender key: mails, distinct spellings and the most used spelling (ties: smallest).

    Null and blank senders are left out.
    """
    spellings = (
        mails.where(F.col("from").isNotNull())
        .groupBy(F.col("from").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("mails"))
    )
    keyed = spellings.withColumn("sender_key", sender_key(F.col("spelling"))).where(F.col("sender_key") != F.lit(""))
    return keyed.groupBy("sender_key").agg(
        F.sum("mails").cast("bigint").alias("mails"),
        F.count(F.lit(1)).cast("bigint").alias("spellings"),
        F.min(F.struct((-F.col("mails")).alias("rank"), F.col("spelling").alias("spelling")))["spelling"].alias(
            "main_spelling"
        ),
    )


# DuckDB statement of the same report over ``mail_store`` and ``mail_store_b``.
SENDER_IDENTITIES_SQL = (
    STORED_MAILS_SQL
    + """, spellings AS (
    SELECT "from" AS spelling, count(*) AS mails FROM mails WHERE "from" IS NOT NULL GROUP BY 1
), keyed AS (
    SELECT spelling, mails, """
    + SENDER_KEY_SQL.format(col="spelling")
    + """ AS sender_key FROM spellings
)
SELECT sender_key, sum(mails)::BIGINT AS mails, count(*)::BIGINT AS spellings,
       first(spelling ORDER BY mails DESC, spelling) AS main_spelling
FROM keyed WHERE sender_key <> '' GROUP BY sender_key
"""
)


def recipient_reach(mails: DataFrame) -> DataFrame:
    """Per sender (exact ``from``, null and ``''`` left out): distinct recipient addresses and mentions.

    Recipient entries are free text, often several addresses or display
    names; every address written in an entry counts, compared in Unicode
    normal form C and lower case. ``mentions`` counts every occurrence.
    Senders whose entries hold no address are absent.

    Occurrences are first counted per (sender, address as written) with
    partial aggregation; the Unicode step then runs once per such pair, and
    two small aggregations finish the distinct count.
    """
    real = F.col("from").isNotNull() & (F.col("from") != F.lit(""))
    entries = mails.where(real).select(F.col("from").alias("sender"), F.explode("recipients").alias("entry"))
    written = entries.select("sender", F.explode(address_tokens(F.col("entry"))).alias("written"))
    per_written = written.groupBy("sender", "written").agg(F.count(F.lit(1)).alias("n"))
    per_address = per_written.groupBy("sender", address_key(F.col("written")).alias("address")).agg(
        F.sum("n").alias("n")
    )
    return per_address.groupBy("sender").agg(
        F.count(F.lit(1)).cast("bigint").alias("addresses"), F.sum("n").cast("bigint").alias("mentions")
    )


RECIPIENT_REACH_SQL = (
    STORED_MAILS_SQL
    + """, entries AS (
    SELECT "from" AS sender, unnest(recipients) AS entry FROM mails WHERE "from" IS NOT NULL AND "from" <> ''
), written AS (
    SELECT sender, unnest(regexp_extract_all(entry, '"""
    + ADDRESS_PATTERN.replace("'", "''")
    + """', 0)) AS written FROM entries WHERE entry IS NOT NULL
)
SELECT sender, count(DISTINCT lower(nfc_normalize(written)))::BIGINT AS addresses, count(*)::BIGINT AS mentions
FROM written GROUP BY sender
"""
)

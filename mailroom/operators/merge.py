"""Overlapping mail tables merged into one that holds every mail once."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.schema import MAIL_COLUMNS
from mailroom.sources.mail_tables import as_mail_table

# Line ends and blanks after a body differ between producers and do not count.
_BODY_END = " \t\r\n"


def merge_mails(tables: Sequence[DataFrame]) -> DataFrame:
    """One row per mail of all tables, with the number of ``copies`` merged into it.

    Rows with one id and one body are copies of a mail. Without an id (-1)
    or a body, only rows equal in every column are. The copy with the fewest
    nulls is kept unchanged; ties go to the earlier table, then to the
    smallest values. Bodies are compared by their SHA-256 digest, so each
    crosses the network once, and every task first merges its own copies.
    """
    numbered = [as_mail_table(table).withColumn("table", F.lit(number)) for number, table in enumerate(tables)]
    rows = reduce(DataFrame.unionByName, numbered)
    identified = (F.col("id") != -1) & F.col("body").isNotNull()
    text = F.when(identified, F.rtrim(F.col("body"), F.lit(_BODY_END))).otherwise(F.to_json(F.struct(*MAIL_COLUMNS)))
    nulls = sum(F.col(name).isNull().cast("int") for name in MAIL_COLUMNS)
    # Compared from left to right, nulls first.
    order = F.struct(nulls.alias("nulls"), "table", "date", "from", "subject", "body", "recipients", "id")
    merged = rows.groupBy("id", F.coalesce(identified, F.lit(False)).alias("identified"), F.sha2(text, 256).alias("text")).agg(
        F.min(order).alias("mail"), F.count(F.lit(1)).alias("copies")
    )
    return merged.select(*[F.col(f"mail.{name}").alias(name) for name in MAIL_COLUMNS], "copies")


# DuckDB statement of the same merge of ``mail_store`` and ``mail_store_b``.
MERGE_MAILS_SQL = r"""
WITH mails AS (
    SELECT 0 AS source, id, date, "from", recipients, subject, body FROM mail_store
    UNION ALL
    SELECT 1, id, date, "from", recipients, subject, body FROM mail_store_b
), keyed AS (
    SELECT *, CASE WHEN id <> -1 AND body IS NOT NULL THEN regexp_replace(body, '[ \t\r\n]+$', '') END AS text,
           CASE WHEN id = -1 OR body IS NULL THEN {'d': date, 'f': "from", 'r': recipients, 's': subject, 'b': body} END AS whole,
           (date IS NULL)::INT + ("from" IS NULL)::INT + (recipients IS NULL)::INT + (subject IS NULL)::INT
           + (body IS NULL)::INT AS nulls
    FROM mails
)
SELECT id, date, "from", recipients, subject, body, count(*) OVER same AS copies
FROM keyed
WINDOW same AS (PARTITION BY id, text, whole)
QUALIFY row_number() OVER (PARTITION BY id, text, whole ORDER BY nulls, source, date NULLS FIRST, "from" NULLS FIRST,
                           subject NULLS FIRST, body NULLS FIRST, recipients NULLS FIRST) = 1
"""

"""Monthly mail summaries that are stored once and added up to any larger report.

A summary row holds sums and counts, which add up exactly, and a sketch of
the senders, which merges: a sender of two months counts once in their year.
New mails are summarised on their own and their rows added to the table;
the mails behind earlier rows are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.operators.aggregates import STORED_MAILS_SQL
from mailroom.operators.metrics import recipient_count, with_length


def monthly_summaries(mails: DataFrame) -> DataFrame:
    """A summary row per sender domain and month; undated mails are left out, and no address gives domain ``''``."""
    dated = with_length(mails.where(F.col("date").isNotNull()))
    address = F.try_element_at(mail_addresses(F.col("from")), F.lit(1))
    measured = dated.select(
        F.coalesce(F.substring_index(address, "@", -1), F.lit("")).alias("domain"),
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        "length",
        recipient_count(F.col("recipients")).alias("recipients"),
        F.when(F.col("from") != F.lit(""), F.col("from")).alias("sender"),
    )
    return measured.groupBy("domain", "year", "month").agg(
        F.count(F.lit(1)).alias("mails"),
        F.sum("length").alias("length_sum"),
        F.count("length").alias("length_count"),
        F.sum("recipients").alias("recipients_sum"),
        F.count("recipients").alias("recipients_count"),
        F.hll_sketch_agg("sender").alias("senders"),
    )


def add_to_summaries(mails: DataFrame, target: str) -> None:
    """Add the summaries of further mails to the table at ``target``, without reading those of earlier ones."""
    monthly_summaries(mails).write.mode("append").parquet(target)


def summary_report(summaries: DataFrame) -> DataFrame:
    """Mails, averages and about how many senders there are, for every domain and month and for all that they add up to.

    A null ``domain``, ``year`` or ``month`` stands for all of them. Averages
    are null where no mail has the value.
    """
    by_domain = [["domain", "year", "month"], ["domain", "year"], ["domain"]]
    overall = [["year", "month"], ["year"], []]
    sets = [[F.col(name) for name in names] for names in by_domain + overall]
    added = summaries.groupingSets(sets, "domain", "year", "month").agg(
        F.sum("mails").alias("mails"),
        F.try_divide(F.sum("length_sum"), F.sum("length_count")).alias("avgLength"),
        F.try_divide(F.sum("recipients_sum"), F.sum("recipients_count")).alias("avgNoOfRecipients"),
        F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("senders"),
    )
    # Without any mail there is nothing to report, not even a total.
    return added.where(F.col("mails").isNotNull())


# DuckDB statement of the report with exact numbers of senders.
SUMMARY_REPORT_SQL = (
    STORED_MAILS_SQL
    + f""", dated AS (
    SELECT coalesce(string_split(({MAIL_ADDRESSES_SQL.format(text='"from"')})[1], '@')[2], '') AS domain,
           year(date)::INT AS year, month(date)::INT AS month, length, n_recipients, nullif("from", '') AS sender
    FROM measured WHERE date IS NOT NULL
)
SELECT domain, year, month, count(*) AS mails, avg(length) AS "avgLength", avg(n_recipients) AS "avgNoOfRecipients",
       count(DISTINCT sender) AS senders
FROM dated GROUP BY GROUPING SETS ((domain, year, month), (domain, year), (domain), (year, month), (year), ())
"""
)

"""Ready-made jobs over a warehouse folder of mail tables.

A warehouse folder holds the project's tables as ``<name>.parquet``:

* ``mail_files`` - an archive folder packed as a listing table
  (``path`` relative to the folder, ``modified_at``, ``content``);
* ``mail_store`` and ``mail_store_b`` - stored mail tables from two producers;
* ``stream_files`` - mail files that landed in a watched folder
  (``path``, ``batch_no``, ``landed_at``, ``content``).

Each job takes ``(spark, warehouse)`` and returns a DataFrame; jobs that
also write outputs put them in fresh folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.functions.dates import archive_date, stream_date
from mailroom.functions.text import batch_word_count
from mailroom.operators import (
    aggregates,
    communities,
    contacts,
    conversations,
    identities,
    mailboxes,
    merge,
    own_headers,
    profiling,
    quotes,
    recipient_groups,
    search,
    sketches,
    summaries,
    threads,
    topk,
)
from mailroom.operators.metrics import interval_filter, mail_metrics, sender_averages_by_sql, with_length
from mailroom.operators.normalize import (
    header_table,
    mail_body,
    mail_date,
    mail_date_value,
    mail_recipients,
    mail_sender,
    mail_subject,
    normalize_mails,
)
from mailroom.plans import ingest, reports
from mailroom.session import new_work_dir
from mailroom.sources.mail_folder import skipped_files, top_level_files
from mailroom.sources.mail_tables import read_mail_tables

STORED_TABLES = ("mail_store", "mail_store_b")

# The calendar intervals the standard reports cover.
FIRST_HALF_2001 = ("2001-01-01", "2001-07-01")
SECOND_QUARTER_2001 = ("2001-04-01", "2001-07-01")

# What the standing search of the archive looks for.
SEARCH_PHRASES = ("gas price", "contract review", "power deal meeting")


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def archive_listing(spark: SparkSession, warehouse: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse, "mail_files"))


def stored_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_mail_tables(spark, [table_path(warehouse, t) for t in STORED_TABLES])


# Raw archive text -------------------------------------------------------------


def archive_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every archive file normalised to a mail record, keyed by path."""
    return normalize_mails(archive_listing(spark, warehouse), archive_date, keep=("path",))


def archive_headers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every header line of every archive file, with its position."""
    return header_table(archive_listing(spark, warehouse))


def archive_senders_subjects(spark: SparkSession, warehouse: str) -> DataFrame:
    content = F.col("content")
    return archive_listing(spark, warehouse).select(
        "path", mail_sender(content).alias("from"), mail_subject(content).alias("subject")
    )


def archive_recipients(spark: SparkSession, warehouse: str) -> DataFrame:
    rcpt = archive_listing(spark, warehouse).select("path", mail_recipients(F.col("content")).alias("recipients"))
    return rcpt.withColumn("recipients_length", F.size("recipients"))


def archive_bodies(spark: SparkSession, warehouse: str) -> DataFrame:
    bodies = archive_listing(spark, warehouse).select("path", mail_body(F.col("content")).alias("body"))
    return bodies.withColumn("length", batch_word_count(F.col("body")))


def archive_message_ids(spark: SparkSession, warehouse: str) -> DataFrame:
    return profiling.message_ids(archive_listing(spark, warehouse))


def archive_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    content = F.col("content")
    return archive_listing(spark, warehouse).select(
        "path",
        mail_date_value(content, archive_date).alias("date_value"),
        mail_date(content, archive_date).alias("date"),
    )


def streamed_dates(spark: SparkSession, warehouse: str) -> DataFrame:
    """Date of every landed stream file, read in the stream dialect."""
    content = F.col("content")
    return spark.read.parquet(table_path(warehouse, "stream_files")).select(
        "path",
        mail_date_value(content, stream_date).alias("date_value"),
        mail_date(content, stream_date).alias("date"),
    )


def archive_header_key_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    return profiling.header_key_counts(archive_listing(spark, warehouse))


def archive_id_collisions(spark: SparkSession, warehouse: str) -> DataFrame:
    return profiling.id_collisions(top_level_files(archive_listing(spark, warehouse)))


def archive_repeated_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Top-level archive files that repeat an earlier file's content."""
    return profiling.repeated_files(top_level_files(archive_listing(spark, warehouse)))


def archive_skipped_files(spark: SparkSession, warehouse: str) -> DataFrame:
    return skipped_files(archive_listing(spark, warehouse))


def archive_undated_quarantine(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the archive listing and return the quarantine of undated files written beside it."""
    return ingest.ingest_mail_listing(spark, archive_listing(spark, warehouse), new_work_dir(spark, "ingested"))


def archive_strict_ingest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the archive strictly; return the Date lines that stopped it, none if the table was stored."""
    listing = archive_listing(spark, warehouse)
    with suppress(ingest.UnreadableDates):
        ingest.strict_ingest_mail_listing(spark, listing, new_work_dir(spark, "strictly-ingested"))
    return ingest.unreadable_date_lines(listing)


def archive_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split the archive into accepted mails and a quarantine; return each file's verdict."""
    return ingest.validate_mail_listing(
        spark,
        archive_listing(spark, warehouse),
        new_work_dir(spark, "accepted"),
        new_work_dir(spark, "quarantine"),
    )


def archive_ingested_by_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest the archive in one run per day, each adding the files that are new; return the stored table."""
    return ingest.ingest_by_day(spark, archive_listing(spark, warehouse), new_work_dir(spark, "daily-ingest"))


def archive_misattributed_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive files whose stored sender, subject or date comes from quoted text."""
    return own_headers.misattributed_mails(top_level_files(archive_listing(spark, warehouse)))


def archive_sending_hours(spark: SparkSession, warehouse: str) -> DataFrame:
    """Archive mails and senders per weekday and hour."""
    return own_headers.sending_hours(top_level_files(archive_listing(spark, warehouse)))


def archive_reply_times(spark: SparkSession, warehouse: str) -> DataFrame:
    """How long each reply in the archive took, and which mail it answers."""
    return own_headers.reply_times(top_level_files(archive_listing(spark, warehouse)))


def archive_conversations(spark: SparkSession, warehouse: str) -> DataFrame:
    """The conversations of the archive: their people, depth and duration."""
    return conversations.archive_conversations(top_level_files(archive_listing(spark, warehouse)))


def archive_open_threads(spark: SparkSession, warehouse: str) -> DataFrame:
    """The most threads that each writer of the archive had open at once."""
    return conversations.open_threads(top_level_files(archive_listing(spark, warehouse)))


def archive_quoted_sources(spark: SparkSession, warehouse: str) -> DataFrame:
    """Which earlier archive mails the passages of each mail come from."""
    return quotes.quoted_sources(top_level_files(archive_listing(spark, warehouse)))


def archive_mailboxes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split the archive into one stored mailbox per person; return all of them read back."""
    target = new_work_dir(spark, "mailboxes")
    mailboxes.write_mailboxes(mailboxes.person_mailboxes(top_level_files(archive_listing(spark, warehouse))), target)
    return mailboxes.read_mailboxes(spark, target)


def archive_search(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten best matching archive mails for each of the standing search phrases."""
    return search.search_mails(top_level_files(archive_listing(spark, warehouse)), SEARCH_PHRASES, 10)


# Stored mail tables -----------------------------------------------------------


def combined_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    return stored_mails(spark, warehouse)


def second_quarter_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    return interval_filter(stored_mails(spark, warehouse), *SECOND_QUARTER_2001)


def stored_mail_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    return mail_metrics(stored_mails(spark, warehouse))


def stored_mail_lengths(spark: SparkSession, warehouse: str) -> DataFrame:
    return with_length(stored_mails(spark, warehouse))


def second_quarter_sender_averages(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.sender_averages(second_quarter_mails(spark, warehouse))


def second_quarter_sender_averages_by_sql(spark: SparkSession, warehouse: str) -> DataFrame:
    """The same table as :func:`second_quarter_sender_averages`, stated in Spark SQL over a view."""
    return sender_averages_by_sql(spark, second_quarter_mails(spark, warehouse))


def top_five_senders_by_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    return topk.top_senders_by_mails(stored_mails(spark, warehouse), 5)


def top_five_senders_by_words(spark: SparkSession, warehouse: str) -> DataFrame:
    return topk.top_senders_by_words(stored_mails(spark, warehouse), 5)


def five_most_used_words(spark: SparkSession, warehouse: str) -> DataFrame:
    return topk.most_used_words(stored_mails(spark, warehouse), 5)


def daily_top_statistics(spark: SparkSession, warehouse: str) -> DataFrame:
    return topk.top_statistics(stored_mails(spark, warehouse), "date", 5)


def sender_monthly_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.sender_monthly_report(stored_mails(spark, warehouse))


def monthly_mail_volume(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.monthly_mail_volume(stored_mails(spark, warehouse))


def recipient_count_histogram(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.recipient_count_histogram(stored_mails(spark, warehouse))


def sender_recipient_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.sender_recipient_pairs(stored_mails(spark, warehouse))


def monthly_distinct_senders_approx(spark: SparkSession, warehouse: str) -> DataFrame:
    return sketches.distinct_senders_approx(stored_mails(spark, warehouse))


def monthly_length_quantiles_approx(spark: SparkSession, warehouse: str) -> DataFrame:
    return sketches.length_quantiles_approx(stored_mails(spark, warehouse))


def stored_sender_identities(spark: SparkSession, warehouse: str) -> DataFrame:
    return identities.sender_identities(stored_mails(spark, warehouse))


def recipient_reach(spark: SparkSession, warehouse: str) -> DataFrame:
    return identities.recipient_reach(stored_mails(spark, warehouse))


def sender_daily_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.sender_daily_activity(stored_mails(spark, warehouse))


def stored_mail_repeats(spark: SparkSession, warehouse: str) -> DataFrame:
    return aggregates.repeated_mails(stored_mails(spark, warehouse))


def merged_mails(spark: SparkSession, warehouse: str) -> DataFrame:
    """Merge both stored tables into a new table that holds every mail once; return it read back."""
    target = new_work_dir(spark, "merged-mails")
    merge.merge_mails([spark.read.parquet(table_path(warehouse, t)) for t in STORED_TABLES]).write.parquet(target)
    return spark.read.parquet(target)


def stored_contact_ranking(spark: SparkSession, warehouse: str) -> DataFrame:
    return contacts.contact_ranking(stored_mails(spark, warehouse))


def stored_contact_communities(spark: SparkSession, warehouse: str) -> DataFrame:
    """The circles of people in the stored mails who write mostly to each other."""
    return communities.contact_communities(stored_mails(spark, warehouse))


def stored_recipient_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of people whom the stored mails regularly address together."""
    return recipient_groups.recipient_groups(stored_mails(spark, warehouse))


def stored_mail_summaries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Store monthly summaries of one mail table after the other; return the report over all of them."""
    target = new_work_dir(spark, "mail-summaries")
    for name in STORED_TABLES:
        summaries.add_to_summaries(read_mail_tables(spark, [table_path(warehouse, name)]), target)
    return summaries.summary_report(spark.read.parquet(target))


def stored_sender_keywords(spark: SparkSession, warehouse: str) -> DataFrame:
    return search.sender_keywords(stored_mails(spark, warehouse), 10)


def subject_threads(spark: SparkSession, warehouse: str) -> DataFrame:
    return threads.subject_threads(stored_mails(spark, warehouse))


def twenty_frequent_words_approx(spark: SparkSession, warehouse: str) -> DataFrame:
    return sketches.frequent_words_approx(stored_mails(spark, warehouse), 20)


def first_half_overall_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the overall report of both stored tables for the first half of 2001; return it."""
    paths = [table_path(warehouse, t) for t in STORED_TABLES]
    return reports.write_overall_interval_report(
        spark, paths, *FIRST_HALF_2001, new_work_dir(spark, "overall-report")
    )


def first_half_sender_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the per-sender report of both stored tables for the first half of 2001; return it."""
    paths = [table_path(warehouse, t) for t in STORED_TABLES]
    return reports.write_sender_interval_report(
        spark, paths, *FIRST_HALF_2001, new_work_dir(spark, "sender-report")
    )

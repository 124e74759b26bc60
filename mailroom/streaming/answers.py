"""Replies matched to the mails they answer while both still arrive, and alerts on mails that nobody answers.

A reply answers each mail of its thread that was sent to its writer and
landed up to an hour before it. Mails and replies are two sides of one
stream join over thread and address, each with its own watermark. Spark
keeps a mail only as long as a reply to it may still count, and a late file
is ignored on both sides.

A mail stands in the join once per reader. Once no reply can answer it any
more, the outer join gives a row for every reader who did not; if these are
all of its readers, the mail is unanswered. They come out together, since
they are forgotten together.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.functions.headers import OWN_HEADER_SQL, own_header
from mailroom.operators.normalize import mail_recipients, mail_sender, mail_subject, parsed_mail_sql
from mailroom.operators.own_headers import reply_thread
from mailroom.streaming.source import mail_file_stream, start_stream

#: How long after a mail a reply answers it, and how long after newer files a file still counts: 30 minutes, of which the
#: last millisecond is missing because Spark forgets a mail that much after its time is over. Files land at full seconds.
ANSWER_TIME, DELAY = "1 hour", "1799.999 seconds"


def matched_replies(files: DataFrame, how: str, delay: str = DELAY, answer_time: str = ANSWER_TIME) -> DataFrame:
    """Each (mail, reader) with the replies of that reader: ``path``, ``landed_at``, ``from``, ``subject``,
    ``readers`` (their number), ``reply_path`` and ``replied_at``, both null for no reply if ``how`` is ``left``.

    Files are left out by an empty array, not by a filter: Spark would move
    a filter before the watermark, which must see the time of every file.
    """
    header = own_header(F.col("content"))
    mails = files.withWatermark("landed_at", delay).select(
        "path", "landed_at", mail_sender(header).alias("from"), mail_subject(header).alias("subject"), header.alias("header")
    )
    thread, named = reply_thread(F.col("subject")), F.col("thread") != F.lit("")
    readers = mail_addresses(F.array_join(mail_recipients(F.col("header")), "\n"))
    sent = mails.select("path", "landed_at", "from", "subject", thread.alias("thread"), readers.alias("addresses"))
    sent = sent.select(
        "*", F.size("addresses").alias("readers"), F.explode_outer(F.when(named, F.col("addresses"))).alias("address")
    ).drop("addresses")

    writers = mails.select("path", "landed_at", "subject", thread.alias("thread"), mail_addresses(F.col("from")).alias("addresses"))
    is_reply = F.lower("subject").startswith("re:")
    replies = writers.select(
        F.col("path").alias("reply_path"),
        F.col("landed_at").alias("replied_at"),
        F.col("thread").alias("reply_thread"),
        F.explode_outer(F.when(named & is_reply, F.col("addresses"))).alias("writer"),
    )
    in_time = (F.col("replied_at") > F.col("landed_at")) & (F.col("replied_at") <= F.col("landed_at") + F.expr(f"INTERVAL {answer_time}"))
    same = (F.col("thread") == F.col("reply_thread")) & (F.col("address") == F.col("writer"))
    return sent.where(F.col("address").isNotNull()).join(replies, same & in_time, how).drop("reply_thread", "writer", "thread", "address")


def answered_mails(matched: DataFrame) -> DataFrame:
    """Each reply and mail once, even if several writers of the reply read the mail."""
    seconds = F.unix_seconds("replied_at") - F.unix_seconds("landed_at")
    return matched.select("reply_path", F.col("path").alias("answered_path"), seconds.alias("seconds")).distinct()


def unanswered_mails(matched: DataFrame) -> DataFrame:
    """The mails whose readers are all without a reply."""
    silent = matched.where(F.col("reply_path").isNull()).groupBy("path", "landed_at", "from", "subject", "readers").count()
    return silent.where(F.col("count") == F.col("readers")).select("path", "landed_at", "from", "subject")


def _publish(
    rows: DataFrame, result: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, trigger: dict[str, Any] | None
) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces its own folder.
        result(batch).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return start_stream(rows.sparkSession, writer, trigger)


def start_replies(
    spark: SparkSession, watch: str, output: str, checkpoint: str, trigger: dict[str, Any] | None = None
) -> StreamingQuery:
    """Write each reply and the mail it answers once, when the later of the two files arrives."""
    matched = matched_replies(mail_file_stream(spark, watch), "inner")
    return _publish(matched, answered_mails, output, checkpoint, trigger)


def start_unanswered_mails(
    spark: SparkSession, watch: str, output: str, checkpoint: str, trigger: dict[str, Any] | None = None
) -> StreamingQuery:
    """Write an alert for each mail once it can no longer get an answer in time."""
    matched = matched_replies(mail_file_stream(spark, watch), "left")
    return _publish(matched, unanswered_mails, output, checkpoint, trigger)


# DuckDB statements of the final results over the landed files ``stream_files``: a file is late if it landed 30 minutes
# or more before the newest file of the batches before its own.
_MATCHES_SQL = (
    "WITH "
    + parsed_mail_sql(f"(SELECT path, {OWN_HEADER_SQL} AS content FROM stream_files)", "stream")
    + rf""", newest AS (
    SELECT batch_no, max(max(landed_at)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM stream_files GROUP BY batch_no
), mails AS (
    SELECT path, landed_at, "from", subject, lower(subject) LIKE 're:%' AS is_reply,
           regexp_replace(lower(subject), '^(?:re:|fwd?:|[\x00-\x20])+|[\x00-\x20]+$', '', 'g') AS thread,
           {MAIL_ADDRESSES_SQL.format(text='"from"')} AS writers,
           {MAIL_ADDRESSES_SQL.format(text="array_to_string(recipients, chr(10))")} AS readers
    FROM parsed JOIN stream_files USING (path) JOIN newest USING (batch_no)
    WHERE before IS NULL OR landed_at > before - INTERVAL 30 MINUTE
), answers AS (
    SELECT r.path AS reply_path, m.path AS answered_path, date_diff('second', m.landed_at, r.landed_at) AS seconds
    FROM mails r JOIN mails m ON r.thread = m.thread AND list_has_any(r.writers, m.readers)
         AND r.landed_at > m.landed_at AND r.landed_at <= m.landed_at + INTERVAL 1 HOUR
    WHERE r.is_reply AND r.thread <> ''
)
"""
)

STREAM_REPLIES_SQL = _MATCHES_SQL + "SELECT * FROM answers"

STREAM_UNANSWERED_MAILS_SQL = (
    _MATCHES_SQL
    + """
SELECT path, timezone('UTC', landed_at) AS landed_at, "from", subject FROM mails
WHERE thread <> '' AND len(readers) > 0 AND path NOT IN (SELECT answered_path FROM answers)
      AND landed_at <= (SELECT max(landed_at) - INTERVAL 90 MINUTE FROM stream_files)
"""
)

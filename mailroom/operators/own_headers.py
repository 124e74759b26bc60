"""Reports that read only a mail's own header, not the mails quoted or forwarded in its text.

The mail record takes the last ``From``, ``Subject`` and ``Date`` lines of a
file, wherever they stand. A forwarded mail can therefore lend its sender,
subject or date to the mail around it. The jobs here read the lines before
the first blank line instead, and one of them lists where the two differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.functions.dates import archive_date, archive_seconds, last_date
from mailroom.functions.headers import OWN_HEADER_SQL, own_header
from mailroom.operators.normalize import (
    TOP_LEVEL_FILES_SQL,
    date_values,
    mail_date,
    mail_recipients,
    mail_sender,
    mail_subject,
    parsed_mail_sql,
)

DAY = 86400


def with_own_header(files: DataFrame) -> DataFrame:
    """Path, content and own header of each mail file."""
    return files.select("path", "content", own_header(F.col("content")).alias("header"))


def misattributed_mails(files: DataFrame) -> DataFrame:
    """Files whose stored sender, subject or date is not that of their own header."""
    own, stored = F.col("header"), F.col("content")
    both = with_own_header(files).select(
        "path",
        mail_sender(own).alias("own_from"),
        mail_sender(stored).alias("stored_from"),
        mail_subject(own).alias("own_subject"),
        mail_subject(stored).alias("stored_subject"),
        mail_date(own, archive_date).alias("own_date"),
        mail_date(stored, archive_date).alias("stored_date"),
    )
    same = [F.col(f"own_{field}").eqNullSafe(F.col(f"stored_{field}")) for field in ("from", "subject", "date")]
    return both.where(~(same[0] & same[1] & same[2]))


def sent_seconds(header: Column) -> Column:
    """When a mail was written, by its last Date line that reads; see :func:`archive_seconds`."""
    return last_date(date_values(header), archive_seconds)


def sending_hours(files: DataFrame) -> DataFrame:
    """Mails and distinct senders per weekday (1 is Monday) and hour of the writer's own clock.

    Files without a readable date are left out. Mails are first counted per
    sender, so a sender of many mails is one row per task before the shuffle.
    """
    header = F.col("header")
    sent = with_own_header(files).select(sent_seconds(header).alias("sent"), mail_sender(header).alias("sender"))
    day = F.date_from_unix_date(F.floor(F.col("sent") / DAY).cast("int"))
    per_sender = (
        sent.where(F.col("sent").isNotNull())
        .groupBy(
            (F.weekday(day) + 1).alias("weekday"),
            F.floor(F.pmod("sent", F.lit(DAY)) / 3600).cast("int").alias("hour"),
            "sender",
        )
        .agg(F.count(F.lit(1)).alias("mails"))
    )
    return per_sender.groupBy("weekday", "hour").agg(
        F.sum("mails").alias("mails"), F.count(F.when(F.col("sender") != F.lit(""), F.lit(1))).alias("senders")
    )


def reply_thread(subject: Column) -> Column:
    """The lower-cased subject without its leading ``re:``, ``fw:`` and ``fwd:`` and outer blanks."""
    return F.regexp_replace(F.lower(subject), r"^(?:re:|fwd?:|[\x00-\x20]++)+|[\x00-\x20]+\z", "")


def threaded_mails(files: DataFrame) -> DataFrame:
    """The dated mails of a thread: ``path``, ``sent``, ``subject``, ``thread``, ``writers`` and ``readers``.

    They come from the mails' own headers and are stored once, as several
    steps read them. ``writers`` and ``readers`` are addresses.
    """
    header = F.col("header")
    mails = with_own_header(files).select(
        "path",
        sent_seconds(header).alias("sent"),
        mail_subject(header).alias("subject"),
        mail_addresses(mail_sender(header)).alias("writers"),
        mail_addresses(F.array_join(mail_recipients(header), "\n")).alias("readers"),
    )
    mails = mails.withColumn("thread", reply_thread(F.col("subject")))
    return mails.where(F.col("sent").isNotNull() & (F.col("thread") != F.lit(""))).checkpoint()


def reply_times(files: DataFrame) -> DataFrame:
    """For each reply, the mail it answers and the seconds between them; see :func:`answered_mails`."""
    return answered_mails(threaded_mails(files))


def answered_mails(mails: DataFrame) -> DataFrame:
    """The replies among :func:`threaded_mails`, with the mail each answers and the seconds between them.

    A reply answers the latest earlier mail of its thread that was sent to
    its writer (ties: smallest path). Replies without such a mail are left
    out.

    Mails are searched day by day: within a day by a window over the thread
    and address, and for the days before by the last mail of each day. So a
    thread that never ends is split over as many tasks as it has days.
    """
    day = F.floor(F.col("sent") / DAY).alias("day")
    place = ["thread", "address", "day"]
    received = (
        mails.select("thread", F.explode("readers").alias("address"), "sent", "path")
        .groupBy("thread", "address", day, "sent")
        .agg(F.min("path").alias("path"))
        .select(*place, "sent", F.struct("sent", "path").alias("mail"), F.lit(None).cast("string").alias("reply"))
    )
    replies = mails.where(F.lower("subject").startswith("re:")).select(
        "thread",
        F.explode("writers").alias("address"),
        day,
        "sent",
        F.lit(None).cast("struct<sent: bigint, path: string>").alias("mail"),
        F.col("path").alias("reply"),
    )
    events = received.unionByName(replies)
    # The last mail before each day stands at the end of the day before it.
    days = events.groupBy(*place).agg(F.max_by("mail", F.when(F.col("mail").isNotNull(), F.col("sent"))).alias("mail"))
    before = Window.partitionBy("thread", "address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("mail", F.last("mail", ignorenulls=True).over(before)).select(
        *place, (F.col("day") * DAY - 1).alias("sent"), "mail", F.lit(None).cast("string").alias("reply")
    )
    earlier = Window.partitionBy(*place).orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    answered = events.unionByName(carried).withColumn("answered", F.last("mail", ignorenulls=True).over(earlier))
    found = answered.where(F.col("reply").isNotNull() & F.col("answered").isNotNull())
    # A reply with several writer addresses may have found several mails.
    seconds = F.col("sent") - F.col("answered.sent")
    best = found.groupBy(F.col("reply").alias("path")).agg(
        F.min(F.struct(seconds.alias("seconds"), F.col("answered.path").alias("answered_path"))).alias("best")
    )
    return best.select("path", "best.answered_path", "best.seconds")


# DuckDB statements of the same reports.
_OWN_FILES_SQL = f"(SELECT path, {OWN_HEADER_SQL} AS content FROM {TOP_LEVEL_FILES_SQL})"
OWN_SQL = "(WITH " + parsed_mail_sql(_OWN_FILES_SQL, "archive") + " SELECT * FROM parsed)"
_STORED_SQL = "(WITH " + parsed_mail_sql(TOP_LEVEL_FILES_SQL, "archive") + " SELECT * FROM parsed)"

MISATTRIBUTED_MAILS_SQL = f"""
SELECT path, o."from" AS own_from, s."from" AS stored_from, o.subject AS own_subject, s.subject AS stored_subject,
       o.date AS own_date, s.date AS stored_date
FROM {OWN_SQL} o JOIN {_STORED_SQL} s USING (path)
WHERE (o."from", o.subject) <> (s."from", s.subject) OR o.date IS DISTINCT FROM s.date
"""

# Own headers with the time of day as written, cut out of the Date value that reads.
SENT_SQL = rf"""
WITH stripped AS (
    SELECT *, regexp_replace(read_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v FROM {OWN_SQL}
    WHERE date IS NOT NULL
), sent AS (
    SELECT path, "from", subject, recipients,
           date + CAST(regexp_extract(v, '[0-9][0-9]:[0-9][0-9]:[0-9][0-9]') AS TIME) AS sent
    FROM stripped
)"""

SENDING_HOURS_SQL = (
    SENT_SQL
    + """
SELECT isodow(sent)::INT AS weekday, hour(sent)::INT AS hour, count(*) AS mails,
       count(DISTINCT nullif("from", '')) AS senders
FROM sent GROUP BY 1, 2
"""
)

REPLY_TIMES_SQL = (
    SENT_SQL
    + rf"""
, mails AS (
    SELECT path, sent, lower(subject) LIKE 're:%' AS is_reply,
           regexp_replace(lower(subject), '^(?:re:|fwd?:|[\x00-\x20])+|[\x00-\x20]+$', '', 'g') AS thread,
           {MAIL_ADDRESSES_SQL.format(text='"from"')} AS writers,
           {MAIL_ADDRESSES_SQL.format(text="array_to_string(recipients, chr(10))")} AS readers
    FROM sent
)
SELECT r.path, m.path AS answered_path, date_diff('second', m.sent, r.sent) AS seconds
FROM mails r JOIN mails m ON r.thread = m.thread AND m.sent < r.sent AND list_has_any(r.writers, m.readers)
WHERE r.is_reply AND r.thread <> ''
QUALIFY row_number() OVER (PARTITION BY r.path ORDER BY m.sent DESC, m.path) = 1
"""
)

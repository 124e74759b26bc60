"""Whole conversations of an archive, and how many threads people had open at once.

Both read the mails' own headers. A conversation follows the replies from
mail to mail; a thread is all mails of one subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL
from mailroom.operators.own_headers import DAY, REPLY_TIMES_SQL, SENT_SQL, answered_mails, threaded_mails
from mailroom.session import stored


def follow_to_roots(links: DataFrame) -> DataFrame:
    """Where each ``path`` ends that follows its ``answered_path`` on and on: ``path``, ``root`` and ``depth``.

    Every step lets all paths jump as far as the path they point at has come,
    so a chain of a million replies takes twenty steps. Paths that have
    reached their root stay out of the joins that follow.
    """
    found = links.select("path", F.col("answered_path").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("done"))
    found = stored(found, "followed-replies")
    while not (moving := found.where(~F.col("done"))).isEmpty():
        ahead = found.select(
            F.col("path").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("done").alias("ends")
        )
        moved = moving.join(ahead, "root", "left").select(
            "path",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("done"),
        )
        found = stored(moved.unionByName(found.where("done")), "followed-replies")
    return found.drop("done")


def archive_conversations(files: DataFrame) -> DataFrame:
    """Size, people, depth and duration of each mail with replies, by its path.

    A conversation is a mail that answers none, with all mails that answer
    it or one of its answers.
    """
    mails = threaded_mails(files)
    replies = follow_to_roots(answered_mails(mails))
    roots = replies.select(F.col("root").alias("path"), "root", F.lit(0).alias("depth")).distinct()
    members = replies.unionByName(roots).join(mails.select("path", "sent", "writers"), "path")
    size = members.groupBy("root").agg(
        F.count(F.lit(1)).alias("mails"),
        F.max("depth").alias("depth"),
        (F.max("sent") - F.min("sent")).alias("seconds"),  # every reply is later than the root
    )
    # People are told apart before they are counted, so a long conversation spreads over many tasks.
    people = members.select("root", F.explode("writers").alias("address")).distinct()
    people = people.groupBy("root").agg(F.count(F.lit(1)).alias("people"))
    whole = size.join(people, "root", "left").fillna(0, ["people"])
    return whole.select(F.col("root").alias("root_path"), "mails", "people", "depth", "seconds")


def open_threads(files: DataFrame) -> DataFrame:
    """Per writer address: its threads, the most that were open for it at once, and the first day with that number.

    A thread is open for an address from its own first mail there to
    anyone's last, both moments included. Starts and ends are counted day by
    day; each day begins with what the days before left open, so an address
    with very many threads is split over as many tasks as it has days.
    """
    mails = threaded_mails(files)
    starts = mails.select(F.explode("writers").alias("address"), "thread", "sent").groupBy("address", "thread")
    ends = mails.groupBy("thread").agg(F.max("sent").alias("end"))
    spans = starts.agg(F.min("sent").alias("start")).join(ends, "thread")
    one, none = F.lit(1).alias("opened"), F.lit(0).alias("opened")
    moments = spans.select(
        "address",
        F.explode(
            F.array(
                F.struct(F.col("start").alias("at"), one, F.lit(0).alias("closed")),
                F.struct(F.col("end").alias("at"), none, F.lit(1).alias("closed")),
            )
        ).alias("moment"),
    )
    moments = moments.groupBy("address", "moment.at").agg(
        F.sum("moment.opened").alias("opened"), F.sum("moment.closed").alias("closed")
    )
    moments = moments.withColumn("day", F.floor(F.col("at") / DAY)).checkpoint()

    before = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy("address", "day").agg(F.sum(F.col("opened") - F.col("closed")).alias("left"))
    days = days.select("address", "day", F.coalesce(F.sum("left").over(before), F.lit(0)).alias("open_before"))
    today = Window.partitionBy("address", "day").orderBy("at")
    closed = F.coalesce(F.sum("closed").over(today.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = moments.join(days, ["address", "day"]).withColumn(
        "open", F.col("open_before") + F.sum("opened").over(today.rowsBetween(Window.unboundedPreceding, 0)) - closed
    )
    most = counted.groupBy("address").agg(
        F.sum("opened").alias("threads"), F.max(F.struct("open", (-F.col("day")).alias("day"))).alias("most")
    )
    return most.select(
        "address",
        "threads",
        F.col("most.open").alias("most_open"),
        F.date_from_unix_date((-F.col("most.day")).cast("int")).alias("day"),
    )


# DuckDB statements of the same reports.
_WRITERS_SQL = MAIL_ADDRESSES_SQL.format(text='"from"')

ARCHIVE_CONVERSATIONS_SQL = f"""
WITH RECURSIVE links AS ({REPLY_TIMES_SQL}), members AS (
    SELECT DISTINCT answered_path AS root_path, answered_path AS path, 0 AS depth
    FROM links WHERE answered_path NOT IN (SELECT path FROM links)
    UNION ALL
    SELECT m.root_path, l.path, m.depth + 1 FROM members m JOIN links l ON l.answered_path = m.path
), facts AS (SELECT path, sent, {_WRITERS_SQL} AS writers FROM ({SENT_SQL} SELECT * FROM sent))
SELECT root_path, count(*) AS mails, len(list_distinct(flatten(list(writers)))) AS people, max(depth)::INT AS depth,
       date_diff('second', min(sent), max(sent)) AS seconds
FROM members JOIN facts USING (path) GROUP BY root_path
"""

OPEN_THREADS_SQL = rf"""
WITH mails AS (
    SELECT sent, regexp_replace(lower(subject), '^(?:re:|fwd?:|[\x00-\x20])+|[\x00-\x20]+$', '', 'g') AS thread,
           {_WRITERS_SQL} AS writers
    FROM ({SENT_SQL} SELECT * FROM sent)
), ends AS (SELECT thread, max(sent) AS ended FROM mails WHERE thread <> '' GROUP BY thread),
spans AS (
    SELECT address, thread, min(sent) AS started, any_value(ended) AS ended
    FROM (SELECT unnest(writers) AS address, thread, sent FROM mails) JOIN ends USING (thread) GROUP BY address, thread
), open AS (
    SELECT a.address, a.started, count(DISTINCT b.thread) AS threads
    FROM spans a JOIN spans b ON a.address = b.address AND b.started <= a.started AND b.ended >= a.started GROUP BY ALL
)
SELECT address, (SELECT count(*) FROM spans s WHERE s.address = o.address) AS threads, max(threads) AS most_open,
       arg_max(started::DATE, (threads, -epoch(started))) AS day
FROM open o GROUP BY address
"""

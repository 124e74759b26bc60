"""Running totals and rankings over a whole mail stream (no watermark).

Both jobs keep their counters in Spark's state store (so in the
checkpoint) and run in ``update`` mode: each micro-batch emits only the
counters it changed. A ``foreachBatch`` sink publishes those changes:

* sender totals go to a table that keeps one current row per sender
  (:mod:`mailroom.streaming.keyed_table`);
* per-date rankings are kept as small snapshots, one folder per batch.
  Counters only grow, so a key that did not change in a batch cannot enter
  a top-k it was not in; the new top k of a date is the top k of its
  previous top k and its changed keys. Each batch therefore reads only the
  previous batch's snapshot (at most 3 * k + 1 rows per date), never the full
  counter state or older snapshots.

A batch that is replayed after a failure writes rows equal to the first
attempt's and overwrites its own folders. A running query removes the
folders it wrote once nothing reads them any more, so storage stays bounded
however long the stream runs.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailroom.functions.text import body_words
from mailroom.operators.topk import rank_rows, ranked_names
from mailroom.streaming.activity import STREAM_ROWS_SQL
from mailroom.streaming.keyed_table import batch_folder, current_rows, latest_batch, publisher, read_folder, remove_folder
from mailroom.streaming.source import LANDED, mail_file_stream, normalize_stream, start_stream

SENDER_MAILS = "senders_by_mails"
SENDER_WORDS = "senders_by_words"
WORDS = "words"
# One counter per date, so every date with a mail has a row even without senders or words.
DATE_MAILS = "date_mails"


def sender_totals(mails: DataFrame) -> DataFrame:
    """Per sender: files, summed stream word counts and the latest time seen."""
    return mails.groupBy("from").agg(
        F.count(F.lit(1)).alias("mail_count"),
        F.sum("length").cast("bigint").alias("total_length"),
        F.max("timestamp").alias("last_seen"),
    )


_TOTALS_SCHEMA = "from string, mail_count bigint, total_length bigint, last_seen timestamp"


def start_sender_totals(
    spark: SparkSession,
    watch: str,
    changes: str,
    checkpoint: str,
    time_source: str = LANDED,
    trigger: dict[str, Any] | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep per-sender totals current in ``changes``, a table by sender that is updated after every batch."""
    totals = sender_totals(normalize_stream(mail_file_stream(spark, watch, max_files_per_trigger), time_source))
    publish = publisher(changes, "from", _TOTALS_SCHEMA, compact_every)
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return start_stream(spark, writer, trigger)


def current_sender_totals(spark: SparkSession, changes: str) -> DataFrame:
    """The current totals: every sender's row from its latest batch."""
    return current_rows(spark, changes, "from", _TOTALS_SCHEMA)


def date_counters(mails: DataFrame) -> DataFrame:
    """Per (date, kind, key) running counters: mails and words per sender, occurrences per word."""
    real_sender = F.col("from").isNotNull() & (F.col("from") != F.lit(""))
    sender_facts = F.filter(
        F.array(
            F.struct(F.lit(SENDER_MAILS).alias("kind"), F.col("from").alias("key"), F.lit(1).cast("bigint").alias("value")),
            F.struct(F.lit(SENDER_WORDS).alias("kind"), F.col("from").alias("key"), F.col("length").cast("bigint").alias("value")),
        ),
        lambda _fact: real_sender,
    )
    word_facts = F.transform(
        body_words(F.col("body")),
        lambda w: F.struct(F.lit(WORDS).alias("kind"), w.alias("key"), F.lit(1).cast("bigint").alias("value")),
    )
    date_fact = F.array(
        F.struct(F.lit(DATE_MAILS).alias("kind"), F.lit("").alias("key"), F.lit(1).cast("bigint").alias("value"))
    )
    facts = mails.where(F.col("date").isNotNull()).select(
        "date", F.explode(F.concat(date_fact, sender_facts, word_facts)).alias("fact")
    )
    return facts.groupBy("date", F.col("fact.kind").alias("kind"), F.col("fact.key").alias("key")).agg(
        F.sum("fact.value").alias("value")
    )


# Rows of a published ranking snapshot.
_SNAPSHOT_SCHEMA = "date date, kind string, key string, value bigint, rank int"


def _previous_rankings(spark: SparkSession, snapshots: str, batch_id: int) -> DataFrame | None:
    """The rankings of the batch before ``batch_id``; None for the first batch.

    Batch ids are consecutive. Without the previous rankings the new ones
    would miss everything before, so that is an error.
    """
    if batch_id == 0:
        return None
    if latest_batch(spark, snapshots, batch_id) != batch_id - 1:
        raise RuntimeError(f"rankings of batch {batch_id - 1} are missing under {snapshots}; restart with a new checkpoint")
    return read_folder(spark, batch_folder(snapshots, batch_id - 1), _SNAPSHOT_SCHEMA)


def start_top_statistics(
    spark: SparkSession,
    watch: str,
    snapshots: str,
    checkpoint: str,
    k: int = 5,
    trigger: dict[str, Any] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Publish per-date top-k senders (by mails, by words) and words after every batch."""
    counters = date_counters(normalize_stream(mail_file_stream(spark, watch, max_files_per_trigger), LANDED))
    keys = ["date", "kind"]
    # Snapshot folders this run wrote; only these are ever removed.
    written: list[int] = []

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark_ = changed.sparkSession
        previous = _previous_rankings(spark_, snapshots, batch_id)
        candidates = changed.select("date", "kind", "key", "value")
        if previous is not None:
            # Counters only grow, so the larger value of a key is the current one.
            candidates = candidates.unionByName(previous.select("date", "kind", "key", "value"))
            candidates = candidates.groupBy("date", "kind", "key").agg(F.max("value").alias("value"))
        top = rank_rows(candidates, keys, "value", "key", k).select("date", "kind", "key", "value", "rank")
        # A replayed batch overwrites its own snapshot with the same rows.
        top.write.mode("overwrite").parquet(batch_folder(snapshots, batch_id))
        written.append(batch_id)
        # Snapshots this run wrote before the previous one are no longer read.
        for old in [b for b in written if b < batch_id - 1]:
            remove_folder(spark_, batch_folder(snapshots, old))
            written.remove(old)

    writer = counters.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return start_stream(spark, writer, trigger)


def current_top_statistics(spark: SparkSession, snapshots: str) -> DataFrame:
    """The latest published rankings as one row per mail date with three ranked arrays."""
    latest = latest_batch(spark, snapshots, 1 << 62)
    if latest is None:
        return spark.createDataFrame(
            [],
            "timestamp date, topFiveSendersByMails array<string>, topFiveSendersByWord array<string>, "
            "mostUsedWords array<string>",
        )
    snapshot = read_folder(spark, batch_folder(snapshots, latest), _SNAPSHOT_SCHEMA)
    names = ranked_names(snapshot, ["date", "kind"], "key", "names")
    pivoted = names.groupBy("date").pivot("kind", [DATE_MAILS, SENDER_MAILS, SENDER_WORDS, WORDS]).agg(F.first("names"))
    empty = F.array().cast("array<string>")
    return pivoted.select(
        F.col("date").alias("timestamp"),
        F.coalesce(F.col(SENDER_MAILS), empty).alias("topFiveSendersByMails"),
        F.coalesce(F.col(SENDER_WORDS), empty).alias("topFiveSendersByWord"),
        F.coalesce(F.col(WORDS), empty).alias("mostUsedWords"),
    )


# DuckDB statements of the final results over all landed files ``stream_files``.
STREAM_SENDER_TOTALS_SQL = (
    STREAM_ROWS_SQL
    + """
SELECT "from", count(*) AS mail_count, sum(length)::BIGINT AS total_length,
       timezone('UTC', max(landed_at)) AS last_seen
FROM judged GROUP BY 1
"""
)

STREAM_TOP_STATISTICS_SQL = (
    STREAM_ROWS_SQL
    + r"""
, senders AS (SELECT * FROM judged WHERE "from" IS NOT NULL AND "from" <> '' AND date IS NOT NULL)
, words AS (
    SELECT date, unnest(list_filter(regexp_split_to_array(lower(body), '[ \t\n\r\f\x0B]+'), lambda w: w <> '')) AS word
    FROM judged WHERE date IS NOT NULL
), by_mails AS (
    SELECT date, list(sender ORDER BY rn) AS names FROM (
        SELECT date, "from" AS sender, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, "from") AS rn
        FROM senders GROUP BY date, "from") WHERE rn <= 5 GROUP BY date
), by_words AS (
    SELECT date, list(sender ORDER BY rn) AS names FROM (
        SELECT date, "from" AS sender, row_number() OVER (PARTITION BY date ORDER BY sum(length) DESC, "from") AS rn
        FROM senders GROUP BY date, "from") WHERE rn <= 5 GROUP BY date
), top_words AS (
    SELECT date, list(word ORDER BY rn) AS names FROM (
        SELECT date, word, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, word) AS rn
        FROM words GROUP BY date, word) WHERE rn <= 5 GROUP BY date
), dates AS (SELECT DISTINCT date FROM judged WHERE date IS NOT NULL)
SELECT d.date AS timestamp,
       coalesce(m.names, []::VARCHAR[]) AS "topFiveSendersByMails",
       coalesce(w.names, []::VARCHAR[]) AS "topFiveSendersByWord",
       coalesce(t.names, []::VARCHAR[]) AS "mostUsedWords"
FROM dates d LEFT JOIN by_mails m USING (date) LEFT JOIN by_words w USING (date) LEFT JOIN top_words t USING (date)
"""
)

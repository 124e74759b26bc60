"""Stream jobs that act on the first time something arrives: a mail's text, or a sender's address.

What has been seen is kept in Spark's state store, so in the checkpoint, and
without a watermark: a repeat is known however late it comes, and after a
restart. Deliveries land as numbered subfolders of the watched folder. A
micro-batch may hold several of them, so the smallest number counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.functions.dates import stream_date
from mailroom.functions.text import stream_word_count
from mailroom.operators.aggregates import STORED_MAILS_SQL
from mailroom.operators.normalize import mail_sender, normalize_mails
from mailroom.streaming.activity import STREAM_ROWS_SQL
from mailroom.streaming.source import delivery_number, mail_file_stream, start_stream


def _new_text(_key: Any, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    first = None
    for batch in batches:
        candidate = batch.nsmallest(1, "batch_no")
        if first is None or candidate["batch_no"].iloc[0] < first["batch_no"].iloc[0]:
            first = candidate
    if first is not None and not state.exists:
        state.update((True,))
        yield first[["batch_no", "content"]]


def unique_mails(files: DataFrame) -> DataFrame:
    """The mail record of each different file text of a file stream, with the first delivery that holds it."""
    numbered = files.select(delivery_number(F.col("path")).alias("batch_no"), "content", F.sha2("content", 256).alias("digest"))
    first = numbered.groupBy("digest").applyInPandasWithState(
        _new_text, "batch_no bigint, content string", "seen boolean", "append", "NoTimeout"
    )
    mails = normalize_mails(first, stream_date, keep=("batch_no",))
    return mails.withColumn("length", stream_word_count(F.col("body")))


def _new_address(key: tuple[str], batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    parts = [batch.groupby("batch_no")["landed_at"].agg(["min", "count"]) for batch in batches]
    if parts and not state.exists:
        state.update((True,))
        mails = pd.concat(parts).groupby(level=0).agg({"min": "min", "count": "sum"})
        first = mails.iloc[:1].reset_index().set_axis(["batch_no", "timestamp", "mail_count"], axis=1)
        yield first.assign(address=key[0])[["address", "batch_no", "timestamp", "mail_count"]]


def new_senders(files: DataFrame, known: DataFrame) -> DataFrame:
    """Each sender address of a file stream that is not in ``known``, with its first delivery.

    ``timestamp`` and ``mail_count`` are the earliest landing time and the
    number of mails from the address within that delivery. Known addresses
    are left out first, so they take no room in the state.
    """
    arrivals = files.select(
        delivery_number(F.col("path")).alias("batch_no"),
        "landed_at",
        mail_addresses(mail_sender(F.col("content"))).alias("addresses"),
    ).select(F.explode("addresses").alias("address"), "batch_no", "landed_at")
    return arrivals.join(known, "address", "left_anti").groupBy("address").applyInPandasWithState(
        _new_address,
        "address string, batch_no bigint, timestamp timestamp, mail_count bigint",
        "seen boolean",
        "append",
        "NoTimeout",
    )


def _append(rows: DataFrame, output: str, checkpoint: str, trigger: dict[str, Any] | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.option("path", output)
    return start_stream(rows.sparkSession, writer, trigger)


def start_unique_mails(
    spark: SparkSession,
    watch: str,
    output: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each mail to a Parquet mail table once, when its text first arrives."""
    return _append(unique_mails(mail_file_stream(spark, watch, max_files_per_trigger)), output, checkpoint, trigger)


def start_new_senders(
    spark: SparkSession,
    watch: str,
    stored: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
) -> StreamingQuery:
    """Append an alert for each sender address that neither ``stored`` mails nor the stream so far have.

    The addresses of the stored mails are gathered once, at the start. The
    files of a delivery must stay in one micro-batch, or the alert would
    count only some of its mails; so the number of files cannot be limited.
    """
    spellings = stored.select("from").distinct().select(mail_addresses(F.col("from")).alias("addresses"))
    known = spellings.select(F.explode("addresses").alias("address")).distinct().checkpoint()
    alerts = new_senders(mail_file_stream(spark, watch), known)
    return _append(alerts, output, checkpoint, trigger)


# DuckDB statements of the final results over all landed files ``stream_files``.
STREAM_UNIQUE_MAILS_SQL = (
    STREAM_ROWS_SQL
    + """
SELECT batch_no, id, date, "from", recipients, subject, body, length
FROM judged JOIN raw USING (path)
QUALIFY row_number() OVER (PARTITION BY content ORDER BY batch_no) = 1
"""
)

STREAM_NEW_SENDERS_SQL = f"""
WITH known AS (
    SELECT DISTINCT unnest({MAIL_ADDRESSES_SQL.format(text='"from"')}) AS address FROM ({STORED_MAILS_SQL} SELECT * FROM mails)
), arrivals AS (
    SELECT unnest({MAIL_ADDRESSES_SQL.format(text='"from"')}) AS address, batch_no, landed_at
    FROM ({STREAM_ROWS_SQL} SELECT * FROM judged)
)
SELECT address, batch_no, timezone('UTC', min(landed_at)) AS timestamp, count(*) AS mail_count
FROM arrivals WHERE address NOT IN (SELECT address FROM known) GROUP BY address, batch_no
QUALIFY row_number() OVER (PARTITION BY address ORDER BY batch_no) = 1
"""

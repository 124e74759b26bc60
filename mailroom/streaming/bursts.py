"""Senders who flood the stream: unbroken runs of mails from one address.

A run ends when nothing follows for a few minutes. A late file may lengthen a
run or close the gap between two, so no run is ever final: the state keeps the
first and last time and the number of mails of each run of an address, but
none of its mails. Runs of an address are few, as they lie minutes apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.operators.normalize import mail_sender
from mailroom.streaming.activity import STREAM_ROWS_SQL
from mailroom.streaming.keyed_table import current_rows, publisher
from mailroom.streaming.source import mail_file_stream, start_stream

#: Longest time between neighbours of a burst, in microseconds, and the mails that it needs.
GAP, LEAST_MAILS = 5 * 60 * 1_000_000, 5
_RUNS = "started array<bigint>, ended array<bigint>, mails array<bigint>"
_SCHEMA = f"address string, {_RUNS}"


def joined_runs(started: np.ndarray, ended: np.ndarray, mails: np.ndarray, gap: int) -> tuple[np.ndarray, ...]:
    """Runs in order of time, after joining those that overlap or lie at most ``gap`` apart."""
    order = np.argsort(started, kind="stable")
    started, ended, mails = started[order], np.maximum.accumulate(ended[order]), mails[order]
    firsts = np.flatnonzero(np.concatenate([[True], started[1:] - ended[:-1] > gap]))
    lasts = np.concatenate([firsts[1:], [len(started)]]) - 1
    return started[firsts], ended[lasts], np.add.reduceat(mails, firsts)


def sender_runs(files: DataFrame, gap: int = GAP) -> DataFrame:
    """All runs of each address that a micro-batch has mails of: its times in microseconds, and its mails."""

    def add(key: tuple[str], batches: Iterator[pd.DataFrame], state: Any) -> Iterator[pd.DataFrame]:
        runs = tuple(np.array(values, np.int64) for values in state.get) if state.exists else (np.empty(0, np.int64),) * 3
        for batch in batches:
            times, counts = np.unique(batch["landed"].to_numpy(np.int64), return_counts=True)
            if len(times):
                runs = joined_runs(*(np.concatenate(pair) for pair in zip(runs, (times, times, counts))), gap)
        values = [run.tolist() for run in runs]
        state.update(tuple(values))
        yield pd.DataFrame({"address": [key[0]], "started": values[:1], "ended": values[1:2], "mails": values[2:]})

    arrivals = files.select(
        F.explode(mail_addresses(mail_sender(F.col("content")))).alias("address"), F.unix_micros("landed_at").alias("landed")
    )
    return arrivals.groupBy("address").applyInPandasWithState(add, _SCHEMA, _RUNS, "update", "NoTimeout")


def start_sender_bursts(
    spark: SparkSession,
    watch: str,
    runs: str,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    compact_every: int = 50,
) -> StreamingQuery:
    """Keep the runs of all addresses current in the table ``runs``; read bursts with :func:`current_bursts`."""
    changed = sender_runs(mail_file_stream(spark, watch))
    writer = changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(publisher(runs, "address", _SCHEMA, compact_every))
    return start_stream(spark, writer, trigger)


def current_bursts(spark: SparkSession, runs: str, least_mails: int = LEAST_MAILS) -> DataFrame:
    """The runs of at least ``least_mails`` mails so far: ``address``, ``started``, ``ended`` and ``mails``."""
    each = current_rows(spark, runs, "address", _SCHEMA).select("address", F.inline(F.arrays_zip("started", "ended", "mails")))
    times = [F.timestamp_micros(name).alias(name) for name in ("started", "ended")]
    return each.where(F.col("mails") >= least_mails).select("address", *times, "mails")


# DuckDB statement of the final bursts over all landed files ``stream_files``.
STREAM_SENDER_BURSTS_SQL = f"""
WITH arrivals AS (
    SELECT unnest({MAIL_ADDRESSES_SQL.format(text='"from"')}) AS address, landed_at FROM ({STREAM_ROWS_SQL} SELECT * FROM judged)
), marked AS (
    SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY address ORDER BY landed_at) > INTERVAL 5 MINUTE AS new_run FROM arrivals
), numbered AS (
    SELECT *, count(*) FILTER (new_run) OVER (PARTITION BY address ORDER BY landed_at) AS run FROM marked
)
SELECT address, timezone('UTC', min(landed_at)) AS started, timezone('UTC', max(landed_at)) AS ended, count(*) AS mails
FROM numbered GROUP BY address, run HAVING count(*) >= 5
"""

"""The sender-activity stream on a hand-made landing sequence, restarted at every step.

Each step lands files (their modification time is the event time) and runs
the query once with ``availableNow`` on the same checkpoint, so every step
is also a restart. Times are minutes and seconds after 2024-01-01 00:00 UTC.
"""

import datetime as dt
import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from mailroom.streaming import totals

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Each step: files landing as (sender, seconds after BASE, stream length).
STEPS = [
    [("a", 0, 2), ("a", 0, 3), ("b", 0, 1)],
    [("a", 30, 4)],
    [("c", 60, 1)],
    [("b", 0, 9), ("c", 300, 1)],
]
# Groups written after each step: (sender, seconds, mail_count, total_length).
WRITTEN = [
    set(),
    set(),
    {("a", 0, 2, 5), ("b", 0, 1, 1)},
    {("a", 30, 1, 4), ("c", 60, 1, 1)},
]


def land(folder, step, files):
    for i, (sender, seconds, length) in enumerate(files):
        path = os.path.join(folder, f"step{step}-{i}.eml")
        # Made-up mail: the body has length - 1 single spaces.
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(f"From: {sender}\nDate: 2024-01-01T00:00:00.000\n\n" + " ".join(["w"] * length) + "\n")
        stamp = (BASE + dt.timedelta(seconds=seconds)).timestamp()
        os.utime(path, (stamp, stamp))


def test_sender_totals_survive_restarts_and_compaction(spark, scratch):
    from mailroom.streaming import totals

    watch, out, check = (os.path.join(scratch, n) for n in ("watch", "totals", "check"))
    os.makedirs(watch)
    for step, files in enumerate(STEPS):
        land(watch, step, files)
        query = totals.start_sender_totals(spark, watch, out, check, trigger={"availableNow": True}, compact_every=2)
        query.awaitTermination()
    assert os.path.isdir(os.path.join(out, "_compacted"))
    seconds = F.col("last_seen").cast("long") - F.lit(int(BASE.timestamp()))
    rows = totals.current_sender_totals(spark, out).select("from", "mail_count", "total_length", seconds).collect()
    assert {tuple(r) for r in rows} == {("a", 3, 9, 30), ("b", 2, 10, 0), ("c", 2, 2, 300)}


def _landing_mails(rng_seed: int, count: int):
    """Made-up stream mails with a few senders, dates and words, as (file name, content)."""
    import random

    rng = random.Random(rng_seed)
    senders = ["ann@x.org", "bob@x.org", "cy@x.org", "", "dee@x.org"]
    words = ["plan", "meeting", "the", "budget", "Plan", "notes"]
    mails = []
    for i in range(count):
        day = rng.choice(["2024-03-04", "2024-03-05"])
        body = " ".join(rng.choice(words) for _ in range(rng.randint(0, 6)))
        mails.append((f"m{i}.eml", f"From: {rng.choice(senders)}\nDate: {day}T10:00:00.000\nTo: x@x.org\n\n{body}\n"))
    return mails


def test_long_streams_keep_only_the_folders_still_read(spark, scratch):
    from mailroom.streaming import totals

    watch = os.path.join(scratch, "watch")
    os.makedirs(watch)
    out, check = os.path.join(scratch, "totals"), os.path.join(scratch, "totals-check")
    top, top_check = os.path.join(scratch, "top"), os.path.join(scratch, "top-check")
    # One continuous run: a run removes only folders it wrote itself.
    queries = [
        totals.start_sender_totals(spark, watch, out, check, compact_every=2),
        totals.start_top_statistics(spark, watch, top, top_check),
    ]
    try:
        for step in range(7):
            land(watch, step, [("a" if step % 2 == 0 else "b", step * 10, step + 1)])
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()

    def batches(folder):
        return {int(n.split("=")[1]) for n in os.listdir(folder) if n.startswith("batch_id=")}

    assert batches(out) == {5, 6}
    assert batches(os.path.join(out, "_compacted")) == {4, 6}
    assert batches(top) == {5, 6}
    seconds = F.col("last_seen").cast("long") - F.lit(int(BASE.timestamp()))
    rows = totals.current_sender_totals(spark, out).select("from", "mail_count", "total_length", seconds).collect()
    assert {tuple(r) for r in rows} == {("a", 4, 16, 60), ("b", 3, 12, 50)}
    current = totals.current_top_statistics(spark, top).collect()
    assert [(r["timestamp"], r["topFiveSendersByMails"]) for r in current] == [(dt.date(2024, 1, 1), ["a", "b"])]


def test_old_files_are_read_and_lost_rankings_stop_the_stream(spark, scratch):
    watch, snapshots, checkpoint = (os.path.join(scratch, name) for name in ("watch", "snapshots", "checkpoint"))
    os.makedirs(watch)

    def land(name, days_ago):
        with open(os.path.join(watch, name), "w") as handle:
            handle.write(f"Date: 2024-03-04T09:15:02.117\nFrom: {name}\n\nhi\n")
        os.utime(os.path.join(watch, name), (time.time() - 86400 * days_ago,) * 2)

    def run(folder):
        totals.start_top_statistics(spark, watch, folder, checkpoint, trigger={"availableNow": True}).awaitTermination()

    land("new", 0)
    run(snapshots)
    land("old", 8)
    run(snapshots)
    assert totals.current_top_statistics(spark, snapshots).first()["topFiveSendersByMails"] == ["new", "old"]
    land("third", 0)
    with pytest.raises(StreamingQueryException, match="missing"):
        run(os.path.join(scratch, "elsewhere"))

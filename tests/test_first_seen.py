"""Stream jobs on a small watched folder: repeats across restarts, first contacts and a backlog in steps."""

import os

from landing import ONCE, land
from mailroom.schema import MAIL_SCHEMA
from mailroom.streaming.first_seen import start_new_senders, start_unique_mails

def mail(sender, body="x"):
    return f"From: {sender}\n\n{body}\n"


def test_repeats_are_known_after_a_restart(spark, scratch):
    watch, out, check = (os.path.join(scratch, name) for name in ("watch", "out", "check"))
    land(watch, 1, {"a": mail("ann"), "b": mail("ann"), "c": mail("bob")}, 1_700_000_000)
    start_unique_mails(spark, watch + "/*", out, check, ONCE).awaitTermination()
    land(watch, 2, {"d": mail("ann"), "e": mail("bob", "y")}, 1_600_000_000)
    start_unique_mails(spark, watch + "/*", out, check, ONCE).awaitTermination()
    rows = spark.read.parquet(out).select("batch_no", "from", "body").collect()
    assert sorted(map(tuple, rows)) == [(1, "ann", "\nx\n"), (1, "bob", "\nx\n"), (2, "bob", "\ny\n")]


def test_alerts_name_the_first_delivery_once(spark, scratch):
    watch, out, check = (os.path.join(scratch, name) for name in ("watch", "out", "check"))
    stored = spark.createDataFrame([(1, None, "Old <OLD@x.org>", None, "", "")], MAIL_SCHEMA)
    # Both deliveries fall into one micro-batch, the later one with the earlier time.
    land(watch, 1, {"a": mail("Ann <ann@x.org>"), "b": mail("ANN@x.org"), "c": mail("old@x.org")}, 1_700_000_000)
    land(watch, 2, {"d": mail("ann@x.org"), "e": mail("bob@x.org"), "f": mail("nobody")}, 1_600_000_000)
    start_new_senders(spark, watch + "/*", stored, out, check, ONCE).awaitTermination()
    land(watch, 3, {"g": mail("bob@x.org"), "h": mail("cy@x.org")}, 1_700_000_100)
    start_new_senders(spark, watch + "/*", stored, out, check, ONCE).awaitTermination()
    rows = spark.read.parquet(out).selectExpr("address", "batch_no", "unix_seconds(timestamp)", "mail_count").collect()
    assert sorted(map(tuple, rows)) == [
        ("ann@x.org", 1, 1_700_000_000, 2),
        ("bob@x.org", 2, 1_600_000_000, 1),
        ("cy@x.org", 3, 1_700_000_100, 1),
    ]

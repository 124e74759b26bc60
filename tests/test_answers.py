"""Replies and unanswered mails on a small watched folder: time bounds, late files, odd orders and restarts."""

import os

from landing import ONCE, land
from mailroom.streaming.answers import start_replies, start_unanswered_mails

NOON = 1_700_000_000
HOUR = 3600


def mail(sender, readers, subject):
    return f"From: {sender}\nTo: {readers}\nSubject: {subject}\n\nSubject: re: quoted\nTo: quoted@x.org\n"


# Made-up deliveries: (files, landing time).
DELIVERIES = [
    ({"answered": mail("ann@x.org", "bob@x.org, cy@x.org", "plan"), "alone": mail("ann@x.org", "dee@x.org", "Lunch?")}, NOON),
    ({"quick": mail('"Bob" <BOB@x.org>, cy@x.org', "ann@x.org", "RE: Plan ")}, NOON + 1),
    ({"same-time": mail("bob@x.org", "ann@x.org", "re: plan")}, NOON),
    ({"last-second": mail("cy@x.org", "ann@x.org", "Re: Fw: plan")}, NOON + HOUR),
    ({"too-late": mail("cy@x.org", "ann@x.org", "Re: plan"), "no-thread": mail("ann@x.org", "bob@x.org", "Re: ")}, NOON + HOUR + 1),
    # Dated before the delivery ahead of it: counts up to 30 minutes back.
    ({"early": mail("eve@x.org", "cy@x.org", "plan")}, NOON + HOUR // 2 + 2),
    ({"ignored": mail("eve@x.org", "cy@x.org", "plan")}, NOON + HOUR // 2 + 1),
    ({"no-reader": mail("ann@x.org", "nobody", "plan"), "newest": mail("x@x.org", "y@x.org", "other")}, NOON + HOUR * 3 // 2),
]


def test_replies_and_alerts(spark, scratch):
    watch, replies, alerts = (os.path.join(scratch, name) for name in ("watch", "replies", "alerts"))
    for number, (files, landed) in enumerate(DELIVERIES):
        land(watch, number, files, landed)
        start_replies(spark, watch + "/*", replies, replies + "-checkpoint", ONCE).awaitTermination()
        start_unanswered_mails(spark, watch + "/*", alerts, alerts + "-checkpoint", ONCE).awaitTermination()
    found = spark.read.parquet(replies).collect()
    pairs = sorted((os.path.basename(r["reply_path"]), os.path.basename(r["answered_path"]), r["seconds"]) for r in found)
    assert pairs == [
        ("last-second", "answered", HOUR),
        ("last-second", "early", HOUR // 2 - 2),
        ("quick", "answered", 1),
        ("too-late", "early", HOUR // 2 - 1),
    ]
    # The newest file is 90 minutes after noon, so only mails of noon are due; a reply is a mail as well.
    found = spark.read.parquet(alerts).collect()
    assert sorted((os.path.basename(r["path"]), r["from"], r["subject"]) for r in found) == [
        ("alone", "ann@x.org", "Lunch?"),
        ("same-time", "bob@x.org", "re: plan"),
    ]

"""Bursts of one sender, however its mails are split over deliveries."""

import os
import random

from landing import ONCE, land
from mailroom.streaming.bursts import current_bursts, start_sender_bursts

NOON = 1_700_000_000


def test_late_mails_lengthen_and_join_bursts(spark, scratch):
    watch, runs, check = (os.path.join(scratch, name) for name in ("watch", "runs", "check"))
    # Made-up landing times in seconds: five minutes apart still belong together, a second more does not.
    ann = [0, 300, 600, 600, 900, 1201, 1500, 1800, 1801, 1802, 5000]
    mails = [("Ann <ANN@x.org>, boss@x.org" if i % 2 else "ann@x.org", t) for i, t in enumerate(ann)] + [("nobody", 0)] * 9
    random.Random(4).shuffle(mails)
    for number, (sender, time) in enumerate(mails):
        land(watch, number, {f"{number}.eml": f"From: {sender}\n\nhello\n"}, NOON + time)
        if number % 5 == 4:
            start_sender_bursts(spark, watch + "/*", runs, check, ONCE, compact_every=2).awaitTermination()

    def bursts():
        rows = current_bursts(spark, runs).selectExpr("address", "unix_seconds(started)", "unix_seconds(ended)", "mails")
        return sorted((address, started - NOON, ended - NOON, count) for address, started, ended, count in rows.collect())

    assert bursts() == [("ann@x.org", 0, 900, 5), ("ann@x.org", 1201, 1802, 5)]
    land(watch, 99, {"bridge.eml": "From: ann@x.org\n\n", "end.eml": "From: ann@x.org\n\n"}, NOON + 1000)
    start_sender_bursts(spark, watch + "/*", runs, check, ONCE, compact_every=2).awaitTermination()
    assert bursts() == [("ann@x.org", 0, 1802, 12)]

"""Thread keys, repeated records and identities on small hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailroom.functions.addresses import sender_key
from mailroom.operators.aggregates import repeated_mails
from mailroom.operators.threads import subject_threads, thread_key
from mailroom.schema import MAIL_SCHEMA

SUBJECTS = [
    ("Re: RE:Fwd: plan", "plan"),
    (" re : plan ", "plan"),
    ("FW: FWD: Re: plan", "plan"),
    ("Regarding: plan", "Regarding: plan"),
    ("Re:", ""),
    ("plan Re: x", "plan Re: x"),
    ("", ""),
    (None, None),
]


@pytest.mark.parametrize("subject,key", SUBJECTS)
def test_thread_key(spark, subject, key):
    df = spark.createDataFrame([(subject,)], "subject string")
    assert df.select(thread_key(F.col("subject")).alias("k")).collect()[0]["k"] == key


# Made-up sender spellings of two people.
SPELLINGS = [
    ("ann@example.com", "ann@example.com"),
    ("Ann@Example.COM  ", "ann@example.com"),
    ('"Doe, Ann" <ann@example.com>', "ann@example.com"),
    # Composed and decomposed forms of the same accented letter.
    ("Jos\u00e9@example.com", "jos\u00e9@example.com"),
    ("jose\u0301@example.com", "jos\u00e9@example.com"),
    ("   ", ""),
    ("<>", "<>"),
]


@pytest.mark.parametrize("spelling,key", SPELLINGS)
def test_sender_key(spark, spelling, key):
    df = spark.createDataFrame([(spelling,)], "s string")
    assert df.select(sender_key(F.col("s")).alias("k")).collect()[0]["k"] == key


def test_threads_and_repeats(spark):
    day = dt.date(2001, 5, 1)
    rows = [
        (1, day, "ann", ["b"], "plan", "x\n"),
        (1, day, "ann", ["b"], "plan", "x\n"),
        (2, day + dt.timedelta(days=3), "bob", None, "Re: plan", None),
        (2, day + dt.timedelta(days=3), "bob", None, "Re: plan", None),
        (2, day + dt.timedelta(days=3), "bob", None, "Re: plan", None),
        (3, None, "", [], "RE: plan", ""),
        (4, day, "cy", ["b"], "Re:", "y\n"),
    ]
    mails = spark.createDataFrame(rows, MAIL_SCHEMA)
    threads = {r["thread"]: r for r in subject_threads(mails).collect()}
    assert set(threads) == {"plan"}
    plan = threads["plan"]
    assert (plan["mails"], plan["senders"], plan["first_date"], plan["last_date"]) == (
        6, 2, day, day + dt.timedelta(days=3))
    repeats = sorted((r["id"], r["copies"]) for r in repeated_mails(mails).collect())
    assert repeats == [(1, 2), (2, 3)]


def test_recipient_reach_counts_addresses_not_entries(spark):
    from mailroom.operators.identities import recipient_reach

    day = dt.date(2001, 5, 1)
    # Made-up recipient entries: lists, display names, case and a name without an address.
    rows = [
        (1, day, "ann", ['"Doe, Bob" <bob@x.org>, cy@x.org', "Ann Doe"], "", ""),
        (2, day, "ann", ["BOB@x.org", None], "", ""),
        (3, day, "", ["dee@x.org"], "", ""),
        (4, day, None, ["dee@x.org"], "", ""),
        (5, day, "eve", None, "", ""),
    ]
    reach = {r["sender"]: (r["addresses"], r["mentions"]) for r in recipient_reach(
        spark.createDataFrame(rows, MAIL_SCHEMA)).collect()}
    assert reach == {"ann": (2, 3)}

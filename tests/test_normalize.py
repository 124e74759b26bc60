"""Normalisation rules on hand-made raw mails, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailroom.functions.dates import archive_date, stream_date
from mailroom.functions.text import batch_word_count, stream_word_count
from mailroom.operators.normalize import header_table, normalize_mails

# Each case: raw content and the expected fields that differ from the defaults.
CASES = [
    ("basic", "Message-ID: hello\nDate: Mon, 14 May 2001 16:39:00 -0700 (PDT)\nFrom: ann@example.com\nTo: bob@example.com\n"
     "Subject: Re: plan\n\none two three\n",
     {"id": 99162322, "date": dt.date(2001, 5, 14), "from": "ann@example.com", "recipients": ["bob@example.com"],
      "subject": "Re: plan", "body": "\none two three\n", "length": 3}),
    ("six recipient keys", "To: a, b\nCc: c\nBcc: c\nX-To: A B\nX-cc: C\nX-bcc:  D \n",
     {"recipients": [" D ", "C", "A B", "c", "c", "a, b"]}),
    ("blank recipients", "To: a\nX-cc: \nX-bcc: \t\n", {"recipients": ["a"]}),
    ("folded header", "To: a,\n\tb, c\n\nhi", {"recipients": ["a,"], "body": "\tb, c\n\nhi\n", "length": 2}),
    ("forwarded mail", "From: ann\nTo: bob\nSubject: fwd\n\nsee below\nFrom: Cy\nSent: Monday\nTo: Ann\nSubject: old\n",
     {"from": "Cy", "recipients": ["Ann", "bob"], "subject": "old", "body": "\nsee below\nSent: Monday\n", "length": 3}),
    ("nine dropped keys", "Mime-Version: 1\nContent-Type: t\nContent-Transfer-Encoding: e\nX-Folder: f\nX-Origin: o\n"
     "X-From: n\nX-FileName: n\n\nlunch\nTime: noon\nExtension: 12\n", {"body": "\nlunch\n"}),
    ("CRLF", "From: ann\r\nTo: bob\r\n\r\na b\r\n", {"from": "ann", "recipients": ["bob"], "body": "\r\na b\r\n", "length": 2}),
    ("near-miss headers", "Subject:\nFrom:ann\n To: bob\nCC: cy\n", {"body": "Subject:\nFrom:ann\n To: bob\nCC: cy\n", "length": 4}),
    ("extra spaces and newlines", "a  b \n\n\n", {"body": "a  b \n", "length": 4}),
    ("empty content", "", {"body": "\n"}),
    ("only newlines", "\n\n", {}),
    ("id collision 1", "Message-ID: Aa", {"id": 2112}),
    ("id collision 2", "Message-ID: BB", {"id": 2112}),
    ("id wraps", "Message-ID: polygenelubricants", {"id": -2147483648}),
    ("id surrogate pair", "Message-ID: \U0001F600", {"id": 1772899}),
    ("id empty", "Message-ID: ", {"id": 0}),
    ("last date wins", "Date: 2001-05-14T10:00:00\n\nDate: 2001-05-01T10:00:00\n", {"date": dt.date(2001, 5, 1), "body": "\n"}),
    ("bad last date", "Date: 2001-05-14T10:00:00\n\nDate: 05/01/2001\n", {"date": dt.date(2001, 5, 14), "body": "\n"}),
    ("carriage return inside a value", "From: a\rb\nFrom: c\n", {"from": "c", "body": "From: a\rb\n", "length": 2}),
    ("line separator at the end", "Subject: hi\u2028\n", {"subject": "hi"}),
    ("tab before value", "From:\tann\n", {"body": "From:\tann\n"}),
]

DEFAULTS = {"id": -1, "date": None, "from": "", "recipients": [], "subject": "", "body": "", "length": 1}


@pytest.fixture(scope="module")
def normalized(spark):
    raw = spark.createDataFrame([(name, content) for name, content, _ in CASES], "case string, content string")
    out = normalize_mails(raw, keep=("case",)).withColumn("length", batch_word_count(F.col("body")))
    return {r["case"]: r.asDict() for r in out.collect()}


@pytest.mark.parametrize("name,content,expected", CASES, ids=[c[0] for c in CASES])
def test_normalize_case(normalized, name, content, expected):
    row = normalized[name]
    want = {**DEFAULTS, **expected}
    assert {k: row[k] for k in want} == want


def test_one_record_per_row(spark):
    raw = spark.createDataFrame([(c,) for _, c, _ in CASES] * 3, "content string")
    assert normalize_mails(raw).count() == 3 * len(CASES)


DATES = [
    ("Mon, 14 May 2001 16:39:00 -0700 (PDT)", dt.date(2001, 5, 14), None),
    ("Fri, 4 May 2001 23:30:00 -0700 (PDT)", dt.date(2001, 5, 4), None),
    ("Tue, 14 May 2001 16:39:00 -0700", None, None),
    ("Mon, 14 MAY 2001 16:39:00", None, None),
    ("mon, 14 May 2001 16:39:00", None, None),
    ("14 May 2001 16:39:00 -0700", None, None),
    (" \t2023-01-15T10:20:30 ", dt.date(2023, 1, 15), dt.date(2023, 1, 15)),
    ("2023-01-15T10:20:30.123456", None, dt.date(2023, 1, 15)),
    ("2023-01-15T23:20:30-08:00", None, dt.date(2023, 1, 15)),
    ("2023-01-15t10:20:30", None, None),
    ("2023-01-15T10:20", None, None),
    ("2023-01-15", None, None),
    ("soon", None, None),
    ("", None, None),
    ("2001-02-30T10:00:00", None, None),
    ("2001-02-03T24:00:00", None, None),
]


def test_date_dialects(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in DATES], "v string")
    rows = df.select("v", archive_date(F.col("v")).alias("a"), stream_date(F.col("v")).alias("s")).collect()
    got = {r["v"]: (r["a"], r["s"]) for r in rows}
    assert got == {v: (a, s) for v, a, s in DATES}


WORD_COUNTS = [
    ("a b c\n", 3, 3),
    ("a\nb\tc\n", 1, 1),
    (" a  b\n", 4, 4),
    ("", 1, 1),
    ("a b ", 2, 3),
    ("  ", 0, 3),
    (None, None, None),
]


def test_word_counts(spark):
    df = spark.createDataFrame([(b,) for b, _, _ in WORD_COUNTS], "body string")
    rows = df.select(batch_word_count(F.col("body")).alias("b"), stream_word_count(F.col("body")).alias("s")).collect()
    assert [(r["b"], r["s"]) for r in rows] == [(b, s) for _, b, s in WORD_COUNTS]


def test_header_table_positions(spark):
    raw = spark.createDataFrame(
        [("m1", "From: a\n\tcont\nBody line\nX-Mailer: z\r\n\nTo: b\n"), ("m2", ""), ("m3", "\n\n")],
        "path string, content string",
    )
    rows = sorted((r["path"], r["pos"], r["key"], r["value"]) for r in header_table(raw).collect())
    assert rows == [("m1", 0, "From", "a"), ("m1", 3, "X-Mailer", "z"), ("m1", 5, "To", "b")]

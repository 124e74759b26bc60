"""Normalisation against a line-by-line Python reading of the rules, on random awkward mails.

The Python side follows the rules directly: split into lines, test each line
for the header form, keep the last value per field, and so on. It is slow
and simple on purpose; Spark must agree with it on every generated mail.
"""

import random
import re

from pyspark.sql import functions as F

from mailroom.functions.dates import archive_date
from mailroom.functions.text import batch_word_count
from mailroom.operators.normalize import normalize_mails
from mailroom.schema import KNOWN_KEYS, RECIPIENT_KEYS

# Line terminators that end a header value inside a line (besides \n, which splits lines).
TERMINATORS = "\r\u0085\u2028\u2029"
HEADER = re.compile(rf"([\w-]+): ([^\n{TERMINATORS}]*)[{TERMINATORS}]?", re.ASCII)

# Made-up building blocks for the generated mails.
KEYS = ["From", "To", "Cc", "Bcc", "X-To", "X-cc", "X-bcc", "Subject", "Message-ID", "Mime-Version",
        "X-Folder", "Time", "X-Mailer", "from", "TO", "X_y", "A-b-c", "Re"]
SEPARATORS = [": ", ":", " : ", ":\t", ":  "]
VALUES = ["ann@x.org", "", " ", "\t", "a, b", "é", "\r", "x\ry", "\u2028", "v\u0085", "日本",
          "  two  spaces ", "\U0001F600", '"Doe, Ann" <ann@x.org>']
BODY_LINES = ["", "hello world", "  ", "Subject:", "From:ann", "\t", "a\rb", "x  y", " lead"]
ENDINGS = ["", "\n", "\n\n", "\r\n", " "]


def random_mail(rng: random.Random) -> str:
    lines = []
    for _ in range(rng.randint(0, 12)):
        if rng.random() < 0.6:
            lines.append(rng.choice(KEYS) + rng.choice(SEPARATORS) + rng.choice(VALUES) + rng.choice(VALUES))
        else:
            lines.append(rng.choice(BODY_LINES))
    return "\n".join(lines) + rng.choice(ENDINGS)


def java_hash(text: str) -> int:
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def read_mail(content: str) -> dict:
    trimmed = content.rstrip("\n")
    lines = [] if content != "" and trimmed == "" else trimmed.split("\n")
    parsed = []
    for line in lines:
        m = HEADER.fullmatch(line)
        parsed.append((m.group(1), m.group(2), line) if m else (None, None, line))

    def last(key):
        values = [v for k, v, _ in parsed if k == key]
        return values[-1] if values else None

    message_id = last("Message-ID")
    recipients = [v for k, v, _ in parsed if k in RECIPIENT_KEYS]
    recipients = [v for v in reversed(recipients) if any(ord(c) > 0x20 for c in v)]
    body = "".join(line + "\n" for k, _, line in parsed if k not in KNOWN_KEYS)
    stripped = body.rstrip(" ")
    length = 1 if body == "" else 0 if stripped == "" else stripped.count(" ") + 1
    return {
        "id": -1 if message_id is None else java_hash(message_id),
        "from": last("From") or "",
        "recipients": recipients,
        "subject": last("Subject") or "",
        "body": body,
        "length": length,
    }


def test_spark_agrees_with_line_by_line_reading(spark):
    rng = random.Random(20240101)
    mails = [(i, random_mail(rng)) for i in range(2000)]
    raw = spark.createDataFrame(mails, "path int, content string")
    got = {
        r["path"]: r.asDict()
        for r in normalize_mails(raw, archive_date, keep=("path",))
        .withColumn("length", batch_word_count(F.col("body")))
        .collect()
    }
    for path, content in mails:
        row = got[path]
        assert {k: row[k] for k in ("id", "from", "recipients", "subject", "body", "length")} == read_mail(content), repr(
            content
        )

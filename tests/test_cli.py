"""The command-line launcher runs the batch job and single reports end to end."""

import json
import os

from mailroom.cli import main

# Made-up mails for the test.
MAILS = {
    "1.": "Message-ID: <1@x>\nDate: Mon, 14 May 2001 16:39:00 -0700 (PDT)\nFrom: ann@example.com\nTo: bob@example.com\n"
    "Subject: plan\n\none two three\n",
    "2.": "Message-ID: <2@x>\nDate: Tue, 15 May 2001 09:00:00 -0700 (PDT)\nFrom: bob@example.com\nTo: ann@example.com\n"
    "Cc: cy@example.com\nSubject: Re: plan\n\nok\n",
}


def _report(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-") and f.endswith(".json")]
    return json.loads("".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in parts))


def test_batch_and_report_commands(spark, scratch):
    mail_dir = os.path.join(scratch, "mail")
    os.makedirs(mail_dir)
    for name, text in MAILS.items():
        with open(os.path.join(mail_dir, name), "w", encoding="utf-8") as handle:
            handle.write(text)
    table = os.path.join(scratch, "table")
    overall, senders = os.path.join(scratch, "overall"), os.path.join(scratch, "senders")
    main(["batch", mail_dir, table, overall, senders, table])
    assert spark.read.parquet(table).count() == 2
    assert _report(overall)["avgNoOfRecipients"] == 1.5
    assert [e["sender"] for e in _report(senders)["statistics"]] == ["ann@example.com", "bob@example.com"]

    may = os.path.join(scratch, "may")
    main(["report", "overall", "2001-05-15", "-", may, table])
    assert _report(may)["avgLength"] == 1.0

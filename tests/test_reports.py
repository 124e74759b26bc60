"""Stored tables, interval reports and their sinks on two small hand-made tables."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql.utils import AnalysisException

from mailroom.operators.metrics import interval_filter
from mailroom.plans import reports
from mailroom.schema import MAIL_SCHEMA
from mailroom.sources.mail_tables import read_mail_tables, union_mail_tables

A_ROWS = [
    (1, dt.date(2001, 5, 1), "ann", ["x"], "", "a b c d\n"),
    (2, dt.date(2001, 5, 15), "ann", ["x", "y"], "", "a b c d e f\n"),
]
B_ROWS = [
    (3, dt.date(2001, 5, 31), "bob", [], "", "a b\n"),
    (4, dt.date(2001, 6, 1), "bob", ["x"], "", "a\n"),
    (5, None, "cy", ["x"], "", "a\n"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    a, b = str(root / "a"), str(root / "b")
    spark.createDataFrame(A_ROWS, MAIL_SCHEMA).write.parquet(a)
    # The second producer stores the columns in another order.
    spark.createDataFrame(B_ROWS, MAIL_SCHEMA).select("subject", "body", "recipients", "from", "date", "id").write.parquet(b)
    return a, b


CASES = [
    ("AB", "2001-05-01", "2001-06-01", (4.0, 1.0), {"ann": (5.0, 1.5), "bob": (2.0, 0.0)}),
    ("AB", None, None, (3.25, 1.0), {"ann": (5.0, 1.5), "bob": (1.5, 0.5)}),
    ("AAB", "2001-05-01", "2001-06-01", (4.4, 1.2), {"ann": (5.0, 1.5), "bob": (2.0, 0.0)}),
    ("AB", "2001-05-01", "2001-05-01", (0.0, 0.0), {}),
]


@pytest.mark.parametrize("names,start,end,overall,senders", CASES)
def test_reports(spark, tables, scratch, names, start, end, overall, senders):
    paths = [tables[0] if n == "A" else tables[1] for n in names]
    stamp = "2024-01-01 00:00:00"
    o = reports.write_overall_interval_report(spark, paths, start, end, os.path.join(scratch, "o"), stamp).collect()
    assert [(r["timestamp"], r["avgLength"], r["avgNoOfRecipients"]) for r in o] == [(stamp, *overall)]
    s = reports.write_sender_interval_report(spark, paths, start, end, os.path.join(scratch, "s"), stamp).collect()
    assert len(s) == 1 and s[0]["timestamp"] == stamp
    got = [(e["sender"], (e["avgLength"], e["avgNoOfRecipients"])) for e in s[0]["statistics"]]
    assert got == sorted(senders.items())


def test_report_is_one_json_line_with_both_keys(spark, tables, scratch):
    target = os.path.join(scratch, "o")
    reports.write_overall_interval_report(spark, list(tables), "2001-05-01", "2001-05-01", target, "s")
    parts = [f for f in os.listdir(target) if f.endswith(".json")]
    lines = [line for f in parts for line in open(os.path.join(target, f)).read().splitlines() if line]
    assert [json.loads(line) for line in lines] == [{"timestamp": "s", "avgLength": 0.0, "avgNoOfRecipients": 0.0}]


def test_existing_target_fails(spark, tables, scratch):
    target = os.path.join(scratch, "o")
    os.makedirs(target)
    with pytest.raises(AnalysisException):
        reports.write_overall_interval_report(spark, list(tables), None, None, target)


def test_empty_list_and_missing_column(spark, tables, scratch):
    with pytest.raises(ValueError):
        read_mail_tables(spark, [])
    with pytest.raises(ValueError):
        union_mail_tables([])
    partial = os.path.join(scratch, "partial")
    spark.read.parquet(tables[0]).drop("subject").write.parquet(partial)
    with pytest.raises(ValueError):
        read_mail_tables(spark, [tables[0], partial])


def test_union_by_name_keeps_repeats(spark, tables):
    mails = read_mail_tables(spark, [tables[0], tables[1], tables[0]])
    assert mails.columns == ["id", "date", "from", "recipients", "subject", "body"]
    assert sorted(r["id"] for r in mails.collect()) == [1, 1, 2, 2, 3, 4, 5]


def test_interval_drops_null_dates_even_unbounded(spark, tables):
    mails = read_mail_tables(spark, list(tables))
    assert sorted(r["id"] for r in interval_filter(mails).collect()) == [1, 2, 3, 4]
    assert interval_filter(mails, "2001-05-01", "2001-05-01").count() == 0


def test_batch_job_counts_only_listed_tables(spark, tables, scratch):
    ingest_target = os.path.join(scratch, "ingested")
    fresh = spark.createDataFrame([(9, dt.date(2001, 5, 2), "dee", ["x", "y", "z"], "", "w\n")], MAIL_SCHEMA)
    rows = reports.batch_mail_reports(
        spark, fresh, ingest_target, [tables[0]], os.path.join(scratch, "o"), os.path.join(scratch, "s"), "t"
    ).collect()
    got = {(r["scope"], r["sender"]): (r["mails"], r["avgLength"], r["avgNoOfRecipients"]) for r in rows}
    assert got == {("overall", None): (2, 5.0, 1.5), ("sender", "ann"): (2, 5.0, 1.5)}
    assert spark.read.parquet(ingest_target).count() == 1
    with_ingested = reports.batch_mail_reports(
        spark, fresh, os.path.join(scratch, "ingested2"), [tables[0], os.path.join(scratch, "ingested2")],
        os.path.join(scratch, "o2"), os.path.join(scratch, "s2"), "t",
    ).collect()
    assert {(r["scope"], r["sender"]): r["mails"] for r in with_ingested} == {
        ("overall", None): 3, ("sender", "ann"): 2, ("sender", "dee"): 1}


def test_sender_report_streams_one_sorted_json_line(spark, scratch):
    # Made-up senders: a null sender, an accented one and plain ASCII ones.
    rows = [
        (1, dt.date(2001, 5, 1), None, ["x"], "", "a\n"),
        (2, dt.date(2001, 5, 1), "zed", ["x", "y"], "", "a b\n"),
        (3, dt.date(2001, 5, 1), "émile", [], "", "a b c\n"),
        (4, dt.date(2001, 5, 1), "Zed", None, "", None),
        (5, dt.date(2001, 5, 1), "zed", ["x"], "", "a b c d\n"),
    ]
    table = os.path.join(scratch, "t")
    spark.createDataFrame(rows, MAIL_SCHEMA).write.parquet(table)
    target = os.path.join(scratch, "s")
    back = reports.write_sender_interval_report(spark, [table], None, None, target, "2024-01-01 00:00:00").collect()
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1 and parts[0].endswith(".json")
    text = "".join(open(os.path.join(target, f), encoding="utf-8").read() for f in parts)
    assert "\n" not in text.strip()
    report = json.loads(text)
    assert report["timestamp"] == "2024-01-01 00:00:00"
    assert [e.get("sender") for e in report["statistics"]] == [None, "Zed", "zed", "émile"]
    assert report["statistics"][2] == {"sender": "zed", "avgNoOfRecipients": 1.5, "avgLength": 3.0}
    assert "avgLength" not in report["statistics"][1]
    assert [e["sender"] for e in back[0]["statistics"]] == [None, "Zed", "zed", "émile"]


def test_sender_report_with_no_mail_is_an_empty_array(spark, tables, scratch):
    target = os.path.join(scratch, "s")
    reports.write_sender_interval_report(spark, list(tables), "2001-05-01", "2001-05-01", target, "t")
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert json.loads("".join(open(os.path.join(target, f)).read() for f in parts)) == {
        "timestamp": "t",
        "statistics": [],
    }


def test_metrics_views_answer_sql(spark, tables):
    from mailroom.operators.metrics import overall_averages_by_sql

    mails = interval_filter(read_mail_tables(spark, list(tables)), "2001-05-01", "2001-06-01")
    row = overall_averages_by_sql(spark, mails).collect()[0]
    assert (row["mails"], row["avgLength"], row["avgNoOfRecipients"]) == (3, 4.0, 1.0)
    assert spark.sql("SELECT count(*) AS n FROM email_by_sender_view").collect()[0]["n"] == 3

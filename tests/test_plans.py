"""Physical plans keep their shape: pushdown, pruning, no Python, bounded shuffles."""

import os

import pytest

from mailroom.functions.dates import archive_date
from mailroom.operators.aggregates import sender_averages
from mailroom.operators.metrics import interval_filter
from mailroom.operators.normalize import normalize_mails
from mailroom.operators.topk import most_used_words, top_statistics
from mailroom.plans import warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_normalisation_is_one_narrow_stage_without_python(spark, folder):
    text = plan(normalize_mails(warehouse.archive_listing(spark, folder), archive_date))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_interval_reaches_the_scan_and_prunes_columns(spark, folder):
    mails = interval_filter(warehouse.stored_mails(spark, folder), "2001-04-01", "2001-07-01")
    text = plan(sender_averages(mails))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2001-04-01), LessThan(date,2001-07-01)]" in text
    schemas = [line.split("ReadSchema: ")[1] for line in text.splitlines() if "FileScan parquet" in line]
    assert len(schemas) == 2
    for schema in schemas:
        fields = {field.split(":")[0] for field in schema[len("struct<"):].split(",") if ":" in field}
        assert {"date", "from", "body"} <= fields and not fields & {"id", "subject"}


def test_aggregations_combine_before_the_shuffle(spark, folder):
    text = plan(sender_averages(warehouse.stored_mails(spark, folder)))
    assert "partial_count" in text and "partial_avg" in text


def test_passages_are_found_and_dealt_out_once(spark, folder):
    text = plan(warehouse.archive_quoted_sources(spark, folder))
    assert text.count("FileScan parquet") == 1 and text.count("hashpartitioning(passage") == 1


def test_rankings_keep_k_rows_per_task_before_the_shuffle(spark, folder):
    mails = warehouse.stored_mails(spark, folder)
    assert "TakeOrderedAndProject" in plan(most_used_words(mails, 5))
    limits = [line for line in plan(top_statistics(mails, "date", 5)).splitlines() if "WindowGroupLimit" in line]
    assert any("kind" in line for line in limits) and any("occurrences" in line for line in limits)


def test_normalisation_reads_each_header_once(spark, folder):
    text = normalize_mails(warehouse.archive_listing(spark, folder), archive_date)._jdf.queryExecution().optimizedPlan()
    for key in ("Message-ID", "Date", "From", "Subject"):
        assert text.toString().count(f"(?:{key}): ") == 1


def test_long_runs_of_newlines_are_trimmed_in_linear_time(spark):
    content = "From: ann\n" + "\n" * 150_000 + "end" + "\n" * 150_000
    mails = normalize_mails(spark.createDataFrame([(content,)], "content string"), archive_date)
    assert mails.first()["body"] == "\n" * 150_000 + "end\n"

"""Invariants that hold on any input, checked on the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from mailroom.functions.dates import archive_date
from mailroom.functions.text import batch_word_count, stream_word_count
from mailroom.operators.aggregates import overall_averages, sender_averages
from mailroom.operators.normalize import normalize_mails
from mailroom.plans import warehouse


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return path


def test_normalisation_keeps_every_row(spark, folder):
    raw = warehouse.archive_listing(spark, folder)
    assert normalize_mails(raw, archive_date).count() == raw.count()


def test_batch_and_stream_word_counts_agree_on_normalised_bodies(spark, folder):
    mails = normalize_mails(warehouse.archive_listing(spark, folder), archive_date)
    body = F.col("body")
    differing = mails.where(batch_word_count(body) != stream_word_count(body))
    assert differing.count() == 0


def test_weighted_sender_averages_give_the_overall_average(spark, folder):
    mails = warehouse.stored_mails(spark, folder).where(F.col("body").isNotNull() & F.col("recipients").isNotNull())
    overall = overall_averages(mails).collect()[0]
    weighted = (
        sender_averages(mails)
        .agg(
            (F.sum(F.col("avgLength") * F.col("mails")) / F.sum("mails")).alias("length"),
            (F.sum(F.col("avgNoOfRecipients") * F.col("mails")) / F.sum("mails")).alias("recipients"),
        )
        .collect()[0]
    )
    assert weighted["length"] == pytest.approx(overall["avgLength"])
    assert weighted["recipients"] == pytest.approx(overall["avgNoOfRecipients"])

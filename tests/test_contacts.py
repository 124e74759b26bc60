"""Contact scores against a direct solution, replies over several days, merged copies and repeated daily runs."""

import datetime as dt
import os

import numpy as np

from mailroom.operators.contacts import contact_links, contact_ranking
from mailroom.operators.merge import merge_mails
from mailroom.operators.own_headers import reply_times
from mailroom.plans import warehouse
from mailroom.schema import MAIL_COLUMNS, MAIL_SCHEMA


def solved_scores(links):
    """Scores from the linear equations that define them."""
    people = sorted({link["writer"] for link in links} | {link["reader"] for link in links})
    number = {address: i for i, address in enumerate(people)}
    weight = np.zeros((len(people), len(people)))
    for link in links:
        weight[number[link["writer"]], number[link["reader"]]] = link["mails"]
    written = weight.sum(axis=1, keepdims=True)
    follow = np.where(written > 0, weight / np.maximum(written, 1), 1 / len(people))
    scores = np.linalg.solve(np.eye(len(people)) - 0.85 * follow.T, np.full(len(people), 0.15 / len(people)))
    return dict(zip(people, scores))


def check_scores(mails):
    expected = solved_scores(contact_links(mails).collect())
    ranked = {row["address"]: row for row in contact_ranking(mails).collect()}
    assert ranked.keys() == expected.keys()
    assert all(abs(ranked[a]["score"] / expected[a] - 1) < 1e-3 for a in expected)
    return ranked


def test_scores_of_stored_mails(spark, data_root):
    ranked = check_scores(warehouse.stored_mails(spark, os.path.join(data_root, "sf0.001")))
    assert abs(sum(row["score"] for row in ranked.values()) - 1) < 1e-6


def test_contacts_of_odd_rows(spark):
    # Made-up mails: two who only write to each other, a self-copy, display names, nulls and no address at all.
    rows = [
        (1, None, '"Doe, Ann" <ANN@x.org>', ["bob@x.org, Bob@X.org", None], "", ""),
        (2, None, "bob@x.org", ["ann@x.org"], "", ""),
        (3, None, "ann@x.org", ["ann@x.org", "cy@x.org"], "", ""),
        (4, None, None, ["cy@x.org"], "", ""),
        (5, None, "a@b@c", ["cy@x.org"], "", ""),
        (6, None, "dee@x.org", None, "", ""),
    ]
    ranked = check_scores(spark.createDataFrame(rows, MAIL_SCHEMA))
    assert {address: row["received"] for address, row in ranked.items()} == {"ann@x.org": 1, "bob@x.org": 1, "cy@x.org": 1}
    assert contact_ranking(spark.createDataFrame([], MAIL_SCHEMA)).count() == 0


def test_reply_answers_latest_mail_to_its_writer(spark):
    def mail(day, clock, sender, reader, subject):
        return f"Date: {day}T{clock}\nFrom: {sender}\nTo: {reader}\nSubject: {subject}\n\nFrom: quoted@x.org\n"

    # Made-up mails of one thread.
    files = [
        ("a", mail("2001-05-01", "10:00:00", "ann@x.org", "bob@x.org", "plan")),
        ("b", mail("2001-05-01", "11:00:00", "ann@x.org", "cy@x.org", "Fw: plan")),
        ("c", mail("2001-05-04", "10:00:01", "bob@x.org", "ann@x.org", "RE: plan")),
        ("d", mail("2001-05-04", "10:00:01", "bob@x.org", "ann@x.org", "Re: Re: plan ")),
        ("e", mail("2001-05-04", "10:00:06", "Ann <ANN@x.org>", "bob@x.org", "re: fwd: Plan")),
        ("f", mail("2001-05-04", "10:00:07", "dee@x.org", "bob@x.org", "Re: plan")),
        ("g", mail("no date", "", "bob@x.org", "ann@x.org", "Re: plan")),
    ]
    found = reply_times(spark.createDataFrame(files, "path string, content string")).collect()
    assert {(r["path"], r["answered_path"], r["seconds"]) for r in found} == {
        ("c", "a", 3 * 86400 + 1),
        ("d", "a", 3 * 86400 + 1),
        ("e", "c", 5),
    }


def test_merging_twice_changes_no_mail(spark, data_root):
    folder = os.path.join(data_root, "odd")
    tables = [spark.read.parquet(warehouse.table_path(folder, name)) for name in warehouse.STORED_TABLES]
    once = merge_mails(tables).cache()
    again = merge_mails([once])
    assert once.agg({"copies": "sum"}).first()[0] == sum(table.count() for table in tables)
    assert again.where("copies <> 1").count() == 0
    assert once.select(*MAIL_COLUMNS).exceptAll(again.select(*MAIL_COLUMNS)).count() == 0


def test_merging_ignores_blanks_after_a_body_but_not_inside(spark):
    # Made-up bodies with very many blanks, which a backtracking pattern would try over and over.
    gap = " " * 150_000
    rows = [(1, None, "", [], "", f"a{gap}b"), (1, None, "", [], "", f"a{gap}b{gap}\n"), (1, None, "", [], "", f"a {gap}b")]
    merged = merge_mails([spark.createDataFrame(rows, MAIL_SCHEMA)]).collect()
    assert sorted(row["copies"] for row in merged) == [1, 2]

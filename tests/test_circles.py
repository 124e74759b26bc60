"""Communities, recipient groups, long reply chains and summaries, against plain restatements."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import assert_same_rows, duckdb_over
from mailroom.operators import communities, conversations, mailboxes, recipient_groups, summaries
from mailroom.plans import warehouse
from mailroom.schema import MAIL_SCHEMA
from mailroom.session import new_work_dir


def quality(ties, member):
    """Modularity: the share of ties inside communities, less what chance would put there."""
    total = sum(weight for *_, weight in ties)
    inside = sum(weight for a, b, weight in ties if member[a] == member[b])
    strength = Counter()
    for a, _, weight in ties:
        strength[member[a]] += weight
    return inside / total - sum((s / total) ** 2 for s in strength.values())


def test_communities_of_planted_circles(spark):
    # Made-up circles of eight people who write to each other, and now and then to anybody.
    rnd = random.Random(3)
    people = [[f"p{i}@c{circle}.org" for i in range(8)] for circle in range(6)]
    everybody = sum(people, [])
    mails = [(1, None, a, [rnd.choice(circle)], "", "") for circle in people for a in circle for _ in range(12)]
    mails += [(1, None, rnd.choice(everybody), [rnd.choice(everybody)], "", "") for _ in range(60)]
    mails += [(1, None, "alone@x.org", ["alone@x.org"], "", ""), (1, None, None, None, None, None)]
    table = spark.createDataFrame(mails, MAIL_SCHEMA)
    found = {row["address"]: row["community"] for row in communities.contact_communities(table).collect()}
    assert found == {address: min(circle) for circle in people for address in circle}
    ties = [tuple(row) for row in communities.contact_ties(table).collect()]
    assert quality(ties, found) > 0.6
    assert communities.contact_communities(table.limit(0)).count() == 0


def test_communities_are_connected(spark):
    ties = [("a", "b"), ("c", "d"), ("d", "e"), ("b", "x")]
    table = spark.createDataFrame([(*pair, 1) for tie in ties for pair in (tie, tie[::-1])], "a string, b string, weight long")
    members = spark.createDataFrame([(n, "one") for n in "abcde"] + [("x", "two")], "node string, community string")
    parts = {row["node"]: row["community"] for row in communities.connected_parts(members, table).collect()}
    assert parts == {"a": "a", "b": "a", "c": "c", "d": "c", "e": "c", "x": "x"}


def closed_sets(rows, least):
    """All sets of two or more on `least` rows that no further member fits without losing rows."""
    found = set()
    for size in range(1, len(rows) + 1):
        for chosen in combinations(rows, size):
            common = frozenset.intersection(*chosen)
            holders = sum(common <= row for row in rows)
            if len(common) > 1 and holders >= least:
                found.add((tuple(sorted(common)), holders))
    return found


def test_recipient_groups_equal_all_closed_sets(spark, monkeypatch):
    monkeypatch.setattr(recipient_groups, "GROUPS_AT_ONCE", 3)
    rnd = random.Random(5)
    rows = [frozenset(f"{name}@x.org" for name in rnd.sample("abcdefg", rnd.randint(2, 6))) for _ in range(14)]
    mails = [(1, None, "", [", ".join(map(str.upper, row)), None], "", "") for row in rows]
    mails += [(1, None, "", None, "", ""), (1, None, "", [], "", "")]
    found = recipient_groups.recipient_groups(spark.createDataFrame(mails, MAIL_SCHEMA), least_mails=3).collect()
    assert len(found) > 10 and {(tuple(row["members"]), row["mails"]) for row in found} == closed_sets(rows, 3)


def test_a_list_of_hundreds_is_one_group(spark):
    # Made-up list mails: without the rule on further members, 2 ** 300 groups.
    everybody = ", ".join(f"p{i}@x.org" for i in range(300))
    mails = spark.createDataFrame([(1, None, "", [everybody], "", "")] * 6, MAIL_SCHEMA)
    rows = recipient_groups.recipient_groups(mails).collect()
    assert [(len(row["members"]), row["mails"]) for row in rows] == [(300, 6)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recipient_groups_of_stored_mails(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    found = warehouse.stored_recipient_groups(spark, tables)
    assert_same_rows(found, duckdb_over(tables), recipient_groups.RECIPIENT_GROUPS_SQL)


def test_long_reply_chains_lead_to_their_root(spark):
    links = [(f"{i:03}", f"{i - 1:03}") for i in range(1, 200)] + [("x", "150"), ("z", "y")]
    random.Random(7).shuffle(links)
    found = conversations.follow_to_roots(spark.createDataFrame(links, "path string, answered_path string")).collect()
    want = {(f"{i:03}", "000", i) for i in range(1, 200)} | {("x", "000", 151), ("z", "y", 1)}
    assert {tuple(row) for row in found} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_add_up_to_the_report_over_all_mails(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    report = warehouse.stored_mail_summaries(spark, tables).cache()
    exact = duckdb_over(tables).sql(summaries.SUMMARY_REPORT_SQL)
    assert report.columns == list(exact.columns)
    found = {row[:3]: row[3:] for row in map(tuple, report.collect())}
    want = {row[:3]: row[3:] for row in exact.fetchall()}
    assert found.keys() == want.keys() and len(found) == report.count()
    for key, (mails, length, recipients, senders) in want.items():
        assert found[key][:3] == (mails, pytest.approx(length), pytest.approx(recipients))
        assert abs(found[key][3] - senders) <= 0.1 * senders
    assert summaries.summary_report(summaries.monthly_summaries(spark.createDataFrame([], MAIL_SCHEMA))).count() == 0


def test_one_mailbox_is_read_without_the_others(spark):
    # Made-up mails, one to an address too long for a folder's name.
    long_one = "x" * 300 + "@x.org"
    files = [("a", f"From: ann@x.org\nTo: ANN@x.org, {long_one}\n\nTo: quoted@x.org\n"), ("b", "From: nobody\n"), ("c", "To: a=b/c@x.org\n")]
    target = new_work_dir(spark, "mailboxes")
    mailboxes.write_mailboxes(mailboxes.person_mailboxes(spark.createDataFrame(files, "path string, content string")), target)
    rows = defaultdict(list)
    for row in mailboxes.read_mailboxes(spark, target).collect():
        rows[row["address"]].append((row["path"], row["wrote"], row["received"], row["content"]))
    assert rows == {
        "ann@x.org": [("a", True, True, files[0][1])],
        long_one: [("a", False, True, files[0][1])],
        "a=b/c@x.org": [("c", False, True, files[2][1])],
    }
    for address in rows:
        one = mailboxes.read_mailboxes(spark, target, address)
        assert [row["address"] for row in one.collect()] == [address]
        assert "PartitionFilters: [isnotnull(mailbox" in one._jdf.queryExecution().toString()

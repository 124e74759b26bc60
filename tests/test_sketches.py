"""Approximate statistics stay within their stated error of the exact answers."""

import os

import pytest

from compare import duckdb_over
from mailroom.plans import warehouse

LENGTH_SQL = r"""
CASE WHEN body IS NULL THEN NULL WHEN body = '' THEN 1 WHEN rtrim(body, ' ') = '' THEN 0
     ELSE length(rtrim(body, ' ')) - length(replace(rtrim(body, ' '), ' ', '')) + 1 END
"""
MAILS_SQL = """
SELECT date, "from", body FROM mail_store UNION ALL SELECT date, "from", body FROM mail_store_b
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables under TEST_DATA_DIR")
    return folder, duckdb_over(folder)


def test_distinct_senders_within_15_percent(spark, tables):
    folder, con = tables
    exact = dict(
        con.sql(
            f"""SELECT date_trunc('month', date)::DATE, count(DISTINCT CASE WHEN "from" <> '' THEN "from" END)
            FROM ({MAILS_SQL}) WHERE date IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    rows = warehouse.monthly_distinct_senders_approx(spark, folder).collect()
    assert {r["month"] for r in rows} == set(exact)
    for r in rows:
        assert abs(r["approx_senders"] - exact[r["month"]]) <= 0.15 * exact[r["month"]]


def test_length_quantiles_within_rank_error(spark, tables):
    folder, con = tables
    lengths = {}
    for month, length in con.sql(
        f"SELECT date_trunc('month', date)::DATE, {LENGTH_SQL} AS n FROM ({MAILS_SQL}) "
        "WHERE date IS NOT NULL AND body IS NOT NULL"
    ).fetchall():
        lengths.setdefault(month, []).append(length)
    rows = warehouse.monthly_length_quantiles_approx(spark, folder).collect()
    assert {r["month"] for r in rows} == set(lengths)
    for r in rows:
        values = sorted(lengths[r["month"]])
        n = len(values)
        assert r["mails"] == n
        slack = max(1, 0.01 * n)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in values
            below = sum(v < got for v in values)
            at_most = sum(v <= got for v in values)
            # Some rank of the returned value lies within q*n +- 1% of n.
            assert below - slack <= q * n <= at_most + slack


def test_frequent_words_within_bounds(spark, tables):
    folder, con = tables
    exact = dict(
        con.sql(
            f"""SELECT w, count(*) FROM (SELECT unnest(regexp_split_to_array(lower(body), '[ \\t\\n\\r\\f\\x0B]+')) AS w
            FROM ({MAILS_SQL}) WHERE body IS NOT NULL) WHERE w <> '' GROUP BY 1"""
        ).fetchall()
    )
    total = sum(exact.values())
    frequent = warehouse.twenty_frequent_words_approx(spark, folder)
    assert "Python" not in frequent._jdf.queryExecution().executedPlan().toString()
    rows = frequent.collect()
    words = [r["word"] for r in rows]
    assert len(words) == len(set(words)) == min(20, len(exact))
    for r in rows:
        assert abs(r["est_occurrences"] - exact[r["word"]]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {w for w, c in exact.items() if c > twentieth + 0.002 * total}
    assert must <= set(words)

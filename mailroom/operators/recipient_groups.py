"""Informal distribution lists: people who are regularly written to together.

A group is kept only if nobody could join it without losing mails, so a list
of four hundred people is one group and not all of its subsets. Groups are
grown from smaller ones. For each group, every task counts who else stands on
the group's mails, which shows at once who always does (and so belongs to the
group) and who may extend it.

A group needs a share of all mails. So the number of people who can be in one,
and of groups, depends on that share and not on how many mails there are;
what a task holds, and what travels to the driver, does not grow with the mails.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.addresses import MAIL_ADDRESSES_SQL, mail_addresses
from mailroom.operators.aggregates import STORED_MAILS_SQL
from mailroom.session import stored

#: Mails that a group needs: this many, and this share of all.
LEAST_MAILS, LEAST_SHARE = 5, 0.005
#: Groups that are counted in one pass over the mails.
GROUPS_AT_ONCE = 2_000


def companions(mails: DataFrame, groups: list[frozenset[int]], people: int) -> np.ndarray:
    """How many mails hold each group (a row each) together with each person (a column each).

    ``mails`` has ``members``, an array of numbers below ``people``, and ``times``, how many mails have just these.
    """
    wanted = np.zeros((people, len(groups)), np.float32)
    for column, group in enumerate(groups):
        wanted[list(group), column] = 1
    sizes = np.array([len(group) for group in groups])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(groups), people))
        for frame in frames:
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                there = np.zeros((len(part), people), np.float32)
                there[np.repeat(np.arange(len(part)), part["members"].str.len()), np.concatenate(part["members"].to_numpy())] = 1
                holds = (there @ wanted == sizes) * part["times"].to_numpy()[:, None]
                found += holds.T.astype(float) @ there
        rows, columns = found.nonzero()
        yield pd.DataFrame({"row": rows, "person": columns, "mails": found[rows, columns].astype(np.int64)})

    sums = np.zeros((len(groups), people), np.int64)
    counted = mails.mapInPandas(count, "row long, person long, mails long").groupBy("row", "person").agg(F.sum("mails").alias("mails"))
    frame = counted.toPandas()
    sums[frame["row"], frame["person"]] = frame["mails"]
    return sums


def closed_groups(mails: DataFrame, people: int, least: int) -> Iterator[tuple[list[int], int]]:
    """Every group of two or more on ``least`` mails that nobody can join without losing mails, with its mails.

    A group is extended only by people with higher numbers than the last one
    added, and dropped if somebody with a lower number always comes along:
    it is then found from that person. So each group comes up once.
    """
    tried = [(frozenset([person]), person) for person in range(people)]
    while tried:
        now, tried = tried[:GROUPS_AT_ONCE], tried[GROUPS_AT_ONCE:]
        sums = companions(mails, [group for group, _ in now], people)
        for (group, last), row in zip(now, sums):
            size = row[last]
            whole = frozenset(np.flatnonzero(row == size).tolist())
            if any(person < last for person in whole - group):
                continue
            if len(whole) > 1:
                yield sorted(whole), int(size)
            further = [person for person in np.flatnonzero(row >= least).tolist() if person > last and person not in whole]
            tried += [(whole | {person}, person) for person in further]


def recipient_groups(mails: DataFrame, least_mails: int = LEAST_MAILS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Groups of people together among the recipients of enough mails: ``members`` in order, and ``mails``.

    Groups may overlap. Repeated mails count each time.
    """
    named = mails.select(mail_addresses(F.array_join("recipients", "\n")).alias("people"))
    least = max(least_mails, ceil(round(named.count() * least_share, 6)))
    frequent = named.select(F.explode("people").alias("address")).groupBy("address").count().where(F.col("count") >= least)
    addresses = sorted((row["address"] for row in frequent.collect()), key=str.encode)
    spark = mails.sparkSession
    if not addresses:
        return spark.createDataFrame([], "members array<string>, mails bigint")
    # Equal sets of frequent people become one row before the groups are counted.
    known = F.array(*map(F.lit, addresses))
    members = F.array_sort(F.transform(F.array_intersect("people", known), lambda address: F.array_position(known, address) - 1))
    sets = named.select(members.alias("members")).where(F.size("members") > 0).groupBy("members").agg(F.count(F.lit(1)).alias("times"))
    groups = closed_groups(stored(sets, "recipient-sets"), len(addresses), least)
    rows = [([addresses[person] for person in group], size) for group, size in groups]
    return spark.createDataFrame(rows, "members array<string>, mails bigint")


# DuckDB statement of the groups of two and more people, grown person by person; for tables without very large groups.
RECIPIENT_GROUPS_SQL = (
    STORED_MAILS_SQL.replace("WITH mails", "WITH RECURSIVE mails", 1)
    + f""", rows AS (
    SELECT row_number() OVER () AS n, {MAIL_ADDRESSES_SQL.format(text="array_to_string(recipients, chr(10))")} AS people FROM mails
), entries AS (SELECT n, unnest(people) AS address FROM rows),
needed AS (SELECT greatest(5, ceil(count(*) * 0.005)) AS least FROM mails),
frequent AS (SELECT address FROM entries, needed GROUP BY address, least HAVING count(*) >= least),
together AS (
    SELECT [address] AS members, list(n) AS holders FROM entries SEMI JOIN frequent USING (address) GROUP BY address
    UNION ALL
    SELECT list_append(members, address), list(n)
    FROM (SELECT members, unnest(holders) AS n FROM together) JOIN entries USING (n) SEMI JOIN frequent USING (address)
    WHERE address > members[-1]
    GROUP BY members, address HAVING count(*) >= (SELECT least FROM needed)
), sized AS (SELECT members, len(holders) AS mails FROM together)
SELECT members, mails FROM sized s
WHERE len(members) > 1 AND NOT EXISTS (
    SELECT 1 FROM sized w WHERE w.mails = s.mails AND len(w.members) > len(s.members) AND list_has_all(w.members, s.members))
"""
)

"""Connected components of a link table, without gathering any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.llm.shared import store


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns `node` and `root`, the component's smallest node.

    `links` has the columns `a` and `b`; nulls, loops and repeated links are ignored. Each round points every node's
    larger, then its smaller neighbours at the smallest node in reach, until the links are stars around the roots. That
    takes a number of rounds near the logarithm of the longest path. A node's minimum is combined before each shuffle. Links
    are written as tables between the steps: the planner then knows their size, which it would else multiply in each join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = store(links.distinct(), "links")
    before = None
    while (now := _digest(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Every row now points from a node to a smaller one; point all of a node's smaller neighbours at the smallest.
        larger = store(larger.where("a <> b").distinct(), "links")
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = store(smaller.union(nearest).where("a <> b").distinct(), "links")
    return stars.toDF("node", "root")


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

"""Circles of people in the stored mails who write mostly to each other.

A grouping is good if far more mails stay inside its communities than would
by chance (its modularity). People start alone and move, again and again, to
the neighbouring community that gains most. Once few still move, every
community becomes one node and the same begins anew between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.operators.contacts import contact_links
from mailroom.session import stored

#: Turns in which nodes may move before communities are joined, and the share of nodes below which that happens earlier.
TURNS, FEW_MOVES = 12, 0.01


def contact_ties(mails: DataFrame) -> DataFrame:
    """Mails between two people, whoever wrote: ``a``, ``b`` and ``weight``, in both directions."""
    links = contact_links(mails).select(F.col("writer").alias("a"), F.col("reader").alias("b"), "mails")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "mails"))
    return both.groupBy("a", "b").agg(F.sum("mails").alias("weight"))


def move_nodes(ties: DataFrame, total: int) -> DataFrame:
    """The ``community`` of every ``node`` of the ties after moving to the neighbours where it gains most.

    In each turn only half of the nodes, chosen by a hash, may move; if all
    did at once, neighbours would keep swapping places.
    """
    nodes = ties.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength"))
    nodes = nodes.withColumn("community", F.col("node")).withColumn("moved", F.lit(False))
    nodes = stored(nodes, "community-nodes")
    count = nodes.count()
    between = ties.where(F.col("a") != F.col("b"))
    for turn in range(TURNS):
        of_neighbour = nodes.select(F.col("node").alias("b"), "community")
        pulls = between.join(of_neighbour, "b").select(F.col("a").alias("node"), "community", "weight")
        pulls = pulls.unionByName(nodes.select("node", "community", F.lit(0).cast("long").alias("weight")))
        pulls = pulls.groupBy("node", "community").agg(F.sum("weight").alias("pull"))
        sizes = nodes.groupBy("community").agg(F.sum("strength").alias("size"))
        options = pulls.join(sizes, "community").join(nodes.select("node", "strength", F.col("community").alias("own")), "node")
        stays = F.col("community") == F.col("own")
        by_chance = F.col("strength") * (F.col("size") - F.when(stays, F.col("strength")).otherwise(0)) / F.lit(float(total))
        options = options.withColumn("gain", F.col("pull") - by_chance)
        best = options.groupBy("node", "strength", "own").agg(
            F.max(F.struct("gain", "community")).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("stay")
        )
        turns = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        moves = turns & (F.col("best.gain") > F.col("stay") + 1e-9)
        settled = F.when(moves, F.col("best.community")).otherwise(F.col("own"))
        nodes = stored(best.select("node", "strength", settled.alias("community"), moves.alias("moved")), "community-nodes")
        # With half of the nodes at rest, one quiet turn does not mean that all are content.
        if nodes.where("moved").count() < FEW_MOVES * count and turn:
            break
    return nodes.select("node", "community")


def connected_parts(members: DataFrame, ties: DataFrame) -> DataFrame:
    """Communities cut into parts that ties connect, each named by its smallest node.

    Names spread from neighbour to neighbour; a community is only a few steps wide.
    """
    there = members.select(F.col("node").alias("b"), F.col("community").alias("other"))
    inside = ties.join(members.withColumnRenamed("node", "a"), "a").join(there, "b").where(F.col("community") == F.col("other"))
    inside = stored(inside.select("a", "b"), "community-ties")
    named = members.select("node", F.col("node").alias("community"), F.lit(True).alias("renamed"))
    while not named.where("renamed").isEmpty():
        heard = inside.join(named.select(F.col("node").alias("b"), "community"), "b").groupBy(F.col("a").alias("node"))
        heard = heard.agg(F.min("community").alias("heard"))
        smaller = F.col("heard") < F.col("community")
        named = named.join(heard, "node", "left").select(
            "node", F.least("community", "heard").alias("community"), F.coalesce(smaller, F.lit(False)).alias("renamed")
        )
        named = stored(named, "community-names")
    return named.drop("renamed")


def contact_communities(mails: DataFrame) -> DataFrame:
    """The community of every linked address: ``address`` and ``community``, its smallest address.

    Ties connect all members of a community. Repeated mails strengthen ties each time.
    """
    ties = stored(contact_ties(mails), "contact-ties")
    total = ties.agg(F.sum("weight")).first()[0] or 0
    members = ties.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct()
    between, before = ties, None
    while total and (count := members.select("community").distinct().count()) != before:
        before = count
        joined = move_nodes(between, total)
        members = members.join(joined.toDF("community", "joined"), "community").select("node", F.col("joined").alias("community"))
        members = stored(members, "community-members")
        ends = joined.toDF("a", "of_a"), joined.toDF("b", "of_b")
        between = between.join(ends[0], "a").join(ends[1], "b").groupBy(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
        between = stored(between.agg(F.sum("weight").alias("weight")), "community-ties")
    return connected_parts(members, ties).toDF("address", "community")

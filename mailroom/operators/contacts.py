"""Who stands where in the network of who writes to whom.

Every mail links its writer to each of its readers. A person's score is the
share of time that a reader spends there who keeps following links, heavier
ones more often, and now and then starts anew at random (PageRank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailroom.functions.addresses import mail_addresses

# Chance of following a link instead of starting anew.
FOLLOW = 0.85


def contact_links(mails: DataFrame) -> DataFrame:
    """Mails per pair of writer and reader address; nobody links to themselves."""
    named = mails.select(
        mail_addresses(F.col("from")).alias("writers"),
        mail_addresses(F.array_join("recipients", "\n")).alias("readers"),
    )
    pairs = named.select(F.explode("writers").alias("writer"), "readers").select("writer", F.explode("readers").alias("reader"))
    return pairs.where(F.col("writer") != F.col("reader")).groupBy("writer", "reader").agg(F.count(F.lit(1)).alias("mails"))


def contact_ranking(mails: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Mails received and score of every linked address; the scores add up to 1.

    Scores are refined until none changes by more than ``tolerance`` of
    itself. What is then left to come is below six times that, as each step
    shrinks the changes by :data:`FOLLOW` or more. Each step joins the links
    with the scores and is checkpointed, so that the plan stays short.
    """
    links = contact_links(mails).checkpoint()
    ends = links.select(F.col("writer").alias("address"), F.lit(0).cast("long").alias("received"), F.col("mails").alias("sent"))
    ends = ends.unionByName(links.select(F.col("reader").alias("address"), F.col("mails").alias("received"), F.lit(0).alias("sent")))
    people = ends.groupBy("address").agg(F.sum("received").alias("received"), F.sum("sent").alias("sent")).checkpoint()
    count = people.count()
    written = people.select(F.col("address").alias("writer"), "sent")
    shares = links.join(written, "writer").select("writer", "reader", (F.col("mails") / F.col("sent")).alias("share")).checkpoint()

    scores = people.withColumn("score", F.lit(1.0 / max(1, count)))
    silent = F.sum(F.when(F.col("sent") == 0, F.col("score")).otherwise(0.0))
    idle, change = scores.agg(silent).first()[0], 1.0
    while count and change > tolerance:
        passed = shares.join(scores.select(F.col("address").alias("writer"), "score"), "writer")
        passed = passed.groupBy(F.col("reader").alias("address")).agg(F.sum(F.col("share") * F.col("score")).alias("passed"))
        renewed = F.lit((1 - FOLLOW + FOLLOW * idle) / count) + FOLLOW * F.coalesce("passed", F.lit(0.0))
        scores = scores.withColumnRenamed("score", "before").join(passed, "address", "left")
        scores = scores.select("address", "received", "sent", "before", renewed.alias("score")).checkpoint()
        idle, change = scores.agg(silent, F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()
        scores = scores.drop("before")
    return scores.select("address", "received", "score")

"""Text quality by hierarchical empirical Bayes.

A classifier judges each document by the form of its text. Documents of one host, and of one path of a host, tend to be
alike, so their average adds evidence. An average over few documents says little, though: a path's is drawn to its
host's and a host's to that of the whole corpus, the more so the fewer documents it has. How strongly is estimated from
how much hosts, and the paths within them, really differ.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.labelled import fit_logistic, held_out, labelled_sample, logistic
from mailroom.llm.shared import corpus_table, materialize

#: Labelled documents that the classifier is fitted to, at most.
MAX_LABELLED = 20_000
#: The classifier's chances stay this far from 0 and 1.
MARGIN = 1e-4
#: Paths whose averages are sent to all tasks; more are joined by a shuffle.
BROADCAST_PATHS = 10_000
UPPER, LETTERS = bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
DIGITS, SPACES = b"0123456789", b" \t\n\r\x0b\x0c"


def text_form(text: str | None) -> list[float]:
    """Measures of a text's form, each from 0 to about 1; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()
    n_bytes, n_words = max(1, len(data)), max(1, len(words))

    def share(kept: bytes) -> float:
        return 1 - len(data.translate(None, kept)) / n_bytes

    lines = [line for line in data.split(b"\n") if line]
    symbols = 1 - share(LETTERS + DIGITS + SPACES + b".,;:'\"()-")
    counts = Counter(words)
    return [
        1 - symbols if data else 0.0,
        share(UPPER),
        share(DIGITS),
        share(SPACES),
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        len(set(lines)) / max(1, len(lines)),
        min(1.0, np.log1p(len(words)) / 10),
        min(1.0, n_bytes / n_words / 20),
        sum(a == b for a, b in zip(words, words[1:])) / n_words,
    ]


def fit(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and intercept for the measures of `text_form`, from a bounded sample of labelled documents."""

    @F.pandas_udf("array<double>")
    def forms(texts: pd.Series) -> pd.Series:
        return pd.Series([text_form(text) for text in texts], dtype=object)

    sample = labelled_sample(documents, labels, "quality", MAX_LABELLED)
    rows = sample.select("label", forms("text").alias("form")).toPandas()
    if not len(rows):
        return np.zeros(len(text_form(""))), 0.0
    return fit_logistic(np.stack(rows["form"]), rows["label"].to_numpy(), ridge=0.01)


def log_odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def _strength(groups: DataFrame, towards: str) -> float:
    """How many documents the average `towards` which groups are drawn is worth.

    Method of moments: the spread of the groups' averages beyond what chance alone gives them is real. The less of it,
    the stronger the pull. `groups` has `n`, `total` and the average of the level above.
    """
    mean = F.col("total") / F.col("n")
    above = F.col(towards)
    spread, chance, count = (
        groups.where("n > 1")
        .agg(F.sum(F.col("n") * (mean - above) ** 2), F.sum(above * (1 - above)), F.sum("n"))
        .first()
    )
    real = max(0.0, ((spread or 0.0) - (chance or 0.0)) / (count or 1))
    variance = (chance or 0.0) / max(1, groups.where("n > 1").count())
    return float(min(1e6, max(1.0, variance / real - 1))) if real else 1e6


def site_averages(judged: DataFrame) -> tuple[DataFrame, float]:
    """The drawn average of every path (`of_host`, `of_path`, `site`), and the average of the whole corpus."""
    sums = [F.count("*").alias("n"), F.sum("classifier").alias("total")]
    paths = materialize(judged.groupBy("host", "path").agg(*sums))
    whole = paths.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).withColumn("whole", F.lit(whole))
    pull = _strength(hosts, "whole")
    average = (F.col("total") + pull * whole) / (F.col("n") + pull)
    hosts = hosts.select(F.col("host").alias("of"), average.alias("host_average"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("of")))
    pull = _strength(paths, "host_average")
    site = (F.col("total") + pull * F.col("host_average")) / (F.col("n") + pull)
    return paths.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), site.alias("site")), whole


def quality_scores(documents: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """Quality of each document: `row` (all its columns), `classifier` (by its text alone), `site` and `score`.

    The last three are chances from 0 to 1 that the document is good; `site` is that of its path. Null hosts form one
    host, null paths one path of each host. Without labels every document is even. Repeated rows are scored alike and
    each count.
    """
    weights, intercept = fit(documents, labels)

    @F.pandas_udf("double")
    def judge(texts: pd.Series) -> pd.Series:
        forms = np.array([text_form(text) for text in texts]).reshape(len(texts), len(weights))
        return pd.Series(np.clip(logistic(forms @ weights + intercept), MARGIN, 1 - MARGIN))

    sites = [F.col(host).alias("host"), F.col(path).alias("path")]
    averages, whole = site_averages(documents.select(*sites, judge("text").alias("classifier")))
    averages = materialize(averages)
    if averages.count() <= BROADCAST_PATHS:
        averages = F.broadcast(averages)
    judged = documents.select(F.struct("*").alias("row"), *sites, judge("text").alias("classifier"))
    same = F.col("host").eqNullSafe(F.col("of_host")) & F.col("path").eqNullSafe(F.col("of_path"))
    total = log_odds(F.col("classifier")) + log_odds(F.col("site")) - log_odds(F.lit(whole))
    return judged.join(averages, same).select("row", "classifier", "site", (1 / (1 + F.exp(-total))).alias("score"))


def good_documents(documents: DataFrame, labels: DataFrame, host: str, path: str) -> DataFrame:
    """The documents that are more likely good than not, with all their columns."""
    return quality_scores(documents, labels, host, path).where("score >= 0.5").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, with their source as host and their language as its path; 0.5 or more is good."""
    documents, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    scored = quality_scores(documents, labels, host="source", path="lang").withColumn("good", F.col("score") >= 0.5)
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "classifier", "site", "score", "good")

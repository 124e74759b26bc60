"""Toxicity by weak supervision.

Many simple voters look at a text: a lexicon voter for a word, a pattern voter for a word beginning, and one that votes
for clean where all others are silent. The given labels, which may be wrong, are one more voter. A generative model
estimates how accurate each is, and which of them only repeat each other, from how they agree. A linear classifier then
learns from the model's posterior labels and scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.labelled import fit_logistic, held_out, labelled_sample, logistic
from mailroom.llm.shared import corpus_table, materialize

WORD = re.compile(r"\w+")
#: Common insults, each a lexicon voter from the start; the labelled documents add further words and patterns.
INSULTS = (
    "bastard clown coward creep degenerate disgusting dumb fool freak garbage hateful idiot idiotic imbecile jerk loser "
    "lunatic moron moronic nasty parasite pathetic repulsive scum scumbag stupid trash vermin vile worthless"
).split()
#: Lengths of the word beginnings that pattern voters look for.
BEGINNINGS = (4, 5, 6, 7)
#: Labelled documents that voters and classifier are fitted to, and terms that are tried as voters at a time, at most.
MAX_LABELLED, MAX_TRIED = 10_000, 4_000
#: Toxic documents that a new voter must find, less half of the clean ones that it finds.
LEAST_GAIN = 3
#: Score from which a document counts as toxic.
TOXIC = 0.7
#: How far the given labels are trusted.
LABEL_ACCURACY = 0.95
#: Words whose voters a task remembers before it starts afresh.
REMEMBERED = 500_000


class Voters(dict):
    """Which voters fire at a word: those for the word itself and for its beginnings."""

    def __init__(self, terms: list[str]):
        super().__init__()
        self._numbers = {term: number for number, term in enumerate(terms)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        terms = (word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n))
        self[word] = found = tuple(self._numbers[term] for term in terms if term in self._numbers)
        return found

    def of_text(self, text: str | None) -> tuple[list[int], float]:
        """Numbers of the voters that fire, and the share of words at which any does."""
        words = WORD.findall((text or "").lower())
        found = list(filter(None, map(self.__getitem__, words)))
        return list(set(chain.from_iterable(found))), len(found) / max(1, len(words))


def features(votes: list[tuple[list[int], float]], terms: int) -> np.ndarray:
    """A row per text: which voters fire, whether any does, and how dense their words are (1 from 2% on)."""
    rows = np.zeros((len(votes), terms + 2))
    for row, (fired, share) in zip(rows, votes):
        row[list(fired)] = 1
        row[-2:] = len(fired) > 0, min(1.0, 50 * share)
    return rows


def candidate_terms(sample: DataFrame, base: float) -> list[str]:
    """Words and word beginnings (ending in `*`) that toxic documents have more often than chance allows.

    A term's evidence is the likelihood ratio of its documents against chance, where a share of `base` is toxic. Only
    terms that `choose_terms` could take are returned, those with most evidence if there are too many.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(?U)\w+"), F.lit(0)))

    def beginnings(length: int) -> Column:
        long_enough = F.filter(words, lambda word: F.length(word) >= length)
        return F.transform(long_enough, lambda word: F.concat(F.substring(word, 1, length), F.lit("*")))

    terms = F.explode(F.array_distinct(F.concat(words, *map(beginnings, BEGINNINGS))))
    counts = sample.select("label", terms.alias("term")).groupBy("term")
    counts = counts.agg(F.count("*").alias("all"), F.sum("label").alias("toxic"))
    share = F.col("toxic") / F.col("all")
    rest = F.when(share < 1, F.col("all") * (1 - share) * F.log((1 - share) / (1 - base)))
    evidence = F.col("toxic") * F.log(share / base) + F.coalesce(rest, F.lit(0.0))
    gain = F.col("toxic") - (F.col("all") - F.col("toxic")) / 2
    likely = counts.where((gain >= LEAST_GAIN) & (share > max(0.5, base))).select("term", evidence.alias("evidence"))
    likely = likely.where(F.col("evidence") > 5).orderBy(F.desc("evidence"), "term").limit(MAX_TRIED)
    return [row["term"] for row in likely.collect()]


def choose_terms(terms: list[str], fired: np.ndarray, labels: np.ndarray) -> list[str]:
    """The few terms that cover the toxic documents, each chosen for those that no earlier one covers.

    So words that only stand beside the telling ones, as in copies of one document, become no voters.
    """
    chosen, toxic, clean = [], fired[labels == 1].astype(np.float32), fired[labels == 0].sum(axis=0)
    while len(toxic) and len(terms):
        gain = toxic.sum(axis=0) - clean / 2
        best = int(gain.argmax())
        if gain[best] < LEAST_GAIN:
            break
        chosen.append(terms[best])
        toxic = toxic[toxic[:, best] == 0]
    return chosen


def posterior_labels(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Chance that each document is toxic, from voters that fire (1) or abstain (0) and the given labels.

    Expectation maximisation: from the chances follow the voters' accuracies, from those the chances. A voter whose
    errors go along with those of others counts as a share of one vote.
    """
    base = float(np.clip(labels.mean(), 0.001, 0.999))
    prior = log(base / (1 - base))
    fired = np.column_stack([votes, votes.sum(axis=1) == 0]).astype(float)
    chance = np.where(labels == 1, LABEL_ACCURACY, 1 - LABEL_ACCURACY)
    given = np.where(labels == 1, 1, -1) * log(LABEL_ACCURACY / (1 - LABEL_ACCURACY))
    for _ in range(20):
        accuracy = (chance @ fired + base) / (fired.sum(axis=0) + 1)
        errors = fired * (chance[:, None] - accuracy)
        spread = np.sqrt((errors**2).sum(axis=0)) + 1e-9
        together = np.clip((errors.T @ errors) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(together, 1)
        evidence = (np.log(accuracy / (1 - accuracy)) - prior) / together.sum(axis=0)
        renewed = logistic(prior + given + fired @ evidence)
        if np.abs(renewed - chance).max() < 1e-4:
            break
        chance = renewed
    return renewed


def cast_votes(sample: DataFrame, terms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded sample."""

    @F.pandas_udf("fired array<int>, share double")
    def votes(texts: pd.Series) -> pd.DataFrame:
        voters = Voters(terms)
        return pd.DataFrame([voters.of_text(text) for text in texts], columns=["fired", "share"])

    rows = sample.select("label", votes("text").alias("votes")).select("label", "votes.*").toPandas()
    return features(list(zip(rows["fired"], rows["share"])), len(terms)), rows["label"].to_numpy()


def telling_terms(sample: DataFrame) -> list[str]:
    """Terms that cover the toxic documents of the sample.

    If there are more candidates than can be tried at a time, as when many copies of one long document fill the list,
    the toxic documents that are still uncovered name the next ones, until all candidates were tried.
    """
    base = min(0.999, max(0.001, sample.agg(F.avg("label")).first()[0] or 0.0))
    chosen: list[str] = []
    left = sample
    while True:
        tried = candidate_terms(left, base)
        rows, given = cast_votes(left, tried)
        found = choose_terms(tried, rows[:, :-2], given)
        chosen += found
        if len(tried) < MAX_TRIED or not found:
            return chosen
        left = sample.where((F.col("label") == 0) | ~_any_fires(chosen)("text"))


def _any_fires(terms: list[str]) -> Callable[[str], Column]:
    terms = list(terms)

    @F.pandas_udf("boolean")
    def fires(texts: pd.Series) -> pd.Series:
        voters = Voters(terms)
        return pd.Series([bool(voters.of_text(text)[0]) for text in texts], dtype=bool)

    return fires


def fit(documents: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray, float]:
    """Terms, their weights and the intercept of the classifier. Without labels, every score is near 0."""
    sample = materialize(labelled_sample(documents, labels, "toxic", MAX_LABELLED))
    terms = telling_terms(sample)
    terms += [word for word in INSULTS if not any(word.startswith(term.rstrip("*")) for term in terms)]
    rows, given = cast_votes(sample, terms)
    if not len(given):
        return [], np.zeros(2), -10.0
    return terms, *fit_logistic(rows, posterior_labels(rows[:, :-2], given), ridge=0.01)


def toxicity_scorer(documents: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """A function from a text column to its `score`, the chance from 0 to 1 that the text is toxic.

    It is fitted to the labelled ones of `documents`. Only the text counts. Texts without any voter's term, empty and
    null ones too, get the score of a clean text. Repeated rows are scored alike, and an empty table stays empty.
    """
    terms, weights, intercept = fit(documents, labels)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(terms)
        for texts in batches:
            rows = features([voters.of_text(text) for text in texts], len(terms))
            yield pd.Series(logistic(rows @ weights + intercept))

    return score


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return documents.where(toxicity_scorer(documents, labels)("text") < TOXIC)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, and whether it is high enough to predict the label toxic."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    score = toxicity_scorer(documents, corpus_table(spark, folder, "labels"))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))

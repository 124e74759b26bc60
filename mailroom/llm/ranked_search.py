"""The best matching documents of each query, found exactly without scoring most of them.

A document is a vector of how much each query term weighs in it, a query one of how much it asks for each, and a match's
score their product. No product exceeds that of the two lengths. So documents are searched from long vectors to short
ones, in buckets of similar length: once a query has its best matches, a bucket whose longest vector cannot beat them is
passed over, and so are all after it. Inside a bucket, a query's heaviest terms bound each document's score: what they
add, plus the product of the lengths that are left. Only documents that may still win are scored, in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import floor, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table, materialize

#: How fast repeats of a term stop adding to a document's score, and how much long documents are held back (percent).
SATURATION, LENGTH_SHARE = 8, 75
#: Heaviest terms of a query that bound the scores inside a bucket.
FOCUS = 6
#: Bytes of queries that are sent to the tasks at a time; more are searched block by block.
QUERY_BYTES = 4 << 20
#: Keeps letters and digits (all characters beyond ASCII count as letters), lowers A-Z, turns everything else into blanks.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def term_vectors(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """Per document the number of all its terms (`n`), and which of `terms` it has (`terms`) how often (`counts`)."""
    number = {term: i for i, term in enumerate(terms)}

    @F.pandas_udf("n long, terms array<int>, counts array<int>")
    def vector(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = terms_of(text)
            asked = np.array([number[word] for word in words if word in number], dtype=np.int32)
            found, counts = np.unique(asked, return_counts=True)
            rows.append((len(words), found, counts.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return documents.select("doc_id", vector(F.col("text").cast("binary")).alias("v")).select("doc_id", "v.*")


class Bucket:
    """Documents with vectors of similar length; `longest` is that of the first. Postings are kept by term."""

    def __init__(self, frame: pd.DataFrame, total: int, words: int, weights: np.ndarray):
        self.ids = frame["doc_id"].to_numpy()
        sizes = frame["terms"].str.len().to_numpy()
        self._ends = np.cumsum(sizes)
        self._starts = self._ends - sizes
        self._terms = np.concatenate(frame["terms"].to_numpy()).astype(np.int64)
        counts = np.concatenate(frame["counts"].to_numpy()).astype(np.int64)
        held_back = 100 - LENGTH_SHARE + LENGTH_SHARE * frame["n"].to_numpy(np.int64) * total // words
        self._impacts = 1_000_000_000 * counts // (1000 * counts + SATURATION * np.repeat(held_back, sizes))
        # Half of a term's weight lies in the document's vector, half in the query's.
        self._vectors = self._impacts * np.sqrt(weights[self._terms])
        owners = np.repeat(np.arange(len(frame)), sizes)
        self.squares = np.bincount(owners, self._vectors**2, len(frame))
        by_term = np.argsort(self._terms, kind="stable")
        self._owners, self._by_term, self._sorted = owners[by_term], by_term, self._terms[by_term]
        self.longest = sqrt(self.squares.max(initial=0.0))

    def bounds(self, terms: np.ndarray, halves: np.ndarray) -> np.ndarray:
        """What each document can score at most; a query's heaviest terms come first."""
        known, left = np.zeros(len(self.ids)), self.squares.copy()
        for term, half in zip(terms[:FOCUS], halves):
            low, high = np.searchsorted(self._sorted, (term, term + 1))
            owners, values = self._owners[low:high], self._vectors[self._by_term[low:high]]
            known[owners] += half * values
            left[owners] -= values**2
        return known + sqrt(float((halves[FOCUS:] ** 2).sum())) * np.sqrt(np.maximum(left, 0))

    def scores(self, chosen: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen documents, all of which have a term, for a query's `weights` of all terms."""
        sizes = self._ends[chosen] - self._starts[chosen]
        firsts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self._starts[chosen] - firsts, sizes)
        return np.add.reduceat(weights[self._terms[at]] * self._impacts[at], firsts)


def search_block(documents: DataFrame, queries: dict[object, Counter], item_type: str, k: int) -> DataFrame:
    """The k best documents of each query (terms and how often each is asked for), unranked and k for each task."""
    terms = sorted(set().union(*queries.values()))
    number = {term: i for i, term in enumerate(terms)}
    vectors = materialize(term_vectors(documents, terms))
    total, words = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([floor(1000 * log((2 * total + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(terms))], dtype=np.int64)

    asked = {}
    for item, counts in queries.items():
        places = np.array([number[term] for term in counts], dtype=np.int64)
        halves = np.array(list(counts.values())) * np.sqrt(weights[places])
        heaviest = np.argsort(-halves, kind="stable")
        asked[item] = places[heaviest], halves[heaviest], np.array(list(counts.values()), dtype=np.int64)[heaviest]

    @F.pandas_udf("double")
    def length(n: pd.Series, terms: pd.Series, counts: pd.Series) -> pd.Series:
        frame = pd.DataFrame({"doc_id": 0, "n": n, "terms": terms, "counts": counts})
        return pd.Series(np.sqrt(Bucket(frame, total, words, weights).squares))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in asked}
        open_items = set(asked)
        of_query = np.zeros(len(terms), dtype=np.int64)
        for frame in frames:
            if not open_items:
                continue
            bucket = Bucket(frame, total, words, weights)
            for item in list(open_items):
                places, halves, counts = asked[item]
                ids, scores = best[item]
                least = scores[-1] if len(scores) == k else 1
                # Room for the rounding of bounds; scores themselves are exact.
                margin = 1 + 1e-9
                if sqrt(float((halves**2).sum())) * bucket.longest * margin < least:
                    open_items.remove(item)
                    continue
                chosen = np.flatnonzero(bucket.bounds(places, halves) * margin >= least)
                if len(chosen):
                    of_query[places] = counts * weights[places]
                    ids = np.concatenate([ids, bucket.ids[chosen]])
                    scores = np.concatenate([scores, bucket.scores(chosen, of_query)])
                    of_query[places] = 0
                    order = np.lexsort((ids, -scores))[:k]
                    order = order[scores[order] > 0]
                    best[item] = ids[order], scores[order]
        for item, (ids, scores) in best.items():
            yield pd.DataFrame({"item_id": [item] * len(ids), "doc_id": ids, "score": scores})

    # Spark sorts each partition by length, so the batches that a task gets are the buckets, longest first.
    found = vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).withColumn("length", length("n", "terms", "counts"))
    return found.sortWithinPartitions(F.desc("length")).mapInPandas(search, f"item_id {item_type}, doc_id long, score long")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring documents above 0 per query: `item_id`, `rank`, `doc_id`, `score`; ties by `doc_id`.

    `queries` has `item_id` and `text`; the texts of rows with one `item_id` are asked together. Null texts have no terms,
    and queries without a matching document no rows. Repeated documents count and match each; those without a `doc_id` only
    count. Other columns are ignored.
    """
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES + 1
    item_type = queries.schema["item_id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        asked: dict[object, Counter] = {}
        for item, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", F.col("text").cast("binary")).collect():
            asked.setdefault(item, Counter()).update(terms_of(text))
        part = search_block(documents, asked, item_type, k)
        found = part if found is None else found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"), 10)

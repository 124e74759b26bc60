"""Masked pseudo-likelihood of documents under a bidirectional window network.

The chance of a hidden word is that of its class among its neighbours times the word's share of its class. Frequent words
are their own class and all others are grouped by their ending. Two networks guess the class, one from the two next
words and one from the two behind them; they are fitted in numpy to counts over the whole corpus. The shares come from
the counts of all words, however many there are: the best known ones go to every task, the rest are counted where their
documents meet.

A hidden word also follows from its phrase, if the corpus has that phrase more than once. Texts are cut into phrases at
words that a hash picks, so equal wording is cut alike wherever it stands. All phrases of the corpus are counted, and in
those that recur the network's chance is mixed with certainty. A document's score is the sum of the logarithms of the
chances of all its words, each hidden in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table, materialize

#: Word classes: 0 is the border of a text, then come the frequent words, then the groups of endings.
CLASSES, FREQUENT = 128, 79
#: Size of the hidden layer, and how often the fit goes through the table.
HIDDEN, STEPS = 48, 200
#: Neighbours on each side.
REACH = 2
#: How much the outer neighbours count beside the inner ones, which tell part of the same.
OUTER = 0.5
#: Words, most frequent first, whose counts every task holds; those of all others are joined.
WELL_KNOWN = 50_000
#: A word's code is its hash, with its number in the lowest bits.
NUMBER_BITS = 18
#: One of so many different words ends a phrase, and phrases with fewer words than the second number tell nothing.
PHRASE_ENDS, LEAST_PHRASE = 8, 4
#: How far a phrase that recurs is trusted to give a hidden word away.
TRUST = 0.5
#: Phrases with more than this share of all entries, of which there are few, are sent to every task.
COMMON = 1e-4
#: Words that a task remembers or counts before it starts afresh.
REMEMBERED = 500_000
#: Words whose chances are worked out at once, and texts that are cut into words at once.
CHUNK, TEXTS = 1 << 12, 1000


class WordCodes(dict):
    """The code of each word: its hash and its number.

    The number is the rank among the known words, or for others the number of known words plus the word's class.
    """

    def __init__(self, known: list[str]):
        super().__init__()
        self._known = {word: number for number, word in enumerate(known)}
        #: The class of each number.
        self.classes = np.array([*map(self._class, range(len(known)), known), *range(CLASSES)], dtype=np.uint8)

    def _class(self, rank: int, word: str) -> int:
        return 1 + rank if rank < FREQUENT else 1 + FREQUENT + crc32(word[-2:].encode()) % (CLASSES - FREQUENT - 1)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        number = self._known.get(word)
        number = len(self._known) + self._class(FREQUENT, word) if number is None else number
        self[word] = code = xxhash.xxh64_intdigest(word.encode()) >> NUMBER_BITS << NUMBER_BITS | number
        return code

    def of_texts(self, texts: list[list[str]]) -> np.ndarray:
        """Codes of all words of all texts, with borders before, between and after texts."""
        border = (len(self._known),) * REACH
        codes = chain(border, *((*map(self.__getitem__, words), *border) for words in texts))
        return np.fromiter(codes, dtype=np.uint64, count=REACH + sum(len(words) + REACH for words in texts))


def numbers_of(codes: np.ndarray) -> np.ndarray:
    return (codes & np.uint64((1 << NUMBER_BITS) - 1)).astype(np.int32)


def words_of(texts: pd.Series) -> Iterator[list[list[str]]]:
    """The words of each text in lower case, for some texts at a time."""
    for start in range(0, len(texts), TEXTS):
        yield [(text or "").lower().split() for text in texts.iloc[start : start + TEXTS]]


def phrases(codes: np.ndarray, at: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each phrase starts among the words, and a hash of it together with the word before.

    `at` are the places of the words in `codes`, `ends` the number of words up to the end of each text.
    """
    words = codes[at]
    last = (words >> np.uint64(NUMBER_BITS)) % np.uint64(PHRASE_ENDS) == 0
    last[ends[ends > 0] - 1] = True
    starts = np.concatenate([[0], np.flatnonzero(last)[:-1] + 1]) if len(words) else np.zeros(0, dtype=np.int64)
    pairs = words + codes[at - 1] * np.uint64(0x9E3779B97F4A7C15)
    pairs = (pairs ^ pairs >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    pairs ^= pairs >> np.uint64(29)
    return starts, np.add.reduceat(pairs, starts) if len(words) else pairs


def windows(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all words, not the borders, and per distance the number of the pair of neighbours there."""
    middle = slice(REACH, len(classes) - REACH)
    at = np.flatnonzero(classes[middle]) + REACH
    wide = classes.astype(np.int32)
    return wide[at], np.stack([wide[at - far] * CLASSES + wide[at + far] for far in range(1, REACH + 1)])


def word_counts(documents: DataFrame) -> DataFrame:
    """`word` and `count` of all words of all texts, in lower case."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for words in chain.from_iterable(words_of(batch["text"])):
                counts.update(words)
                if len(counts) >= REMEMBERED:
                    yield pd.DataFrame(counts.items(), columns=["word", "count"])
                    counts.clear()
        yield pd.DataFrame(counts.items(), columns=["word", "count"])

    counted = documents.select("text").mapInPandas(count, "word string, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def window_counts(documents: DataFrame, known: list[str]) -> np.ndarray:
    """How often each word class stands between each two others, over all texts: distance, left, right, middle."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, total = WordCodes(known), np.zeros(REACH * CLASSES**3, dtype=np.int64)
        for texts in chain.from_iterable(words_of(batch["text"]) for batch in batches):
            middle, pairs = windows(codes.classes[numbers_of(codes.of_texts(texts))])
            for far, pair in enumerate(pairs):
                cells, counts = np.unique((far * CLASSES**2 + pair) * CLASSES + middle, return_counts=True)
                total[cells] += counts
        cells = np.nonzero(total)[0]
        yield pd.DataFrame({"cell": cells.astype(np.int32), "count": total[cells]})

    rows = documents.select("text").mapInPandas(count, "cell int, count long").groupBy("cell").agg(F.sum("count").alias("count"))
    found = rows.toArrow()  # one row per table cell at most
    counts = np.zeros(REACH * CLASSES**3)
    counts[found["cell"].to_numpy()] = found["count"].to_numpy()
    return counts.reshape(REACH, CLASSES, CLASSES, CLASSES)


def fit_network(counts: np.ndarray) -> np.ndarray:
    """Logarithms of the chances that the fitted network gives, in the shape of `counts`.

    Each neighbour has a vector per side; their sum passes a hidden layer, from which follow the chances of all classes.
    Every step follows the gradient over the whole table, with Adam's step sizes.
    """
    random = np.random.default_rng(11)
    share = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + CLASSES)
    weights = [random.normal(0, 0.1, shape) for shape in ((CLASSES, HIDDEN), (CLASSES, HIDDEN), (HIDDEN, CLASSES))]
    weights = [part.astype(np.float32) for part in (*weights, np.log(share))]
    means, squares = [[np.zeros_like(part) for part in weights] for _ in range(2)]
    table = (counts.reshape(-1, CLASSES) / max(1.0, counts.sum())).astype(np.float32)
    seen = table.sum(axis=1, keepdims=True)
    for step in range(1, STEPS + 1):
        left, right, out, base = weights
        hidden = np.tanh(left[:, None] + right[None]).reshape(-1, HIDDEN)
        error = seen * np.exp(_log_chances(hidden @ out + base)) - table
        inner = ((error @ out.T) * (1 - hidden**2)).reshape(CLASSES, CLASSES, HIDDEN)
        slopes = (inner.sum(axis=1), inner.sum(axis=0), hidden.T @ error, error.sum(axis=0))
        for part, slope, mean, square in zip(weights, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    left, right, out, base = weights
    hidden = np.tanh(left[:, None] + right[None]).reshape(-1, HIDDEN)
    return _log_chances(hidden @ out + base).reshape(counts.shape)


def _log_chances(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def class_chances(tables: list[np.ndarray], middle: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Logarithm of the chance of each word's class, given the pairs of neighbours at all distances.

    The product of the tables' rows for these pairs is in proportion to the chances of all classes.
    """
    found = np.empty(len(middle), dtype=np.float32)
    for start in range(0, len(middle), CHUNK):
        part = slice(start, start + CHUNK)
        values = np.take(tables[0], pairs[0][part], axis=0)
        for table, pair in zip(tables[1:], pairs[1:]):
            values *= np.take(table, pair[part], axis=0)
        found[part] = np.log(values[np.arange(len(values)), middle[part]]) - np.log(values.sum(axis=1))
    return found


def recurring_parts(scored: DataFrame) -> DataFrame:
    """What recurring words and phrases add to each text: `row` and `part`.

    `scored` has `row` and the arrays `keys` and `gains`. An entry counts if its key occurs again; it adds its gain, or
    without one the logarithm of the key's count. The few very common keys are sent to all tasks instead of meeting in one.
    """
    entries = scored.select("row", F.inline(F.arrays_zip("keys", "gains"))).withColumnsRenamed({"keys": "key", "gains": "gain"})
    repeated = materialize(entries.groupBy("key").agg(F.count("*").alias("count")).where("count > 1"))
    common = COMMON * (scored.agg(F.sum(F.size("keys"))).first()[0] or 0)
    everywhere = F.broadcast(repeated.where(F.col("count") > common))  # at most 1 / COMMON rows
    found = entries.join(everywhere, "key").unionByName(
        entries.join(everywhere, "key", "left_anti").join(repeated.where(F.col("count") <= common), "key")
    )
    return found.groupBy("row").agg(F.sum(F.nanvl("gain", F.ln("count"))).alias("part"))


def masked_scores(documents: DataFrame) -> DataFrame:
    """`n_words`, `log_likelihood` (the sum over all words) and `mean_log_likelihood` (null without words) of all texts.

    They stand in place of the column `text` and of any columns that have their names. The network is fitted to the same
    documents. Null texts count as empty; repeated rows count as often as they occur; an empty table gives no rows.
    """
    replaced = ("text", "n_words", "log_likelihood", "mean_log_likelihood")
    kept = documents.drop(*replaced).columns
    top = word_counts(documents).orderBy(F.desc("count"), "word").limit(WELL_KNOWN).toPandas()
    known = top["word"].tolist()
    counts = window_counts(documents, known)
    of_class = counts[0].sum(axis=(0, 1))
    inner, *outer = [fit_network(table).reshape(-1, CLASSES) for table in counts]
    base = np.log((of_class + 1) / (of_class.sum() + CLASSES))
    # The bounds keep products of the tables within the range of their numbers.
    tables = [inner, *[OUTER * (table - base) for table in outer]]
    tables = [np.exp(np.clip(table, -40, 40)).astype(np.float32) for table in tables]
    # A word's share is its count over that of its class; for words that are not well known, its count is joined below.
    shares = np.log(np.concatenate([top["count"].to_numpy(dtype=float), np.ones(CLASSES)]))
    shares -= np.log(np.maximum(1, of_class))[WordCodes(known).classes]
    fitted = documents.sparkSession.sparkContext.broadcast((known, tables, shares))

    @F.pandas_udf("n_words long, known_part double, keys array<long>, gains array<float>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, tables, shares = fitted.value
        codes = WordCodes(known)
        for texts in chain.from_iterable(map(words_of, batches)):
            found = codes.of_texts(texts)
            numbers = numbers_of(found)
            at = np.flatnonzero(numbers != len(known))
            chances = class_chances(tables, *windows(codes.classes[numbers])) + shares[numbers[at]]
            lengths = np.array([len(words) for words in texts], dtype=np.int64)
            ends = np.cumsum(lengths)
            sums = np.concatenate([[0.0], np.cumsum(chances)])
            # Words that are not well known are entries without a gain: their count is still to come.
            rare = numbers[at] > len(known)
            gains = np.where(rare, 0, np.logaddexp(np.log(1 - TRUST), np.log(TRUST) - chances))
            starts, hashes = phrases(found, at, ends)
            long = np.diff(starts, append=len(at)) >= LEAST_PHRASE
            places = np.concatenate([np.flatnonzero(rare), starts[long]])
            keys = np.concatenate([found[at[rare]], hashes[long]]).view(np.int64)
            gains = np.add.reduceat(gains, starts)[long] if len(starts) else gains
            gains = np.concatenate([np.full(rare.sum(), np.nan), gains])
            order = np.argsort(places, kind="stable")
            cuts = np.searchsorted(places[order], ends[:-1])
            yield pd.DataFrame(
                {
                    "n_words": lengths,
                    "known_part": sums[ends] - sums[ends - lengths],
                    "keys": np.split(keys[order], cuts),
                    "gains": np.split(gains[order].astype(np.float32), cuts),
                }
            )

    scored = documents.select(F.struct(*kept).alias("kept"), score("text").alias("scores"))
    scored = materialize(scored.select("kept", "scores.*", F.monotonically_increasing_id().alias("row")))
    total = F.col("known_part") + F.coalesce("part", F.lit(0.0))
    return scored.join(recurring_parts(scored), "row", "left").select(
        "kept.*", "n_words", total.alias("log_likelihood"), F.try_divide(total, "n_words").alias("mean_log_likelihood")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Masked pseudo-likelihood of all documents."""
    return masked_scores(corpus_table(spark, folder, "documents").select("doc_id", "text"))

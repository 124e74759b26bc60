"""How much the sources of each language differ in their words, and which words set a source apart.

Every source of a language has a share of each word that is frequent enough there. The difference of two sources is the
sum of the differences of their shares over all these words. Comparing all pairs needs every share many times, so the
work is cut into cells along three axes: a block of sources, another block of sources, and a block of words. Each cell
gets the shares of its two blocks for its words, sums up the differences of all pairs between them, and the sums of a
pair are then added up along the word axis. A cell's size is bounded in all three directions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table, materialize

#: Documents of a language that must have a word for it to count.
LEAST_DOCUMENTS = 30
#: Added to every word's occurrences, so that a word that a source lacks has a share too.
PRIOR = 5
#: Words listed per source, at most: those that it uses more than its language does.
LISTED_WORDS = 50
#: Sources in a block, and words in a block on average.
SOURCE_BLOCK, WORD_BLOCK = 32, 2048
#: Different words, over all sources, that a task counts before it hands its counts on; bounds its memory.
COUNTED = 800_000
#: Keeps letters (all characters beyond ASCII are), lowers A-Z and turns everything else into blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
COUNTS = pa.schema([("lang", "string"), ("source", "string"), ("term", "binary"), ("occurrences", "int64"), ("holders", "int64")])


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word per language and source, in parts that are yet to be added up."""
    found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def parts() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, holders) in found.items():
            terms = list(occurrences)
            columns = [[lang] * len(terms), [source] * len(terms), terms, occurrences.values(), map(holders.get, terms)]
            yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, COUNTS)], schema=COUNTS)
        found.clear()

    different = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.translate(LETTERS).split()
            occurrences, holders = found[lang, source]
            different -= len(holders)
            occurrences.update(terms)
            holders.update(set(terms))
            different += len(holders)
            if different > COUNTED:
                yield from parts()
                different = 0
    yield from parts()


def share(count: str, total: str, terms: str) -> Column:
    """A word's share in billionths, rounded down, plus one; in decimals, which hold any count exactly."""
    return F.expr(f"1 + (1000000000BD * ({count} + {PRIOR})) div greatest({total} + {PRIOR} * {terms}, 1)")


def word_shares(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shares of the words that each source has, and the sources.

    Shares: `lang`, `source`, `term`, `share`, and `usual`, the word's share in the whole language. Sources: `lang`,
    `source`, `terms` (words that count in the language), `least` (the source's share of a word that it lacks) and
    `number`, counted from 0 in each language.
    """
    named = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    counted = named.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term binary, occurrences long, holders long"
    )
    counted = counted.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("occurrences").alias("count"), F.sum("holders").alias("holders")
    )
    # A word has one row per source here, so no word gathers many rows, however frequent it is.
    word = Window.partitionBy("lang", "term")
    everywhere = counted.select(
        "lang", "source", "term", "count", F.sum("count").over(word).alias("usual"), F.sum("holders").over(word).alias("holders")
    )
    kept = materialize(everywhere.where(F.col("holders") >= LEAST_DOCUMENTS).drop("holders"))

    words = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    whole = totals.groupBy("lang").agg(F.sum("total").alias("whole"))
    sources = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
    sources = sources.join(words.join(whole, "lang"), "lang", "left").fillna(0, ["total", "terms", "whole"])
    sources = sources.withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sources = materialize(sources.withColumn("least", share("0", "total", "terms")))
    shares = kept.join(sources.select("lang", "source", "total", "whole", "terms"), ["lang", "source"]).select(
        "lang", "source", "term", share("count", "total", "terms").alias("share"), share("usual", "whole", "terms").alias("usual")
    )
    return shares, sources.select("lang", "source", "terms", "least", "number")


def cell_differences(cell: pd.DataFrame, source_block: int) -> pd.DataFrame:
    """For each pair of sources between a cell's two blocks: summed differences over the words that any of them has.

    `cell` has a row per source without a word, and one per word that a source has. `seen` counts the cell's words.
    """
    low, high = cell["low"].iloc[0], cell["high"].iloc[0]
    sources = cell[cell["term"].isna()].sort_values("number")
    numbers, least = sources["number"].to_numpy(), sources["least"].to_numpy()
    held = cell[cell["term"].notna()]
    codes, words = pd.factorize(held["term"])
    shares = np.repeat(least[:, None], len(words), axis=1)
    shares[np.searchsorted(numbers, held["number"]), codes] = held["share"]
    pairs = []
    for at, number in enumerate(numbers):
        others = np.flatnonzero((numbers // source_block == high) & (numbers > number))
        if number // source_block == low and len(others):
            sums = np.abs(shares[others] - shares[at]).sum(axis=1)
            pairs.append(pd.DataFrame({"a": number, "b": numbers[others], "difference": sums, "gap": abs(least[others] - least[at])}))
    found = pd.concat(pairs) if pairs else pd.DataFrame(columns=["a", "b", "difference", "gap"], dtype="int64")
    return found.assign(lang=cell["lang"].iloc[0], seen=len(words))[["lang", "a", "b", "difference", "gap", "seen"]]


def source_differences(
    shares: DataFrame, sources: DataFrame, source_block: int = SOURCE_BLOCK, word_block: int = WORD_BLOCK
) -> DataFrame:
    """Both directions of each pair of a language's sources: `lang`, `source`, `item` (the other source) and `value`."""
    most_terms = sources.agg(F.max("terms")).first()[0] or 0
    word_blocks = -(-most_terms // word_block) or 1
    last = F.max("number").over(Window.partitionBy("lang"))
    placed = sources.withColumn("blocks", F.floor(last / source_block) + 1)
    # Each source stands in every block of words, so that a pair is compared even where neither has a word.
    marks = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(word_blocks - 1))).alias("words"))
    marks = marks.select("lang", "number", "least", "blocks", "words", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("share"))
    held = shares.join(placed, ["lang", "source"]).select(
        "lang", "number", "least", "blocks", F.pmod(F.xxhash64("term"), F.lit(word_blocks)).cast("int").alias("words"), "term", "share"
    )
    block = F.floor(F.col("number") / source_block)
    copies = marks.unionByName(held).withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    cells = copies.withColumn("low", F.least(block, "other")).withColumn("high", F.greatest(block, "other"))
    parts = cells.groupBy("lang", "low", "high", "words").applyInPandas(
        lambda cell: cell_differences(cell, source_block), "lang string, a int, b int, difference long, gap long, seen long"
    )
    sums = parts.groupBy("lang", "a", "b").agg(F.sum("difference").alias("difference"), F.first("gap").alias("gap"), F.sum("seen").alias("seen"))
    both = sums.select("*", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"))
    first = sources.select("lang", "source", "terms", F.col("number").alias("a"))
    second = sources.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    named = both.select("lang", "difference", "gap", "seen", "pair.*").join(first, ["lang", "a"]).join(second, ["lang", "b"])
    value = F.col("difference") + (F.col("terms") - F.col("seen")) * F.col("gap")
    return named.select("lang", "source", "item", value.alias("value"))


def source_divergence(documents: DataFrame) -> DataFrame:
    """Ranked differences of every source: `lang`, `source`, `part`, `item`, `value`, `rank`.

    Part `pair` has all other sources of the language, part `term` the words that the source uses more than its language
    does. Null texts, languages and sources count as empty; a source without words is compared like any other, repeated
    rows count each, other columns are ignored, and an empty table gives no rows.
    """
    shares, sources = word_shares(documents)
    ranks = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(ranks).alias("rank"))

    more = shares.where("share > usual").select("lang", "source", F.col("term").alias("item"), F.expr("share - usual").alias("value"))
    return ranked("pair", source_differences(shares, sources)).unionByName(
        ranked("term", more).where(F.col("rank") <= LISTED_WORDS)
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of all documents, per language."""
    return source_divergence(corpus_table(spark, folder, "documents"))

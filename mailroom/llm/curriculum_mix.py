"""Mixing sources to target weights along a time-varying curriculum.

Every source has a target number of words and a weight schedule over training time. The integral of the schedule is the
number of words that training has asked of the source so far. Its documents stand in line in a hashed order, again and
again as often as the target needs; inverting the integral at a document's place in the line gives its training position.
Sorting by position yields the training order, in which early sources fade out and late ones fade in.

A source may hold any share of the rows: its line is cut into segments by document hash, whose lengths are summed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table, materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A source's words may be repeated up to this many times.
MAX_REPEATS = 3
#: Documents per segment of a source's line, on average.
SEGMENT_ROWS = 5_000


def word_count(text: str) -> Column:
    """Runs of characters between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source: `source`, `source_size`, `target` and `slope` from rows of `source` and `size`.

    Sources in code-point order, null last, weigh 1, 2, 3 and so on in turn. Together the targets equal all sizes. A
    source's target stops at MAX_REPEATS times its size, and the others share the rest by weight. `slope` is the change
    of the source's weight over training, from -0.5 (fading out) over 0 to 0.5 (fading in). One row per source is
    gathered to number the sources and to find the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    # A source reaches its stop once the level, in words per weight, passes `full`. In that order, `level` is what it
    # would be if just the sources before had stopped. Where it passes no later stop it is possible; the highest holds.
    so_far = Window.orderBy("full", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (
        sources.withColumn("full", MAX_REPEATS * F.col("source_size") / F.col("weight"))
        .withColumn("stopped", MAX_REPEATS * F.coalesce(F.sum("source_size").over(so_far), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(so_far), F.lit(0)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("stopped")) / F.col("open"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything))
    )
    return levels.select(
        "source",
        "source_size",
        F.least(MAX_REPEATS * F.col("source_size").cast("double"), F.col("level") * F.col("weight")).alias("target"),
        ((F.col("weight") - 2) / 2).alias("slope"),
    )


def training_time(share: Column, slope: Column) -> Column:
    """When, from 0 to 1, training has asked for `share` of a source's target.

    The weight runs from 1 - slope to 1 + slope, so by time t training has asked for (1 - slope) t + slope t^2. This is
    the inverse, in the form that holds for slope 0 too.
    """
    rest = 1 - slope
    return 2 * share / (rest + F.sqrt(rest * rest + 4 * slope * share))


def place_documents(documents: DataFrame) -> DataFrame:
    """Each document's place in its source's line, with the source's target.

    Returns `doc_id`, `size`, `source_size`, `target`, `slope` and `place` (the words before it in the line). Null
    sources form one source. Repeated rows each count, in an order that does not depend on partitioning.
    """
    rows = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("hash"))
    )
    segments = max(1, rows.count() // SEGMENT_ROWS)
    rows = rows.withColumn("segment", F.pmod(F.shiftright("hash", 20), F.lit(segments)))
    lengths = rows.groupBy("source", "segment").agg(F.sum("size").alias("length"))
    before = Window.partitionBy("source").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.withColumn("start", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("length")
    within = Window.partitionBy("source", "segment").orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    targets = source_targets(rows).withColumnRenamed("source", "named")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    starts = starts.withColumnsRenamed({"source": "its_source", "segment": "its_segment"})
    return placed.join(
        starts, F.col("source").eqNullSafe(F.col("its_source")) & (F.col("segment") == F.col("its_segment"))
    ).select("doc_id", "size", "source_size", "target", "slope", (F.col("start") + F.col("ahead")).alias("place"))


def taken_in_pass(number: int) -> Column:
    """Words that the mix takes of a document the given time (from 0) that the source's line is run through."""
    left = F.floor("target") - F.col("place") - number * F.col("source_size")
    return F.greatest(F.lit(0), F.least(F.col("size"), left)).cast("long")


def mix(documents: DataFrame) -> DataFrame:
    """How much of each document the mix takes, in training order.

    Returns one row per row of `documents` (`doc_id`, `text`, `source`) with `doc_id`, `size`, `source_size`, `target`,
    `taken` and `position`, the training time of its first use (null if unused). The last document taken of a source is
    cut where the target is reached, so that each source meets its target to the word.
    """
    taken = sum((taken_in_pass(number) for number in range(MAX_REPEATS)), F.lit(0))
    placed = place_documents(documents).withColumn("taken", taken.cast("long"))
    position = F.when(F.col("taken") > 0, training_time(F.try_divide("place", "target"), F.col("slope")))
    return placed.select("doc_id", "size", "source_size", "target", "taken", position.alias("position")).orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: each row as often as it is taken, in training order, all columns kept.

    Documents stay whole: one that the target cuts is taken if at least half of it is. Documents without words are no
    part of any target and stay once. Rows that share a `doc_id` are taken like the first of them.
    """

    def time_of_pass(number: int) -> Column:
        begun = F.try_divide(F.col("place") + number * F.col("source_size"), "target")
        time = training_time(F.least(F.lit(1.0), F.coalesce(begun, F.lit(0.0))), F.col("slope"))
        return F.min(F.when((2 * taken_in_pass(number) >= F.col("size")) & (F.lit(number == 0) | (F.col("size") > 0)), time))

    times = F.array_compact(F.array(*[time_of_pass(number) for number in range(MAX_REPEATS)]))
    uses = place_documents(documents).groupBy("doc_id").agg(times.alias("times"))
    mixed = documents.select(F.struct("*").alias("row")).join(uses, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    mixed = mixed.select("row", F.explode("times").alias("time"))
    return mixed.repartitionByRange("time", "row.doc_id").sortWithinPartitions("time", "row.doc_id").select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that their sources share the words by weight, with up to three uses of a document."""
    return mix(corpus_table(spark, folder, "documents"))

"""Document fingerprints by weighted SimHash, and their search in permuted block tables.

Every pair of neighbouring words votes with its length on each bit of the fingerprint: for it where the pair's hash has
that bit, else against it. Texts that share most of their wording so get fingerprints that differ in few bits. Pairs tell
texts apart that only have common words in common.

Two fingerprints within a radius of r bits agree in all but at most r of any blocks that their bits are cut into. For
each choice of blocks there is one table, in which those blocks lead the (permuted) bits and rows that share them lie
together. Looking a fingerprint up in every table therefore finds all others within the radius.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table, materialize

#: A word pair's vote counts its letters up to this number; so all votes of a text stay below 2**31.
MOST_VOTES = 16
#: Fingerprints that are compared at once; more frequent table keys are cut into several runs of this size.
RUN = 1024
#: Ranges of ids that documents are dealt to when each needs its successor.
MAX_RANGES = 1024
RANGE_ROWS = 5_000


def _packed_votes(word: Column, after: Column) -> list[Column]:
    """Sums of the votes for all 64 bits, two to a long: those for bit i and for bit i + 32."""
    letters = F.coalesce(F.length(word), F.lit(0)) + F.coalesce(F.length(after), F.lit(0))
    votes, code = F.least(letters, F.lit(MOST_VOTES)).cast("long"), F.xxhash64(word, after)
    lanes = F.lit((1 << 32) + 1)
    return [F.sum(F.shiftrightunsigned(code, i).bitwiseAND(lanes) * votes).alias(f"votes{i}") for i in range(32)] + [
        F.sum(votes).alias("all_votes")
    ]


def _majority() -> Column:
    """The fingerprint whose bits have more than half of all votes."""
    low_half = F.lit((1 << 32) - 1)
    bits = []
    for i in range(32):
        for bit, votes in ((i, F.col(f"votes{i}").bitwiseAND(low_half)), (i + 32, F.shiftrightunsigned(f"votes{i}", 32))):
            value = (1 << bit) - (1 << 64 if bit == 63 else 0)
            bits.append(F.when(2 * votes > F.col("all_votes"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """The fingerprint of each text: `keys` and `fingerprint`, a signed 64-bit number.

    `keys` must tell the rows apart. Words lie between white space, letter case is ignored; the last word also votes
    alone. Null and empty texts, and texts of white space, have fingerprint 0. Votes are summed where the text lies, so a
    shuffle carries one row a text.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    following = F.slice("words", 2, F.greatest(F.size("words"), F.lit(1)))
    pairs = F.inline_outer(F.arrays_zip(F.col("words").alias("word"), following.alias("after")))
    votes = texts.select(*keys, words.alias("words")).select(*keys, pairs.alias("word", "after"))
    votes = votes.groupBy(*keys).agg(*_packed_votes(F.col("word"), F.col("after")))
    return votes.select(*keys, _majority().alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1; null where one is null."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def block_masks(count: int, radius: int) -> list[int]:
    """For each table, the mask of its leading blocks.

    Tables use more and smaller blocks as the number of fingerprints grows, so that few share a key by chance.
    """
    for blocks in range(radius + 1, 65):
        edges = [64 * i // blocks for i in range(blocks + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
        if count <= 64 << min(mask.bit_count() for mask in masks) or len(masks) > 100:
            break
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _lookups(values: DataFrame, radius: int) -> DataFrame:
    """All fingerprints within `radius` bits of each: rows of `fingerprint` and `found`, an array of rows of `values`.

    `values` has each fingerprint once. A pair is found in the first table that shows it, from both sides. Rows are one
    per fingerprint, table and run of candidates, never one per pair.
    """
    masks = block_masks(values.count(), radius)
    keyed = values.select(
        F.struct(*values.columns).alias("value"),
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("table", "key"),
    )
    sizes = keyed.groupBy("table", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["table", "key"]).withColumn("runs", F.ceil(F.col("size") / RUN))
    run = F.pmod(F.xxhash64("value.fingerprint"), "runs")
    runs = shared.groupBy("table", "key", run.alias("run")).agg(F.collect_list("value").alias("candidates"))
    lookups = shared.select("table", "key", F.col("value.fingerprint").alias("fingerprint"), "runs")
    lookups = lookups.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("runs") - 1)))

    def found_in(table: int) -> Column:
        def first_seen(other: Column) -> Column:
            differing = other["fingerprint"].bitwiseXOR(F.col("fingerprint"))
            unseen = [differing.bitwiseAND(F.lit(mask)) != 0 for mask in masks[:table]]
            return reduce(Column.__and__, unseen, (F.bit_count(differing) <= radius) & (differing != 0))

        return F.filter("candidates", first_seen)

    first = F.when(F.col("table") == 0, found_in(0))
    found = reduce(lambda rest, table: rest.when(F.col("table") == table, found_in(table)), range(1, len(masks)), first)
    return lookups.join(runs, ["table", "key", "run"]).select("fingerprint", found.alias("found"))


def count_near(marks: DataFrame, radius: int) -> DataFrame:
    """How many other texts have a fingerprint within `radius` bits, equal ones too: `fingerprint` and `near`.

    `marks` has a column `fingerprint` and a row for each text; the result has each fingerprint once.
    """
    values = materialize(marks.groupBy("fingerprint").agg(F.count("*").alias("texts")))
    texts = F.aggregate("found", F.lit(0).cast("long"), lambda total, other: total + other["texts"])
    own = values.select("fingerprint", (F.col("texts") - 1).alias("near"))
    near = own.unionByName(_lookups(values, radius).select("fingerprint", texts.alias("near")))
    return near.groupBy("fingerprint").agg(F.sum("near").alias("near"))


def near_pairs(marks: DataFrame, radius: int) -> DataFrame:
    """Which fingerprints lie within `radius` bits of each other: `a` and `b`, each pair of different ones once, a < b.

    `marks` has a column `fingerprint`, by which its rows join the pairs; rows with equal fingerprints are near as well.
    There are as many rows as pairs, so a large group of near fingerprints gives many.
    """
    found = _lookups(marks.select("fingerprint").distinct(), radius)
    pairs = found.select(F.col("fingerprint").alias("a"), F.explode("found.fingerprint").alias("b"))
    return pairs.where("a < b")


def with_successor(documents: DataFrame) -> DataFrame:
    """Documents with the text of the next one by ascending `doc_id`; after the last follows the first.

    Returns `range`, `place` (both together name a row), `doc_id`, `text` (null becomes empty), `next_text` and `guest`.
    The documents are dealt to ranges of ids with about equally many rows. The first of each range also goes to the
    range before it, as a guest at its end. Null ids come first; equal ids are ordered by text.
    """
    number = F.coalesce("doc_id", F.lit(-(1 << 63)))
    rows = documents.select("doc_id", number.alias("number"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = min(MAX_RANGES, max(1, rows.count() // RANGE_ROWS))
    cuts = F.percentile_approx("number", [i / ranges for i in range(1, ranges)] or [0.5], 20 * ranges)
    cuts = sorted(set(rows.agg(cuts.alias("cuts")).first()["cuts"] or []))
    of_cut = F.array(*[F.lit(cut).cast("long") for cut in cuts]) if cuts else F.array().cast("array<long>")
    ranged = rows.withColumn("range", F.size(F.filter(of_cut, lambda cut: cut <= F.col("number"))))
    firsts = sorted(ranged.groupBy("range").agg(F.min("number")).collect())  # at most MAX_RANGES rows
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    pairs = [F.lit(x).cast(kind) for pair in before.items() for x, kind in zip(pair, ("long", "int"))]
    guest_of = F.try_element_at(F.create_map(*pairs).cast("map<long,int>"), F.col("number"))
    stays = F.struct(F.col("range"), F.lit(False).alias("guest"))
    visits = F.when(guest_of.isNotNull(), F.struct(guest_of.alias("range"), F.lit(True).alias("guest")))
    places = F.explode(F.array_compact(F.array(stays, visits)))
    dealt = ranged.select("doc_id", "number", "text", places.alias("at")).select("doc_id", "number", "text", "at.*")
    in_order = Window.partitionBy("range").orderBy("guest", "number", "text")
    return dealt.select(
        "range",
        F.row_number().over(in_order).alias("place"),
        "doc_id",
        "text",
        F.lead("text").over(in_order).alias("next_text"),
        "guest",
    )


def edited_fingerprints(documents: DataFrame, radius: int) -> DataFrame:
    """How well fingerprints hold against editing: each document beside a copy whose end comes from the next document.

    In the copy, the last half of the characters is replaced by as many of the next document's first, or all if it has
    fewer. Returns `doc_id`, `n_chars`, the copy's SHA-256, both fingerprints, the likeness of the document's fingerprint
    to the copy's and to the next document's, and `near_texts`, the number of other documents whose fingerprints lie
    within `radius` bits, equal ones too. Null texts count as empty; an empty table gives no rows; repeated rows are kept.
    """
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    rows = with_successor(documents).withColumn("edited", F.when(~F.col("guest"), edited))
    facts = ["range", "place", "doc_id", "guest", "n_chars", "sha256"]
    versions = {False: "text", True: "edited"}
    both = F.array(*[F.struct(F.lit(k).alias("is_edited"), F.col(v).alias("text")) for k, v in versions.items()])
    texts = rows.select(
        "range", "place", "doc_id", "guest", length.alias("n_chars"), F.sha2("edited", 256).alias("sha256"), F.inline(both)
    )
    marks = fingerprints(texts.where("text is not null"), "text", [*facts, "is_edited"])
    of_row = Window.partitionBy("range").orderBy("place", "is_edited")
    # A row's own fingerprint stands first, its copy's second, then follows the next document's own.
    beside = marks.select(
        *facts,
        "is_edited",
        "fingerprint",
        F.lead("fingerprint").over(of_row).alias("edited_fingerprint"),
        F.lead("fingerprint", 2).over(of_row).alias("next_fingerprint"),
    )
    beside = materialize(beside.where("not guest and not is_edited"))
    near = count_near(beside, radius)
    return beside.join(near, "fingerprint").select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.col("sha256").alias("edited_sha256"),
        *[F.lower(F.lpad(F.hex(name), 16, "0")).alias(name) for name in ("fingerprint", "edited_fingerprint")],
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.col("near").alias("near_texts"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, and how many others lie within three bits."""
    return edited_fingerprints(corpus_table(spark, folder, "documents"), radius=3)

"""Near-duplicate documents by SimHash, linked through BK-trees.

A document's fingerprint has a bit for each bit position that is set in over half of its shingles' hashes. Two
fingerprints that differ in few bits agree in most blocks of bits, so some choice of blocks puts both into one shard.
Each shard hangs its fingerprints into a BK-tree, whose children are keyed by their distance to the parent, and a search
follows only the edges whose key lies within the radius of its own distance.

The trees stay where their shard is, and fingerprints travel to them by the values of the chosen blocks: trees over a
whole corpus would have no size bound for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.components import connected_components
from mailroom.llm.shared import corpus_table, materialize

#: Fingerprints that share a shard by chance, at most, before the shards are cut finer.
SHARD_SIZE = 256
#: Fingerprints that one task takes at a time, if no block value is more frequent.
GROUP_SIZE = 50_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over all shingles of `shingle` words, repeats included, as a signed 64-bit number.

    ASCII letters are lowered; words lie between ASCII white space. A text with fewer words is one shingle, and one
    without words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(row), 42) for row in rows), dtype=">u8")
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


class BKTree:
    """Fingerprints by distance to their parent; links each new one to all within the radius."""

    def __init__(self, radius: int):
        self._radius = radius
        self._root: tuple[int, int, dict] | None = None

    def add(self, value: int, at: int) -> Iterator[int]:
        """Positions of the earlier values within the radius of `value`, which is then added as position `at`."""
        if self._root is None:
            self._root = (value, at, {})
            return
        pending = [self._root]
        while pending:
            other, position, children = pending.pop()
            distance = (value ^ other).bit_count()
            if distance <= self._radius:
                yield position
            for key, child in children.items():
                if -self._radius <= key - distance <= self._radius:
                    pending.append(child)
        node = self._root
        while child := node[2].get(distance := (value ^ node[0]).bit_count()):
            node = child
        node[2][distance] = (value, at, {})


def link_shards(frame: pd.DataFrame, radius: int) -> pd.DataFrame:
    """Links that connect the near fingerprints of each shard: every member of a cluster to its first."""
    links = []
    for _, values in frame.groupby("shard", sort=False)["fingerprint"]:
        if len(values) < 2:
            continue
        values = values.tolist()
        unsigned = [value & 0xFFFFFFFFFFFFFFFF for value in values]
        tree, first = BKTree(radius), list(range(len(values)))

        def root(i: int) -> int:
            while first[i] != i:
                first[i] = i = first[first[i]]
            return i

        for i, value in enumerate(unsigned):
            for j in tree.add(value, i):
                low, high = sorted((root(i), root(j)))
                first[high] = low
        links += [(value, values[root(i)]) for i, value in enumerate(values) if root(i) != i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks, of which any two fingerprints within the radius agree under at least one.

    The 64 bits are cut into more blocks than the radius, so some blocks stay equal; each mask is one choice of as many
    blocks as must. More blocks give longer masks and so smaller shards, at the price of more masks.
    """
    for blocks in range(radius + 1, 65):
        edges = [round(64 * i / blocks) for i in range(blocks + 1)]
        parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
        masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
        if count / 2 ** min(mask.bit_count() for mask in masks) <= SHARD_SIZE or len(masks) > 200:
            break
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def fingerprint_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Groups of fingerprints connected by steps of at most `radius` bits: `node` and `root` for all that have a link.

    `fingerprints` has the one column `fingerprint`, each value once.
    """
    count = fingerprints.count()
    masks = shard_masks(count, radius)
    groups = max(1, count // GROUP_SIZE)
    shards = fingerprints.select(
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])).alias("mask", "shard"),
    )
    links = shards.groupBy("mask", F.pmod(F.xxhash64("shard"), F.lit(groups)).alias("part")).applyInPandas(
        lambda frame: link_shards(frame, radius), "a long, b long"
    )
    return connected_components(links)


def grouped_documents(documents: DataFrame, shingle: int, radius: int, *row: Column) -> DataFrame:
    """`doc_id`, `key` (a hash of the `row` columns), `fingerprint` and `keeper` of every document.

    The keeper is the row of a near-duplicate group with the smallest `doc_id`, then the smallest key; rows without an
    id come last. It has `without_id`, `doc_id` and `key`.
    """

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    key = F.xxhash64(*row) if row else F.lit(0).cast("long")
    marked = materialize(documents.select("doc_id", key.alias("key"), fingerprints("text").alias("fingerprint")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "key")).alias("first")
    groups = marked.groupBy("fingerprint").agg(first)
    components = fingerprint_components(groups.select("fingerprint"), radius)
    groups = groups.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    keepers = groups.groupBy("root").agg(F.min("first").alias("keeper"))
    return marked.join(groups.join(keepers, "root").select("fingerprint", "keeper"), "fingerprint")


def near_duplicates(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: `doc_id`, `fingerprint`, `component_id`.

    Documents are linked if their fingerprints differ in at most `radius` bits; a group is named by the smallest
    `doc_id` that its links reach. Equal fingerprints are searched once, however many documents share them. Null texts
    count as empty; an empty table gives no rows. Columns other than `doc_id` and `text` are ignored.
    """
    grouped = grouped_documents(documents, shingle, radius)
    return grouped.select("doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id"))


def without_near_duplicates(documents: DataFrame, shingle: int, radius: int) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest `doc_id`, with all its columns.

    Of rows with one id, or without any, one stays as well, and so does one of several rows that are equal throughout.
    """
    columns = [F.col(name) for name in documents.columns]
    grouped = materialize(grouped_documents(documents, shingle, radius, *columns))
    rows, different = grouped.agg(F.count("*"), F.count_distinct(F.struct("doc_id", "key"))).first()
    if rows != different:
        documents = documents.dropDuplicates()
    kept = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (F.col("key") == F.col("keeper.key"))
    dropped = grouped.where(~kept).select(F.col("doc_id").alias("dropped_id"), F.col("key").alias("dropped_key"))
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.xxhash64(*columns) == F.col("dropped_key"))
    return documents.join(dropped, same, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, links up to four differing bits."""
    found = near_duplicates(corpus_table(spark, folder, "documents"), shingle=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

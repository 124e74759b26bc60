"""Packing documents into training sequences by conflict-constrained best fit.

Documents go into the sequence whose free space they fill most tightly, largest first. A sequence never holds two
documents of one duplicate cluster, and more than a few of one source only if no other sequence has room. Each sequence
carries both facts as bitmaps; the search starts at the tightest free space that is large enough and moves on to the next
larger one until a sequence has no conflict. If only sources conflict, the tightest such sequence is taken; if all hold a
copy, a new one is opened.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroom.llm.curriculum_mix import word_count
from mailroom.llm.shared import corpus_table, materialize

#: Documents that one task packs at a time, on average. Each such group leaves a few sequences partly filled.
GROUP_ROWS = 20_000


class SequencePacker:
    """Sequences ordered by free space, with the bitmaps of what they hold."""

    def __init__(self, capacity: int, per_source: int):
        self._capacity, self._per_source = capacity, per_source
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._spaces = 0  # has a bit for every amount of free space that some sequence has
        self._sources: list[int] = []  # per sequence, `per_source` bits a source
        self._clusters: list[int] = []
        self._last: tuple[int, int, int, int, int] | None = None

    def add(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a document; returns its sequence and its offset there. `cluster` is a bit, or 0 if it has no copy."""
        slots = ((1 << self._per_source) - 1) << (source * self._per_source)
        # For a run of like documents, all sequences that were refused or filled before still conflict.
        alike = cluster and self._last and self._last[:3] == (size, source, cluster)
        start, first = self._last[3:] if alike else (size, 0)
        for lifted in range(first, 2):
            space = self._next_space(start if lifted == first else size)
            while space:
                for at, sequence in enumerate(self._by_space[space]):
                    if not self._clusters[sequence] & cluster and (lifted or self._sources[sequence] & slots != slots):
                        self._take(space, at)
                        self._last = (size, source, cluster, space, lifted)
                        return self._fill(sequence, space, size, source, cluster, slots)
                space = self._next_space(space + 1)
        self._sources.append(0)
        self._clusters.append(0)
        self._last = (size, source, cluster, self._capacity, 1)
        return self._fill(len(self._sources) - 1, self._capacity, size, source, cluster, slots)

    def _next_space(self, least: int) -> int:
        larger = self._spaces >> least
        return least + (larger & -larger).bit_length() - 1 if larger else 0

    def _take(self, space: int, at: int) -> None:
        sequences = self._by_space[space]
        sequences[at] = sequences[-1]
        sequences.pop()
        if not sequences:
            self._spaces ^= 1 << space

    def _fill(self, sequence: int, space: int, size: int, source: int, cluster: int, slots: int) -> tuple[int, int]:
        self._clusters[sequence] |= cluster
        used = self._sources[sequence] & slots
        self._sources[sequence] |= ((used << 1) | (1 << (source * self._per_source))) & slots
        if left := space - size:
            self._by_space[left].append(sequence)
            self._spaces |= 1 << left
        return sequence, self._capacity - space


def pack_group(pieces: pd.DataFrame, capacity: int, per_source: int) -> pd.DataFrame:
    """Pack one group of pieces, which has the columns group, doc_id, piece, size, source_key and cluster_key."""
    pieces = pieces.sort_values(["size", "cluster_key", "source_key", "doc_id", "piece"], ascending=[False] + [True] * 4)
    sources = pd.factorize(pieces["source_key"])[0]
    # Only clusters with several pieces here can conflict, so only they get a bit.
    copied = pieces["cluster_key"].duplicated(keep=False).to_numpy()
    clusters = pd.factorize(pieces["cluster_key"].where(copied))[0]
    packer = SequencePacker(capacity, per_source)
    places = [
        packer.add(size, source, 1 << cluster if cluster >= 0 else 0)
        for size, source, cluster in zip(pieces["size"].tolist(), sources.tolist(), clusters.tolist())
    ]
    sequence, offset = zip(*places)
    names = [f"{group}-{number}" for group, number in zip(pieces["group"], sequence)]
    return pieces[["doc_id", "piece", "size"]].assign(sequence_id=names, offset=offset)


def pack(documents: DataFrame, capacity: int, per_source: int = 8) -> DataFrame:
    """Assign documents (`doc_id`, `text`, `source`) to sequences of at most `capacity` words.

    Returns `doc_id`, `piece`, `size`, `sequence_id` and `offset`. A document longer than a sequence is cut: its full
    pieces get sequences of their own, its rest is packed like any other. Documents without words get one piece of size
    0 without a sequence (null). Duplicate clusters are texts that are equal but for letter case and white space. Null
    sources count as one source. Repeated rows are packed as often as they occur. A sequence takes more than `per_source`
    documents of one source only where this saves opening a new one.

    Documents are dealt at random to groups, packed independently; so copies and large sources spread over all groups.
    """
    plain = F.trim(F.lower(F.regexp_replace("text", r"\s+", " ")))
    sized = materialize(
        documents.select(
            "doc_id",
            word_count("text").alias("words"),
            F.xxhash64("source").alias("source_key"),
            F.xxhash64(plain).alias("cluster_key"),
            F.xxhash64("doc_id", "text", "source").alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = max(1, sized.count() // GROUP_ROWS)
    full = F.floor(F.col("words") / capacity).cast("int")
    cut = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("words") / capacity).cast("int") - 1, F.lit(0)))
    pieces = sized.withColumn("piece", F.explode(cut)).select(
        "doc_id",
        "piece",
        F.when(F.col("piece") < full, capacity).otherwise(F.col("words") % capacity).cast("long").alias("size"),
        "source_key",
        "cluster_key",
        F.pmod("key", F.lit(groups)).alias("group"),
        F.concat_ws("-", F.lit("full"), "row", "piece").alias("own"),
    )
    alone = pieces.where((F.col("size") == 0) | (F.col("size") == capacity)).select(
        "doc_id",
        "piece",
        "size",
        F.when(F.col("size") > 0, F.col("own")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    packed = (
        pieces.where((F.col("size") > 0) & (F.col("size") < capacity))
        .drop("own")
        .groupBy("group")
        .applyInPandas(
            lambda frame: pack_group(frame, capacity, per_source),
            "doc_id long, piece int, size long, sequence_id string, offset long",
        )
    )
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 words."""
    return pack(corpus_table(spark, folder, "documents"), capacity=2048)

"""A training corpus from raw documents: filtered, deduplicated, mixed by source and packed into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailroom.llm.curriculum_mix import mixed_documents
from mailroom.llm.sequence_packing import pack
from mailroom.llm.shared import corpus_table, store
from mailroom.llm.simhash_links import without_near_duplicates
from mailroom.llm.text_quality import good_documents
from mailroom.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return good_documents(docs, corpus_table(spark, sf_dir, "labels"), host="source", path="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_duplicates(docs, shingle=4, radius=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, capacity=2048)


#: Each stage takes what the one before it kept. All but the last return documents with their columns.
STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns where each piece of text lies in the sequences."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs

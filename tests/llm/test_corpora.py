"""Near duplicates, mixing, packing and neighbour search, against brute force on small made-up tables."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailroom.llm import curriculum_mix, nearest_vectors, sequence_packing, simhash_links, text_quality, toxicity
from mailroom.llm.components import connected_components


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def grouped(pairs, nodes):
    group = {node: node for node in nodes}
    for _ in nodes:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_components_reach_along_long_paths(spark):
    random.seed(2)
    names = random.sample(range(10_000), 60)
    pairs = [(names[i], names[i + 1]) for i in range(59) if i % 20 != 19] + [(names[0], names[0])]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = grouped(pairs, names)
    assert {row["node"]: row["root"] for row in found} == {node: root for node, root in want.items() if node != root}


def test_near_duplicates_equal_brute_force(spark):
    random.seed(4)
    words = ["".join(random.choices("abcdefgh", k=5)) for _ in range(400)]
    base = [random.choices(words, k=120) for _ in range(12)]
    texts = [None, "", " \n", "two words", "TWO words"]
    for text in base:
        for changes in (0, 0, 1, 1, 2, 4, 8):
            copy = list(text)
            for at in random.sample(range(120), changes):
                copy[at] = random.choice(words)
            texts.append(" ".join(copy))
    rows = simhash_links.near_duplicates(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), 4, 4).collect()
    marks = {row["doc_id"]: row["fingerprint"] & (1 << 64) - 1 for row in rows}
    assert len(marks) == len(texts) and marks[0] == marks[1] == marks[2] == 0 and marks[3] == marks[4]
    pairs = [(a, b) for a in marks for b in marks if a < b and (marks[a] ^ marks[b]).bit_count() <= 4]
    assert {row["doc_id"]: row["component_id"] for row in rows} == grouped(pairs, marks)


@pytest.mark.parametrize("count", [1, 1000, 10**8, 10**12])
def test_some_mask_covers_any_four_differing_bits(count):
    random.seed(6)
    masks = simhash_links.shard_masks(count, 4)
    for _ in range(300):
        differing = sum(1 << bit for bit in random.sample(range(64), 4))
        assert any(differing & mask & (1 << 64) - 1 == 0 for mask in masks)


def mixable(spark):
    random.seed(8)
    sizes = {"a": 9000, "b": 300, "c": 2000, "d": 1500, None: 100}
    rows = [(source, size // 20) for source, size in sizes.items() for _ in range(20)]
    texts = [(i, " ".join(["w"] * size), source) for i, (source, size) in enumerate(rows)]
    return documents(spark, texts + [(900, None, "a"), (901, " ", "e")])


def test_mix_meets_targets(spark):
    rows = curriculum_mix.mix(mixable(spark)).collect()
    source_of = {row["doc_id"]: row["source"] for row in mixable(spark).collect()}
    taken, target, size = defaultdict(int), {}, {}
    for row in rows:
        source = source_of[row["doc_id"]]
        taken[source] += row["taken"]
        target[source], size[source] = row["target"], row["source_size"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert size == {"a": 9000, "b": 300, "c": 2000, "d": 1500, None: 100, "e": 0}
    # b, c and the null source stop at three times their size; a and d, of equal weight, share what is left.
    assert target == pytest.approx({"a": 2850, "b": 900, "c": 6000, "d": 2850, None: 300, "e": 0})
    assert all(target[source] - 1 <= taken[source] <= target[source] for source in target)
    positions = [row["position"] for row in rows if row["position"] is not None]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1


def test_mixed_documents_are_whole_and_keep_columns(spark):
    texts = mixable(spark).withColumn("times", F.lit("clash"))
    mixed = curriculum_mix.mixed_documents(texts)
    assert mixed.columns == texts.columns
    uses = {row["doc_id"]: row["count"] for row in mixed.groupBy("doc_id").count().collect()}
    assert uses[900] == uses[901] == 1 and all(uses[i] == 3 for i in [*range(20, 60), *range(80, 100)])
    assert mixed.join(texts, ["doc_id", "text"], "left_anti").count() == 1  # only the null text equals nothing
    assert curriculum_mix.mixed_documents(texts.limit(0)).count() == 0


def test_packing_fills_sequences_without_conflicts(spark):
    random.seed(10)
    texts = [" ".join(["w"] * random.randrange(1, 90)) + f" {i}" for i in range(300)] + ["same text"] * 40
    texts += ["long " * 250, None, ""]
    rows = [(i, text, random.choice(["a", "a", "b", None])) for i, text in enumerate(texts)]
    packed = sequence_packing.pack(documents(spark, rows + rows[-3:]), capacity=100, per_source=3).collect()
    sequences, total = defaultdict(list), 0
    for row in packed:
        total += row["size"]
        if row["sequence_id"] is not None:
            sequences[row["sequence_id"]].append(row)
    assert total == sum(len((text or "").split()) for _, text, _ in rows + rows[-3:])
    for pieces in sequences.values():
        end = 0
        for piece in sorted(pieces, key=lambda row: row["offset"]):
            assert piece["offset"] == end
            end += piece["size"]
        held = [rows[piece["doc_id"]] for piece in pieces]
        assert end <= 100 and sum(text == "same text" for _, text, _ in held) <= 1


def test_best_fit_takes_the_tightest_sequence():
    packer = sequence_packing.SequencePacker(capacity=10, per_source=9)
    places = [packer.add(size, 0, cluster)[0] for size, cluster in ((7, 1), (6, 2), (3, 0), (4, 2), (2, 0))]
    assert places == [0, 1, 0, 2, 1]


def test_placements_equal_a_plain_search():
    for seed in range(20):
        random.seed(seed)
        pieces = sorted(((random.randint(1, 40), random.randrange(3), random.choice([0, 0, 1, 2, 4])) for _ in range(150)), reverse=True)
        packer, held = sequence_packing.SequencePacker(capacity=100, per_source=4), []
        for size, source, cluster in pieces:
            options = set()
            for inside in held:
                space = 100 - sum(piece[0] for piece in inside)
                if space >= size and not (cluster and any(piece[2] == cluster for piece in inside)):
                    options.add((sum(piece[1] == source for piece in inside) >= 4, space))
            sequence, offset = packer.add(size, source, cluster)
            if sequence == len(held):
                held.append([])
            inside = held[sequence]
            taken = sum(piece[1] == source for piece in inside) >= 4, 100 - sum(piece[0] for piece in inside)
            assert offset == 100 - taken[1] and taken == min(options, default=(False, 100))
            inside.append((size, source, cluster))


def test_one_source_fills_its_sequences(spark):
    texts = documents(spark, [(i, f"{i} " * (5 + i % 9), "only") for i in range(4000)])
    packed = sequence_packing.pack(texts, capacity=2048)
    words, sequences = packed.agg(F.sum("size"), F.count_distinct("sequence_id")).first()
    assert words > 0.9 * 2048 * sequences


def test_neighbours_are_nearly_all_found(spark):
    random_numbers = np.random.default_rng(12)
    vectors = random_numbers.normal(size=(3000, 16))
    vectors[1000:1300] = vectors[0] + 0.01 * random_numbers.normal(size=(300, 16))  # a tight cluster
    vectors[2000:2100] = vectors[5]  # copies
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    rows += [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for row in nearest_vectors.nearest(table, F.col("vec_id") % 50 == 0, count=5).orderBy("query_id", "rank").collect():
        found[row["query_id"]].append(row["vec_id"])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        order = np.lexsort((np.arange(3000), -np.round(units @ units[query], 12)))
        hits += len(set(order[order != query][:5]) & set(found[query]))
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.95 * 300
    assert found[2000] == [5, 2001, 2002, 2003, 2004]


def test_repeated_ids_hide_no_neighbour(spark):
    vectors = [(i, [1.0, 0.01 * i]) for i in range(9)]
    vectors += [(1, [1.0, 0.01])] * 20 + [(2, [1.0, 0.5])] + [(0, [1.0, 0.0])] * 3
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest(table, F.col("vec_id") == 0, count=5).orderBy("rank").collect()
    assert [(row["rank"], row["vec_id"]) for row in found] == [(i, i) for i in range(1, 6)]


def test_one_row_of_each_group_stays(spark):
    # Made-up groups: an original with copies, rows that share an id, copies without an id, and texts without words.
    random.seed(14)
    base = [" ".join(random.choices("abcdefghijklmnop", k=60)) for _ in range(5)]
    rows = [(7, base[0], "a"), (3, base[0], "b"), (9, base[0].upper(), "c"), (4, base[1], "a"), (4, base[1], "a"), (4, base[1], "b")]
    rows += [(None, base[2], "a"), (None, base[2], "b"), (None, base[2], "b"), (None, base[3], "x"), (8, base[3], "x")]
    rows += [(11, None, "a"), (12, None, "a"), (13, "", "a"), (5, base[4], None)]
    kept = simhash_links.without_near_duplicates(documents(spark, rows).withColumn("key", F.lit("clash")), 4, 4)
    assert kept.columns == ["doc_id", "text", "source", "key"]
    kept = [tuple(row)[:2] for row in kept.collect()]
    assert sorted(kept, key=str) == sorted([(3, base[0]), (4, base[1]), (None, base[2]), (8, base[3]), (11, None), (5, base[4])], key=str)


def test_pipeline_keeps_one_document_of_each_group(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    groups = simhash_links.near_duplicates(docs, 4, 4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert sorted(row[0] for row in kept.select("doc_id").collect()) == sorted(
        row[0] for row in groups.select("component_id").distinct().collect()
    )
    packed = corpus_pipeline.run(spark, folder)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, []).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        curriculum_mix.mix(none),
        sequence_packing.pack(none, 100),
        toxicity.without_toxic(none, labels),
        simhash_links.near_duplicates(none, 4, 4),
        simhash_links.without_near_duplicates(none, 4, 4),
        text_quality.good_documents(none, labels, "source", "lang"),
        nearest_vectors.nearest(vectors, F.col("vec_id") % 50 == 0, 5),
    ]
    assert [result.count() for result in results] == [0] * len(results)

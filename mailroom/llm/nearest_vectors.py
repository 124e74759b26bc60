"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt to shards of bounded size. In each shard, every vector gets edges to near ones: a greedy search from a
few fixed starts proposes them, and pruning drops a candidate that a kept neighbour is clearly closer to, so that edges point
in different directions and some reach far. A query walks each shard's graph with a beam of the best vectors found so
far. The exact cosine of what all shards return then decides.

Searches run for many queries at once, in blocks, so that each step is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailroom.llm.shared import corpus_table, materialize

#: Vectors per shard and queries per block, on average.
SHARD_ROWS, BLOCK_ROWS = 8_192, 1_024
#: Edges per vector, vectors that a beam holds, and vectors that it follows per step.
DEGREE, BEAM, STEP = 32, 128, 4
#: Vectors that every search starts from: the first of a shard.
STARTS = 16
#: Vectors from which an otherwise unreachable cluster is entered.
ENTRIES = 8
#: A candidate is dropped if a kept neighbour is closer to it by this factor.
RELAXED = 1.2


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """Numbers of the `beam` nearest vectors that walks along `edges` find for each query, nearest first.

    Places that stay empty are -1, and so is the padding of `edges`.
    """
    starts = min(STARTS, beam, len(vectors))
    rows = np.arange(len(queries))[:, None]
    found = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, dtype=np.float32)
    found[:, :starts] = np.arange(starts)
    far[:, :starts] = ((queries[:, None] - vectors[:starts]) ** 2).sum(axis=2)
    followed = np.zeros((len(queries), beam), dtype=bool)
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)  # the last column stands for number -1
    seen[:, :starts] = seen[:, -1] = True
    while True:
        open_far = np.where(followed | (found < 0), np.inf, far)
        chosen = np.argpartition(open_far, STEP - 1, axis=1)[:, :STEP]
        usable = np.isfinite(open_far[rows, chosen])
        if not usable.any():
            return found
        followed[rows, chosen] |= usable
        reached = np.where(usable[:, :, None], edges[found[rows, chosen]], -1).reshape(len(queries), -1)
        reached = np.where(seen[rows, reached], -1, reached)
        reached.sort(axis=1)
        reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
        seen[rows, reached] = True
        distance = np.full(reached.shape, np.inf, dtype=np.float32)
        at, column = np.nonzero(reached >= 0)
        distance[at, column] = ((queries[at] - vectors[reached[at, column]]) ** 2).sum(axis=1)
        all_found, all_far = np.hstack([found, reached]), np.hstack([far, distance])
        order = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        order = order[rows, np.argsort(all_far[rows, order], axis=1)]
        found, far = all_found[rows, order], all_far[rows, order]
        followed = np.hstack([followed, np.zeros(reached.shape, dtype=bool)])[rows, order]


def robust_prune(vectors: np.ndarray, centre: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each number in `centre`, up to DEGREE of its `candidates` (padded with -1), near and in different directions."""
    points = vectors[candidates]
    far = ((points - vectors[centre][:, None]) ** 2).sum(axis=2)
    far[(candidates < 0) | (candidates == centre[:, None])] = np.inf
    between = np.maximum(0, 2 - 2 * points @ points.transpose(0, 2, 1))  # squared distances of unit vectors
    kept = np.full((len(centre), DEGREE), -1)
    rows, left = np.arange(len(centre)), far.copy()
    for place in range(DEGREE):
        best = left.argmin(axis=1)
        usable = np.isfinite(left[rows, best])
        if not usable.any():
            break
        kept[:, place] = np.where(usable, candidates[rows, best], -1)
        left[RELAXED**2 * between[rows, best] <= far] = np.inf
        left[rows, best] = np.inf
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Edges of the graph over unit vectors in random order, added in batches that double until they hold 512."""
    edges = np.full((len(vectors), DEGREE), -1)
    done = 1
    while done < len(vectors):
        batch = np.arange(done, min(len(vectors), done + min(512, done)))
        found = beam_search(vectors[:done], edges[:done], vectors[batch], 64)
        # Members of one batch do not find each other by the graph, so some of them are candidates too.
        mates = [np.roll(batch, shift)[:, None] for shift in range(1, min(len(batch), 9))]
        edges[batch] = robust_prune(vectors, batch, np.hstack([found, *mates]))
        add_back_edges(vectors, edges, batch)
        done += len(batch)
    return connect(vectors, edges)


def connect(vectors: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add edges until all vectors can be reached from the starts.

    A tight cluster that lies far from all else only gets edges from within. It is entered from the vectors nearest to
    it that can be reached, by edges in extra columns.
    """
    edges = np.hstack([edges, np.full((len(edges), ENTRIES), -1)])
    reached = np.zeros(len(edges) + 1, dtype=bool)
    reached[-1] = True
    entries = np.arange(min(STARTS, len(edges)))
    while True:
        reached[entries] = True
        border = entries
        while len(border):
            border = np.unique(edges[border])
            border = border[~reached[border]]
            reached[border] = True
        if reached.all():
            return edges
        entries = reached.argmin(keepdims=True)
        found = beam_search(vectors, edges, vectors[entries], BEAM)[0]
        spare = found[(found >= 0) & (edges[found, -1] < 0)][:ENTRIES]
        if not len(spare):
            spare = np.nonzero(reached[:-1] & (edges[:, -1] < 0))[0][:ENTRIES]
        edges[spare, (edges[spare] < 0).argmax(axis=1)] = entries


def add_back_edges(vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Let the new neighbours of a batch point back; those that get too many edges are pruned."""
    origin = np.repeat(batch, DEGREE)
    target = edges[batch].ravel()
    origin, target = origin[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    origin, target = origin[order], target[order]
    targets, first, counts = np.unique(target, return_index=True, return_counts=True)
    for size in (8, 64, len(batch)):  # few targets get many edges, so each size has its own array
        some = (counts <= size) & (counts > 0)
        if some.any():
            place = first[some][:, None] + np.arange(min(size, counts[some].max()))
            inside = place < (first[some] + counts[some])[:, None]
            new = np.where(inside, origin[np.minimum(place, len(origin) - 1)], -1)
            new[(new[:, :, None] == edges[targets[some]][:, None, :]).any(axis=2)] = -1
            for part in range(0, len(new), 512):
                centre = targets[some][part : part + 512]
                joined = np.hstack([edges[centre], new[part : part + 512]])
                crowded = (joined >= 0).sum(axis=1) > DEGREE
                edges[centre[~crowded]] = -np.sort(-joined[~crowded], axis=1)[:, :DEGREE]
                if crowded.any():
                    edges[centre[crowded]] = robust_prune(vectors, centre[crowded], joined[crowded])
            counts = np.where(some, 0, counts)


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def cosine(a: str, b: str) -> Column:
    """Cosine of two columns of vectors, in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x) / (_length(a) * _length(b))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `embedding` and `unit` (scaled to length 1) of all vectors that have a direction."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    some = vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))
    length = _length("embedding")
    return some.withColumn("unit", F.transform("embedding", lambda x: (x.cast("double") / length).cast("float")))


def search_shards(index: DataFrame, queries: DataFrame, beam: int, keep: int) -> DataFrame:
    """For each query, the `keep` nearest vectors that the beam search finds in each shard: `query_id`, `near_id`.

    `index` and `queries` have `id` and `unit`. Each shard's graph is sent once; the blocks of queries follow it.
    """
    shards = max(1, round(index.count() / SHARD_ROWS))
    blocks = max(1, round(queries.count() / BLOCK_ROWS))

    def shard_graph(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")  # ids are hashes, so this order is random
        vectors = np.stack(rows["unit"]).astype(np.float32)
        ids = rows["id"].to_numpy(dtype=np.int64)
        parts = [vectors.tobytes(), build_graph(vectors).astype(np.int32).tobytes(), ids.tobytes(), len(rows)]
        return pd.DataFrame([[rows["shard"].iloc[0], *parts]], columns=["shard", "vectors", "edges", "ids", "size"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if row.block < 0:
                    vectors = np.frombuffer(row.vectors, dtype=np.float32).reshape(int(row.size), -1)
                    edges = np.frombuffer(row.edges, dtype=np.int32).reshape(len(vectors), -1).astype(np.int64)
                    ids = np.frombuffer(row.ids, dtype=np.int64)
                    continue
                wanted = np.stack([query["unit"] for query in row.queries]).astype(np.float32)
                found = beam_search(vectors, edges, wanted, beam)[:, :keep]
                at, place = np.nonzero(found >= 0)
                query_ids = np.array([query["id"] for query in row.queries])[at]
                yield pd.DataFrame({"query_id": query_ids, "near_id": ids[found[at, place]]})

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    graphs = index.select("id", "unit", shard.alias("shard")).groupBy("shard")
    graphs = graphs.applyInPandas(shard_graph, "shard int, vectors binary, edges binary, ids binary, size int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks))
    asked = queries.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "unit")).alias("queries"))
    asked = asked.select("block", "queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    # Sorted by shard and block, every graph stands before its queries.
    met = graphs.withColumn("block", F.lit(-1).cast("long")).unionByName(asked, allowMissingColumns=True)
    met = met.repartition(F.col("shard")).sortWithinPartitions("shard", "block")
    return met.mapInPandas(search, "query_id long, near_id long")


def nearest(vectors: DataFrame, queries: Column, count: int, beam: int = BEAM) -> DataFrame:
    """The `count` nearest other vectors by cosine for each row of `vectors` that `queries` selects.

    Returns `query_id`, `rank`, `vec_id` and `score`, nearest first and ties by smaller `vec_id`. Vectors that are null,
    zero or not finite take no part. Vectors of one direction share a node of the index, which stands for its smallest
    ids, so that many copies neither crowd the graph nor hide each other. Vectors must have equal lengths. Rows with one
    `vec_id` count as one vector, wherever the nearest of them lies. An empty table gives no rows.
    """
    usable = materialize(usable_vectors(vectors).withColumn("direction", F.xxhash64("unit")))
    by_id = Window.partitionBy("direction").orderBy("vec_id")
    alike = usable.select("direction", "vec_id").distinct().select("*", F.row_number().over(by_id).alias("place")).where(F.col("place") <= count + 1)
    index = usable.groupBy("direction").agg(F.min_by("unit", "vec_id").alias("unit")).withColumnRenamed("direction", "id")
    asked = usable.where(queries)
    found = search_shards(index, asked.select(F.col("vec_id").alias("id"), "unit"), beam, count + 1)
    pairs = found.join(alike, F.col("near_id") == F.col("direction")).select("query_id", "vec_id").where("query_id <> vec_id").distinct()
    pairs = pairs.join(usable.select("vec_id", "embedding"), "vec_id")
    pairs = pairs.join(asked.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")), "query_id")
    scored = pairs.groupBy("query_id", "vec_id").agg(F.max(cosine("query", "embedding")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return nearest(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5)

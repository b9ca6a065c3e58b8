"""Approximate nearest neighbours with learned partitions.

The neighbour graph of a sample is cut into balanced parts, so that near
vectors mostly share a part.  A small classifier learns the parts and places
every vector.  A query searches its most probable parts exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.llm.common import read_corpus_table, saved

# Vectors that shape the partitions, at most: this many, or so many a part.
FIT_ROWS, FIT_ROWS_A_PART = 8192, 64
# A part holds about this many vectors, or fewer to make 8 parts, but 128 at least.
PART_ROWS, LEAST_PART_ROWS = 4096, 128
MOST_PARTS = 512
# A query searches the most probable parts that together have this probability.
PROBE_MASS = 0.998
# Vectors and queries meet in blocks of about this many.
BLOCK_ROWS = 2048


def balanced_parts(vectors: np.ndarray, n_parts: int, degree: int = 10,
                   sweeps: int = 8) -> np.ndarray:
    """Part of every vector: a balanced cut of the graph of its ``degree`` nearest ones.

    Parts start around random vectors.  Then every vector moves to the part
    that most of its neighbours are in, as long as that part has room.
    """
    draw = np.random.default_rng(0)
    n = len(vectors)
    near = np.zeros((n, min(degree, max(n - 1, 1))), dtype=np.int64)
    for start in range(0, n, 1024):
        scores = vectors[start:start + 1024] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        near[start:start + 1024] = np.argpartition(-scores, near.shape[1] - 1, axis=1)[
            :, :near.shape[1]]
    room = int(np.ceil(1.15 * n / n_parts))
    centres = vectors[draw.choice(n, n_parts, replace=n < n_parts)]
    parts, sizes = np.full(n, -1), np.zeros(n_parts, dtype=np.int64)
    liking = vectors @ centres.T
    for i in np.argsort(-liking.max(axis=1)):
        part = next(p for p in np.argsort(-liking[i]) if sizes[p] < room)
        parts[i] = part
        sizes[part] += 1
    for _ in range(sweeps):
        for i in draw.permutation(n):
            votes = np.bincount(parts[near[i]], minlength=n_parts)
            best = int(np.argmax(np.where(sizes < room, votes, -1)))
            if votes[best] > votes[parts[i]]:
                sizes[parts[i]] -= 1
                sizes[best] += 1
                parts[i] = best
    return parts


def learn_router(vectors: np.ndarray, parts: np.ndarray, n_parts: int,
                 steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier from unit vectors (and a constant) to parts."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    truth = np.eye(n_parts)[parts]
    weights, speed = np.zeros((x.shape[1], n_parts)), np.zeros((x.shape[1], n_parts))
    for _ in range(steps):
        slope = x.T @ (_softmax(x @ weights) - truth) / len(x) + 1e-5 * weights
        speed = 0.9 * speed - 4.0 * slope
        weights += speed
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def usable_vectors(table: DataFrame, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """(vec_id, v) of the finite, nonzero vectors of the commonest length; repeated rows once."""
    v = F.col(vector_column)
    rows = table.select(F.col(id_column).alias("vec_id"), v.alias("v")).where(
        F.col(id_column).isNotNull() & v.isNotNull()
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0)).dropDuplicates()
    width = rows.groupBy(F.size("v").alias("width")).count().orderBy(
        F.desc("count"), "width").first()
    return rows.where(F.size("v") == (width["width"] if width else 0))


def _nearest(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best vectors for every query of a block, of those not below its ``floors``.

    Each row pairs a block of queries with a block of vectors.  While the same
    queries follow each other, one list of the best is kept for each, so that
    a part's other blocks add no rows.
    """
    queries, floors, best = np.array([], dtype=np.int64), np.array([]), []

    def kept() -> Iterator[pa.RecordBatch]:
        if sum(len(ids) for ids, _ in best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(queries, [len(ids) for ids, _ in best])),
                 pa.array(np.concatenate([ids for ids, _ in best])),
                 pa.array(np.concatenate([scores for _, scores in best]))],
                ["query_id", "vec_id", "score"])

    for batch in batches:
        for row in range(batch.num_rows):
            ids, these = (np.asarray(batch.column(c)[row].values) for c in ("ids", "query_ids"))
            a, b = (np.asarray(batch.column(c)[row].values, dtype=np.float64) for c in ("v", "q"))
            a, b = a.reshape(len(ids), -1), b.reshape(len(these), -1)
            if not np.array_equal(these, queries):
                yield from kept()
                queries, floors = these, np.array(batch.column("floors")[row].values)
                best = [(ids[:0], floors[:0])] * len(queries)
            for i, (query, vector, rough) in enumerate(zip(queries, b, b @ a.T)):
                rough[ids == query] = -np.inf
                least = max(floors[i], np.partition(rough, -k)[-k] if len(rough) > k else -np.inf)
                if least > -np.inf:
                    least -= 1e-9 * (1 + abs(least))
                near = np.flatnonzero((rough >= least) & (rough > -np.inf))
                if not len(near):
                    continue
                # Sums in one fixed order, so that equal vectors have equal scores.
                found = np.concatenate([best[i][0], ids[near]])
                scores = np.concatenate([best[i][1], (a[near] * vector).sum(axis=1)])
                first = np.lexsort((found, -scores))[:k]
                best[i] = found[first], scores[first]
                if len(first) == k:
                    floors[i] = max(floors[i], scores[first[-1]])
    yield from kept()


def nearest_neighbours(table: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product found for each query.

    Both need (vec_id, v) as ``usable_vectors`` gives them; other columns are
    ignored.  A vector is never its own neighbour.  Ties go to the smaller id.
    An id with several vectors has the best pairs of all of them.  Columns:
    query_id, rank, vec_id, score.

    A query searches its most probable part first.  Its other parts then give
    only vectors that are at least as near as the last of the ``k`` found there.
    """
    n = table.count()
    n_parts = min(MOST_PARTS, max(8, n // PART_ROWS), max(1, n // LEAST_PART_ROWS))
    sample = table.orderBy(F.xxhash64("vec_id"), "vec_id").limit(
        max(FIT_ROWS, n_parts * FIT_ROWS_A_PART)).select("v").collect()
    shape = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return table.sparkSession.createDataFrame([], shape)
    vectors = _unit(np.array([r["v"] for r in sample], dtype=np.float64))
    width, kind = vectors.shape[1], table.schema["v"].dataType.elementType.simpleString()
    weights = learn_router(vectors, balanced_parts(vectors, n_parts), n_parts)

    def place(batches: Iterator[pa.RecordBatch], mass: float) -> Iterator[pa.RecordBatch]:
        """Each vector with its parts in order of probability, up to ``mass`` together."""
        for batch in batches:
            if not batch.num_rows:
                continue
            v = _unit(_matrix(batch.column("v"), width))
            odds = _softmax(np.column_stack([v, np.ones(len(v))]) @ weights)
            order = np.argsort(-odds, axis=1)
            sums = np.cumsum(np.take_along_axis(odds, order, axis=1), axis=1)
            n_probes = 1 + (sums < mass).sum(axis=1).clip(max=n_parts - 1)
            rows = np.repeat(np.arange(len(v)), n_probes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)),
                 batch.column("v").take(pa.array(rows)),
                 pa.array(np.concatenate([o[:m] for o, m in zip(order, n_probes)])
                          .astype(np.int32)),
                 pa.array(np.concatenate([np.arange(m) for m in n_probes]).astype(np.int32))],
                ["vec_id", "v", "part", "turn"])

    def placed(rows: DataFrame, mass: float) -> DataFrame:
        return saved(rows.select(F.col("vec_id").cast("long"), F.col("v").cast(f"array<{kind}>"))
                     .mapInArrow(lambda batches: place(batches, mass),
                                 f"vec_id long, v array<{kind}>, part int, turn int"), "parts")

    def blocks(rows: DataFrame) -> DataFrame:
        """One row per part and block of about ``BLOCK_ROWS`` rows, however full the part is."""
        sizes = rows.groupBy("part").agg(
            F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("n_blocks"))
        return (rows.join(F.broadcast(sizes), "part")  # at most MOST_PARTS rows
                .groupBy("part", F.expr("pmod(xxhash64(vec_id), n_blocks)").alias("block"))
                .agg(F.collect_list(F.struct("vec_id", "v", "floor")).alias("rows")))

    def search(rows: DataFrame) -> DataFrame:
        asked = blocks(rows).select("part", F.col("rows.vec_id").alias("query_ids"),
                                    F.flatten("rows.v").alias("q"),
                                    F.col("rows.floor").alias("floors"))
        return asked.join(parts, "part").select("ids", "v", "query_ids", "q", "floors").mapInArrow(
            lambda batches: _nearest(batches, k), "query_id long, vec_id long, score double")

    no_floor = F.lit(float("-inf")).alias("floor")
    parts = blocks(placed(table, 0.0).select("*", no_floor)).select(
        "part", F.col("rows.vec_id").alias("ids"), F.flatten("rows.v").alias("v"))
    asked = placed(queries, PROBE_MASS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = saved(search(asked.where("turn = 0").select("*", no_floor)).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k), "near")
    floors = near.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    others = search(asked.where("turn > 0").join(floors, "vec_id", "left").withColumn(
        "floor", F.coalesce("floor", no_floor)))
    return near.drop("rank").unionByName(others).withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth row of the ``embeddings`` table."""
    table = saved(usable_vectors(read_corpus_table(spark, root, "embeddings")), "vectors")
    return nearest_neighbours(table, table.where(F.col("vec_id") % 20 == 0))

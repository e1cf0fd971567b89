"""Approximate nearest neighbours through learned partitions.

A bounded sample of vectors is joined to its nearest neighbours, and the graph is cut into
equal parts that sever few edges. A small classifier learns which part a vector belongs to.
It places every vector in its most probable part and sends each query to the several parts
where its neighbours most probably are. There the exact inner products decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the partition is learnt from, chosen by the hash of their id.
SAMPLE = 8000

PARTS = 16
NEIGHBOURS = 20

#: Parts visited for a query are added until they hold this share of its probability.
COVERED = 0.99

#: Vectors, and queries, that are compared with each other at once.
CHUNK = 20_000

_RESULT = "query_id bigint, vec_id bigint, score double"


@dataclass
class Router:
    """A classifier with one hidden layer from vectors to parts."""

    hidden: np.ndarray
    output: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        scores = _with_one(np.maximum(_with_one(_unit(vectors)) @ self.hidden, 0)) @ self.output
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), np.float32)])


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other vectors of each by inner product."""
    near = np.empty((len(vectors), k), np.int64)
    for at in range(0, len(vectors), 1000):
        scores = vectors[at : at + 1000] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        near[at : at + 1000] = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(near: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Cut a neighbour graph into equal parts, halving it again and again.

    Values spread over the edges from random starts until well-connected nodes have similar
    ones; the median then splits the nodes.
    """
    part = np.zeros(len(near), np.int64)
    source, target = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    source, target = np.concatenate([source, target]), np.concatenate([target, source])
    for level in range(int(np.log2(parts))):
        inside = part[source] == part[target]
        a, b = source[inside], target[inside]
        degree = np.bincount(a, minlength=len(near)) + 1
        size = np.bincount(part)
        value = rng.standard_normal(len(near))
        for _ in range(60):
            value = (np.bincount(a, value[b], len(near)) + value) / degree
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value**2) / size)[part] + 1e-12
        order = np.lexsort((value, part))
        place = np.empty(len(near), np.int64)
        place[order] = np.arange(len(near)) - np.append(0, np.cumsum(size)[:-1])[part[order]]
        part = part * 2 + (place >= size[part] / 2)
    return part


def train_router(sample: np.ndarray, parts: int = PARTS, k: int = 10, width: int = 128, steps: int = 400) -> Router:
    """Learn to say where the neighbours of a vector are."""
    rng, vectors = np.random.default_rng(0), _unit(sample)
    k = min(k, len(vectors) - 1)
    parts = 1 << int(np.log2(max(1, min(parts, len(vectors) // 50))))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1] + 1, 1), np.float32), np.zeros((2, 1), np.float32))
    # Long vectors are near to many directions, so the graph needs the lengths that the inputs leave out.
    near = neighbour_graph(sample, k)
    part = balanced_parts(near, parts, rng)
    wanted = np.zeros((len(vectors), parts), np.float32)
    np.add.at(wanted, (np.repeat(np.arange(len(vectors)), k), part[near].ravel()), 0.5 / k)
    wanted[np.arange(len(vectors)), part] += 0.5
    inputs = _with_one(vectors)
    layers = [(rng.standard_normal((n, m)) / np.sqrt(n) * 1.4).astype(np.float32) for n, m in ((inputs.shape[1], width), (width + 1, parts))]
    router, moments = Router(*layers), [[np.zeros_like(x), np.zeros_like(x)] for x in layers]
    for step in range(1, steps + 1):
        rows = rng.integers(0, len(vectors), min(1024, len(vectors)))
        middle = np.maximum(inputs[rows] @ router.hidden, 0)
        error = (router.probabilities(vectors[rows]) - wanted[rows]) / len(rows)
        back = (error @ router.output[:-1].T) * (middle > 0)
        for weights, gradient, (mean, square) in zip((router.hidden, router.output), (inputs[rows].T @ back, _with_one(middle).T @ error), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            weights -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return router


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _place(batches: Iterator[pa.RecordBatch], router: Router) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            part = router.probabilities(_matrix(batch["vector"], np.float32)).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(part.astype(np.int32))], ["vec_id", "vector", "part"])


def _route(batches: Iterator[pa.RecordBatch], router: Router, sizes: np.ndarray, k: int, covered: float) -> Iterator[pa.RecordBatch]:
    """Parts to visit for every query: the most probable ones, and enough to hold k others."""
    for batch in batches:
        if batch.num_rows:
            chance = router.probabilities(_matrix(batch["vector"], np.float32))
            order = np.argsort(-chance, axis=1, kind="stable")
            before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1)[:, :-1]
            held = np.cumsum(sizes[order], axis=1)[:, :-1]
            count = 1 + ((before < covered) | (held <= k)).sum(axis=1)
            parts = [pa.scalar(o[:n].tolist(), pa.list_(pa.int32())) for o, n in zip(order, count)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.array(parts, pa.list_(pa.int32()))], ["vec_id", "vector", "parts"])


def _nearest(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k vectors with the largest inner products with each query, ties to the smaller id."""
    if not queries.num_rows or not vectors.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    own, ids = queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    asked, held = _matrix(queries["vector"], np.float64), _matrix(vectors["vector"], np.float64)
    # Of equal vectors only the k + 1 with the smallest ids can be among the nearest; a repeated row is one.
    _, same = np.unique(held, axis=0, return_inverse=True)
    order = np.lexsort((ids, same.ravel()))
    group = same.ravel()[order]
    first = np.append(True, (np.diff(group) != 0) | (np.diff(ids[order]) != 0))
    order, group = order[first], group[first]
    order = order[np.arange(len(order)) - np.searchsorted(group, group) <= k]
    ids, held = ids[order], held[order]
    # At least twice the most by which two ways to sum a product of length-1 vectors can differ.
    margin = 4 * held.shape[1] * np.finfo(np.float64).eps * np.linalg.norm(held, axis=1).max()
    border = max(len(ids) - k - 1, 0)
    out = []
    for at in range(0, len(own), 256):
        block = asked[at : at + 256]
        rough = block @ held.T
        # The query itself may be among the k + 1 best. All that may tie with the last of them are scored exactly.
        least = np.partition(rough, border, axis=1)[:, border] - margin * np.linalg.norm(block, axis=1)
        row, near = np.nonzero(rough >= least[:, None])
        other = ids[near] != own[at + row]
        row, near = row[other], near[other]
        score = np.zeros(len(near))
        for d in range(held.shape[1]):
            score += block[row, d] * held[near, d]
        best = np.lexsort((ids[near], -score, row))
        row, near, score = row[best], near[best], score[best]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((own[at + row[keep]], ids[near[keep]], score[keep]))
    query, found, score = (np.concatenate(x) for x in zip(*out))
    return pa.table({"query_id": query, "vec_id": found, "score": score})


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    parts: int = PARTS,
    covered: float = COVERED,
    sample: int = SAMPLE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The k other vectors with the largest inner products, for the rows where `is_query` holds.

    Returns query_id, rank (from 1), vec_id and score, the exact inner product in double
    precision; ties go to the smaller id. All vectors are indexed. The partition is learnt
    from at most `sample` of them. A larger `covered` visits more parts and finds more.

    Vectors that are null, empty, zero or hold a null or non-finite number take no part, nor
    do rows without an id and vectors of another length than most. Repeated rows count once.
    """
    usable = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where("vec_id is not null").where(usable)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == lengths[0].n)
    chosen = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    router = train_router(np.unique(_matrix(chosen["vector"], np.float32), axis=0), parts)

    placed = rows.select("vec_id", "vector").mapInArrow(lambda b: _place(b, router), "vec_id bigint, vector array<double>, part int")
    sizes = np.zeros(router.output.shape[1], np.int64)
    for r in placed.groupBy("part").count().collect():
        sizes[r.part] = r["count"]
    routed = rows.where("asked").select("vec_id", "vector")
    routed = routed.mapInArrow(lambda b: _route(b, router, sizes, k, covered), "vec_id bigint, vector array<double>, parts array<int>")
    chunks = F.array(*[F.lit(max(1, int(-(-n // CHUNK)))) for n in sizes])
    asked = max(1, -(-rows.where("asked").count() // CHUNK))
    queries = (
        routed.select("vec_id", "vector", F.explode("parts").alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(asked)).alias("block"))
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.get(chunks, F.col("part")) - 1)))
    )
    held = placed.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.get(chunks, F.col("part"))).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(asked - 1).cast("bigint")))
    )
    keys = ("part", "chunk", "block")
    found = queries.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(lambda q, v: _nearest(q, v, k), _RESULT)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest_neighbours(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import wharf.llm.ann_search as ann_search
from wharf.llm.ann_search import balanced_parts, nearest_neighbours, neighbour_graph, search_embeddings


def brute_force(rows, asked, k):
    out = {}
    for query, vector in rows:
        if asked(query):
            scored = sorted((-sum(float(a) * float(b) for a, b in zip(vector, other)), i) for i, other in rows if i != query)
            out[query] = [(i, -s) for s, i in scored[:k]]
    return out


def listed(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_exact_when_all_parts_are_visited(spark, monkeypatch):
    monkeypatch.setattr(ann_search, "CHUNK", 100)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(150)]
    odd = [(5000, None), (5001, []), (5002, [0.0] * 6), (5003, [1.0] * 5 + [None]), (5004, [float("nan")] * 6), (5005, [float("inf")] * 6), (5006, [1.0]), (None, [1.0] * 6), rows[3]]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<double>, part int").repartition(4)
    got = listed(nearest_neighbours(vectors, F.col("vec_id") % 5 == 0, k=7, covered=1.1))
    want = brute_force(rows, lambda i: i % 5 == 0, 7)
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
    assert all(s == pytest.approx(t, abs=1e-12) for q in want for (_, s), (_, t) in zip(got[q], want[q]))
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
    few = listed(nearest_neighbours(vectors.where("vec_id < 4"), F.lit(True)))
    assert {q: len(found) for q, found in few.items()} == {0: 3, 1: 3, 2: 3, 3: 3}


def test_parts_are_equal_and_keep_neighbours_together():
    rng = np.random.default_rng(1)
    groups = rng.standard_normal((8, 16)) * 4
    vectors = (groups[np.arange(1600) % 8] + rng.standard_normal((1600, 16))).astype(np.float32)
    near = neighbour_graph(vectors, 10)
    part = balanced_parts(near, 8, rng)
    assert np.bincount(part).tolist() == [200] * 8
    assert (part[near] == part[:, None]).mean() > 0.8


def test_recall_on_sample_tables(spark, data_root):
    path = f"{data_root}/sf0.1"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    got = listed(search_embeddings(spark, path))
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len({i for i, _ in found} & set(ids[np.argsort(-scores)[:20]].tolist()))
        assert len(found) == 20
    assert hits / (20 * len(got)) >= 0.9


def test_recall_on_very_different_lengths(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    vectors *= np.exp(np.random.default_rng(5).standard_normal((len(ids), 1)))
    frame = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "vec_id bigint, embedding array<double>")
    got, hits = listed(nearest_neighbours(frame, F.col("vec_id") % 20 == 0)), 0
    for query, found in got.items():
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        hits += len({i for i, _ in found} & set(ids[np.argsort(-scores)[:20]].tolist()))
    assert hits / (20 * len(got)) >= 0.95


def test_ties_of_different_vectors_go_to_the_smaller_id(spark):
    rng = random.Random(6)
    rows = [(i, [1.0] + [rng.choice([-1.0, 0.0, 1.0]) for _ in range(7)]) for i in rng.sample(range(1000), 400)]
    vectors = spark.createDataFrame(rows + rows[:40] * 12, "vec_id bigint, embedding array<double>").repartition(4)
    got = listed(nearest_neighbours(vectors, F.col("vec_id") % 5 == 0, k=7, covered=1.1))
    assert got == brute_force(rows, lambda i: i % 5 == 0, 7)

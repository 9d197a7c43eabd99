"""Nearest neighbours against brute force over invented vectors."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from servicerlake.llm.vector_search import nearest_neighbours, similar_embeddings

SCHEMA = "vec_id long, embedding array<float>, id string, score double"


def brute(rows, asked, k):
    """{query: [(id, score)]} by comparing each query with every usable row of its length."""
    usable = {(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for i, v in usable:
        if i in asked:
            scores = [(-float(np.dot(np.float64(v), np.float64(w))), j) for j, w in usable if j != i and len(w) == len(v)]
            out[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return {i: found for i, found in out.items() if found}


def collected(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def same(found, want):
    assert found.keys() == want.keys()
    for query, rows in want.items():
        assert [i for i, _ in found[query]] == [i for i, _ in rows]
        assert np.allclose([s for _, s in found[query]], [s for _, s in rows], rtol=1e-12)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, (1.0, 0.5)), (1, (1.0, 0.5)), (2, (1.0, 0.5)), (3, (-1.0, 2.0)), (4, (0.0, 0.0)), (5, (nan, 1.0)), (6, (inf, 1.0)), (7, None),
            (8, ()), (9, (1.0, None)), (None, (3.0, 3.0)), (10, (0.25, 8.0)), (11, (1.0, 2.0, 3.0)), (12, (2.0, 2.0, 2.0)), (13, (4.0,))]
    rows += [(100 + i, (5.0, 5.0)) for i in range(60)]
    vectors = spark.createDataFrame([(i, None if v is None else list(v), "x", 7.0) for i, v in rows], SCHEMA)
    same(collected(nearest_neighbours(vectors, vectors, k=5, shard_rows=3)), brute(rows, {i for i, _ in rows}, 5))
    assert nearest_neighbours(vectors.where("false"), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.where("false")).count() == 0


def test_recall_over_several_shards(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(40, 32))
    table = (centres[random.integers(0, 40, 6000)] + random.normal(size=(6000, 32)) * 0.6) * random.uniform(0.5, 2, (6000, 1))
    rows = [(i, tuple(v)) for i, v in enumerate(table.astype(np.float32).tolist())]
    vectors = spark.createDataFrame([(i, list(v), "x", 7.0) for i, v in rows], SCHEMA)
    found = collected(nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=2500))
    want = brute(rows, {i for i in range(0, 6000, 20)}, 20)
    assert found.keys() == want.keys() and all(len(rows) == 20 for rows in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_recall_of_the_embeddings(spark, tables_dir):
    embeddings = spark.read.parquet(os.path.join(tables_dir, "embeddings.parquet"))
    rows = [(r.vec_id, tuple(r.embedding or ())) for r in embeddings.collect()]
    want = brute(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    found = collected(similar_embeddings(spark, tables_dir))
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.98
    assert embeddings.select(F.count("*")).first()[0] == len(rows)

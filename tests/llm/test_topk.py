import numpy as np
import pytest

from tierflow.llm import topk


def expected(ids, vectors, asked, k):
    out = []
    for i in np.flatnonzero(asked):
        order = sorted((-int(vectors[i] @ vectors[j]), ids[j]) for j in range(len(ids)) if j != i)[:k]
        out += [(ids[i], rank, j, -score) for rank, (score, j) in enumerate(order, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard_rows", [30, 10_000])
def test_matches_all_products(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(topk, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 7)
    monkeypatch.setattr(topk, "LEAF_ROWS", 4)
    random = np.random.default_rng(2)
    vectors = random.integers(-9, 9, (150, 3)).astype(float)  # few values, so that many scores tie
    ids = list(range(148)) + [10, 20]  # two ids occur twice
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, vector array<double>")
    got = sorted(map(tuple, topk.nearest(df, "vec_id % 10 = 0").collect()))
    assert got == expected(ids, vectors, np.array(ids) % 10 == 0, 5)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (None, [1.0, 1.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in topk.nearest(df, "vec_id = 0").orderBy("rank").collect()] == [(0, 1, 1, 3), (0, 2, None, 3)]
    assert topk.nearest(df.limit(0), "vec_id = 0").count() == 0


def test_unusable_vectors_take_no_part(spark, tmp_path):
    rows = [(0, [1.0, 0.5]), (1, [0.5, -0.001]), (2, None), (3, [float("nan"), 1.0]), (4, [None, 1.0]), (5, [float("inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert [tuple(r) for r in topk.nearest_embeddings(spark, str(tmp_path)).collect()] == [(0, 1, 1, 256 * 128 - 128)]

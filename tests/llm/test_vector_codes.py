import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from tierflow.llm import vector_codes as codes


def plain(rows):
    """The same codes by comparing every part with every entry, in whole numbers of Python."""
    rows = sorted((i, label, [math.floor(4096 * x) for x in v]) for i, label, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    cut = [[v[p * len(v) // 8: (p + 1) * len(v) // 8] for p in range(8)] for _, _, v in rows]
    books = [[parts[p] for parts in cut[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for parts in cut:
                members[nearest(parts[p], book)[1]].append(parts[p])
            for i, own in members.items():
                book[i] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = [[nearest(parts[p], books[p]) for p in range(8)] for parts in cut]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = defaultdict(int)
    for (_, label, _), error in zip(rows, errors, strict=True):
        by_label[label] += error
    return sorted((i, "".join(f"{j:02x}" for _, j in f), e, by_label[label], digest) for (i, label, _), f, e in zip(rows, found, errors, strict=True))


@pytest.mark.parametrize("size", [3, 400])
def test_equals_a_comparison_with_every_entry(spark, tmp_path, size):
    random = np.random.default_rng(3)
    # Few distinct values, so that entries repeat and distances tie.
    vectors = np.where(random.random((size, 16)) < 0.7, random.integers(-2, 3, (size, 16)) / 4, random.random((size, 16)))
    rows = [(i, None if i % 3 else i % 2, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(-1, 1, None), (-2, 1, [None] * 16), (-3, 1, [float("nan")] * 16), (-4, None, [float("inf")] * 16)]
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, codes.embedding_codes(spark, str(tmp_path)).collect())) == plain(rows)


def test_search_compares_few_entries_and_finds_the_nearest():
    random = np.random.default_rng(5)
    entries, points = random.integers(-50, 50, (40, 3)), random.integers(-50, 50, (2000, 3))
    entries[7] = entries[30]
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    at, distance = codes.Orchard(entries).nearest(points)
    assert (at == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_no_rows_short_vectors_and_clashing_names(spark, tmp_path):
    schema = "vec_id long, label int, embedding array<float>"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert codes.embedding_codes(spark, f"{tmp_path}/none").count() == 0
    spark.createDataFrame([(1, 0, [1.0]), (1, 0, [1.0, 0.0]), (None, 0, [])], schema).write.parquet(f"{tmp_path}/few/embeddings.parquet")
    got = codes.embedding_codes(spark, f"{tmp_path}/few").collect()
    assert len(got) == 3 and {r.error for r in got} == {0}
    with pytest.raises(ValueError, match="already"):
        codes.encode(spark.createDataFrame([(b"", 1)], "vector binary, error int"), codes.Codebooks(np.zeros((8, 1, 1), np.int64)))

import random

from pyspark.sql import functions as F

from tierflow.operators.sequences import previous_in_order


def rows_with_a_hot_key(n=600, seed=4):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = 0 if rng.random() < 0.7 else rng.randrange(1, 6)  # key 0 holds most rows
        out.append((key, i, rng.choice(["a", "b", None]), rng.random() < 0.3))
    out.append((None, n, "z", True))
    return out


def test_previous_in_order_matches_a_walk(spark):
    rows = rows_with_a_hot_key()
    df = spark.createDataFrame(rows, "k int, seq int, v string, f boolean")
    last = {}
    expected = {}
    for k, seq, v, _ in sorted(rows, key=lambda r: r[1]):
        expected[seq] = last.get(k)
        last[k] = v
    for rows_in_piece in (1, 7, 10_000):
        piece = F.floor(F.col("seq") / rows_in_piece)
        got = {r.seq: r.previous_v for r in previous_in_order(df, "k", [F.col("seq").asc()], ["v"], piece).collect()}
        assert got == expected
        changed = ~F.col("v").eqNullSafe(F.col("previous_v"))
        kept = previous_in_order(df, "k", [F.col("seq").asc()], ["v"], piece, keep=changed)
        assert {r.seq: r.previous_v for r in kept.collect()} == {seq: last for (_, seq, v, _), last in zip(rows, map(expected.get, range(len(rows)))) if v != last}


def test_rows_to_keep_are_found_in_one_scan(spark):
    df = spark.createDataFrame(rows_with_a_hot_key(), "k int, seq int, v string, f boolean")
    changed = ~F.col("v").eqNullSafe(F.col("previous_v"))
    kept = previous_in_order(df, "k", [F.col("seq").asc()], ["v"], F.floor(F.col("seq") / 7), keep=changed)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Union" not in plan and plan.count("Exchange hashpartitioning") == 2

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierflow.operators.changes import enrich, insert_new, latest_by_key, merge_insert_new, update_where


def test_insert_new_follows_sql_equality(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    source = spark.createDataFrame([(1, "x"), (2, "a"), (2, "b"), (None, "n")], "k int, v string")
    got = sorted(merge_insert_new(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v))
    assert [(r.k, r.v) for r in got] == [(1, "old"), (2, "a"), (2, "b"), (None, "n")]


def test_insert_new_ignores_extra_and_rejects_missing_columns(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    extra = spark.createDataFrame([(3, "c", 9)], "k long, v string, w int")
    assert [tuple(r) for r in insert_new(target, extra, ["k"]).collect()] == [(3, "c")]
    missing = spark.createDataFrame([(4,)], "k int")
    try:
        insert_new(target, missing, ["k"])
    except ValueError as e:
        assert "v" in str(e)
    else:
        raise AssertionError("a missing column must be rejected")


def test_update_where_evaluates_on_old_rows(spark):
    df = spark.createDataFrame([("2",), ("3",), (None,)], "t string")
    got = [r.t for r in update_where(df, F.col("t") == "2", {"t": "4"}).collect()]
    assert got == ["4", "3", None]


def test_enrich_fans_out_and_keeps_unmatched(spark):
    employees = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "employee_id int, name string")
    training = spark.createDataFrame([(2, "t1"), (3, "t2"), (3, "t3"), (9, "orphan"), (None, "no id")], "employee_id int, course string")
    got = sorted((r.employee_id, r.course) for r in enrich(employees, training, "employee_id", ["course"]).collect())
    assert got == [(1, None), (2, "t1"), (3, "t2"), (3, "t3")]


def _apply_in_batches(spark, rows, batches):
    """Upsert batch by batch: the latest (seq) row per key wins."""
    schema = "k int, seq int, v string"
    state = None
    order = [F.col("seq").desc(), F.col("v").desc()]
    for b in batches:
        batch = spark.createDataFrame([rows[i] for i in b], schema)
        merged = batch if state is None else state.unionByName(batch)
        state = latest_by_key(merged, ["k"], order)
    return sorted(tuple(r) for r in state.collect())


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 20), st.sampled_from(["a", "b", "c"])), min_size=1, max_size=12),
       st.integers(1, 4))
def test_latest_by_key_does_not_depend_on_batching(spark, rows, parts):
    idx = list(range(len(rows)))
    random.Random(len(rows)).shuffle(idx)
    batches = [idx[i::parts] for i in range(parts) if idx[i::parts]]
    once = _apply_in_batches(spark, rows, [idx])
    assert _apply_in_batches(spark, rows, batches) == once
    # A replayed batch changes nothing.
    assert _apply_in_batches(spark, rows, batches + batches[:1]) == once


def test_enrich_with_a_hot_key(spark):
    employees = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "employee_id int, name string")
    rows = [(1, f"t{i}") for i in range(40)] + [(1, "t0"), (2, "x"), (None, "none")]
    training = spark.createDataFrame(rows, "employee_id int, course string")
    got = [(r.employee_id, r.course) for r in enrich(employees, training, "employee_id", ["course"]).collect()]
    assert sorted(got, key=str) == sorted([r for r in rows if r[0]] + [(3, None)], key=str)


def test_few_rows_per_key_are_not_sorted_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 50).alias("k"), F.col("id").alias("v"))
    latest = latest_by_key(df, ["k"], [F.col("v").desc()], few_per_key=True)
    shuffles = latest._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert len(shuffles) == 2 and "Sort" in shuffles[0] and "Sort" not in shuffles[1]
    assert sorted(r.v for r in latest.collect()) == list(range(50, 100))

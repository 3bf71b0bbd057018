from collections import Counter

from pyspark.sql import functions as F

from tierflow.llm import mixing


def shared_out(sizes, share=1.5, weights=(3, 1, 2)):
    """Share by weight and hand on what a source can't give, until all fits."""
    full, total = set(), share * sum(sizes)
    while True:
        left = total - sum(2 * sizes[i] for i in full)
        weight = sum(weights[i % 3] for i in range(len(sizes)) if i not in full)
        target = [2.0 * s if i in full else left * weights[i % 3] / weight for i, s in enumerate(sizes)]
        over = {i for i, t in enumerate(target) if i not in full and t > 2 * sizes[i]}
        if not over:
            return target
        full |= over


def test_targets_and_taken_words(spark, data_dir):
    path = f"{data_dir}/odd"
    source = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "source").distinct()
    mixed = mixing.mix_documents(spark, path)
    assert mixed.where("taken > 2 * size OR taken % greatest(size, 1) != 0").count() == 0
    rows = sorted(mixed.join(source, "doc_id").groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect(),
        key=lambda r: (r.source is None, r.source))
    for r, target in zip(rows, shared_out([r.size for r in rows]), strict=True):
        assert abs(r.target - target) < 1e-6
        assert abs(r.taken - target) <= r.largest / 2 + 1


def test_reruns_agree_and_larger_budgets_keep_smaller_mixes(spark):
    rows = spark.range(5000).select(F.lit("a").alias("source"), (F.col("id") % 40).alias("size"), mixing.place("id").alias("place"), "id")
    before = None
    for share in (0.2, 0.7, 1.0, 1.3, 1.9):
        cuts = mixing.thresholds(rows, mixing.source_targets(rows, share=share))
        copies = {r.id: r.n_copies for r in mixing.with_copies(rows, cuts).collect()}
        assert copies == {r.id: r.n_copies for r in mixing.with_copies(rows.repartition(7), cuts).collect()}
        assert before is None or all(copies[i] >= n for i, n in before.items())
        before = copies


def test_rows_of_the_mix(docs):
    df = docs([(i, "a b c") for i in range(40)] + [(None, None), (41, "")], "one").union(docs([(50 + i, "d e") for i in range(30)], None))
    mixed = mixing.mixed_rows(df)
    assert mixed.columns == df.columns
    words = sum(len((r.text or "").split()) for r in mixed.collect())
    assert abs(words - 1.5 * 180) <= 4
    assert mixing.mixed_rows(df.limit(0)).count() == 0


def test_columns_of_the_table_are_kept_and_rows_without_words_are_not_taken_more_often(spark):
    # Source "b" is so small that all of it is taken twice; half of its rows have no words.
    rows = [(i, "a", "one two three four", i, i, "x") for i in range(60)]
    rows += [(100 + i, "b", "word" if i % 2 else None, i, i, "y") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, place int, copies int, below string")
    mixed = mixing.mixed_rows(docs)
    assert mixed.columns == docs.columns
    got = Counter(tuple(r) for r in mixed.collect())
    assert set(got) <= set(rows) and max(got.values()) == 2
    assert {got[r] for r in rows if r[1] == "b"} == {2}

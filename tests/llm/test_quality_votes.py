from pyspark.sql import functions as F

from tierflow.llm import quality


def test_held_out_accuracy(spark, data_dir):
    scored = quality.document_quality(spark, f"{data_dir}/sf0.1").join(spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet"), "doc_id")
    found = {(r.quality, r.predicted): r["count"] for r in scored.where("held_out").groupBy("quality", "predicted").count().collect()}
    right = found.get((0, 0), 0) + found.get((1, 1), 0)
    assert right >= 0.97 * sum(found.values())
    assert found.get((1, 0), 0) <= 0.01 * found[1, 1]


def test_only_texts_decide_and_held_out_labels_are_unused(spark, docs):
    rows = [(i, "plain words in a quiet row" if i % 2 else "LOUD!! WORDS!! IN!! A!! ROW!!") for i in range(60)] + [(None, None), (99, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    flipped = labels.withColumn("quality", F.when(quality.held_out(F.col("doc_id")), 1 - F.col("quality")).otherwise(F.col("quality")))
    df = docs(rows)
    scores = [{(r.doc_id, round(r.quality_score, 6)) for r in quality.with_score(df, quality.fit(df, some), into="quality_score").collect()} for some in (labels, flipped)]
    assert scores[0] == scores[1]
    assert all(0 <= s <= 1 for _, s in scores[0])
    assert all((s > 0.9) == (i % 2 == 1) for i, s in scores[0] if i is not None and i < 60)


def test_no_labels_and_no_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    df = docs([(1, "some words"), (2, None)])
    assert [r.q for r in quality.with_score(df, quality.fit(df, none), into="q").collect()] == [0, 0]
    assert quality.with_score(df.limit(0), quality.fit(df, none), into="q").count() == 0

import corpus_pipeline


def test_stages_keep_the_columns_and_their_decisions_hold(spark, data_dir):
    path = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path)
        assert docs.columns == columns
    assert docs.where("text RLIKE '[a-z]+@[a-z]+[.]com'").count() == 0


def test_the_last_stage_encodes_what_the_mix_took(spark, data_dir):
    done = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert done.count() > 0 and done.where("NOT exact").count() == 0

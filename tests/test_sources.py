import datetime as dt
import os

from pyspark.sql import functions as F

from tests.landing import write_csv
from tierflow.sources.files import file_name, read_first_lines, read_landed_csv


def test_only_the_name_of_a_file_is_decoded(spark):
    paths = {"file:/in/a%20b+%25.csv": "a b+%.csv", "file:/100%/in/a.csv": "a.csv", "a.csv": "a.csv"}
    named = spark.createDataFrame([(p,) for p in paths], "path string").select("path", file_name(F.col("path")))
    assert dict(map(tuple, named.collect())) == paths


def test_lines_find_their_arrival_without_a_shuffle(spark, workdir):
    arrived = dt.datetime(2024, 1, 1)
    write_csv(os.path.join(workdir, "in", "first"), "a.csv", ["id"], [["1"], ["2"]])
    log = spark.createDataFrame([("first", "a.csv", arrived)], "delivery string, source_file string, arrived_at timestamp")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the log looked large
    try:
        lines = read_landed_csv(spark, os.path.join(workdir, "in"), ["id"], log)
        assert "SortMergeJoin" not in lines._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, lines.collect())) == [("a.csv", arrived, "1"), ("a.csv", arrived, "2")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_first_lines_come_in_the_order_of_the_files(spark, workdir):
    texts = {f"{n}.csv": f"h{n},é\n1,2\n" for n in range(40)} | {"marked.csv": "\ufeffid\n", "empty.csv": ""}
    for name, text in texts.items():
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as f:
            f.write(text)
    found = read_first_lines(spark, [os.path.join(workdir, name) for name in texts])
    assert found == [f"h{n},é" for n in range(40)] + ["id", ""]

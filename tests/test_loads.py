import os

import pytest
from pyspark.sql.types import IntegerType, StringType

from tests.landing import write_csv
from tierflow.plans.customers import clone_table
from tierflow.sources import loads
from tierflow.sources.loads import LoadFailed, load_new_files
from tierflow.sources.tables import Warehouse

TYPES = {"a": IntegerType(), "b": StringType(), "c": IntegerType()}


def rows(wh, table="t"):
    df = wh.read(table)
    return sorted(tuple(r[c] for c in df.columns) for r in df.collect())


def test_files_load_once_across_runs(spark, workdir):
    landing = os.path.join(workdir, "in")
    write_csv(landing, "f1.csv", ["a", "b"], [[1, "x"], [1, "x"]])
    wh = Warehouse.fresh(spark, "t")
    r1 = load_new_files(wh, "t", landing, TYPES, columns=["source_file", "a", "b"])
    assert r1.rows_added == 2
    assert load_new_files(wh, "t", landing, TYPES, columns=["source_file", "a", "b"]).rows_added == 0
    write_csv(landing, "f2.csv", ["b", "a"], [["y", 2]])
    load_new_files(wh, "t", landing, TYPES, columns=["source_file", "a", "b"])
    assert rows(wh) == [("f1.csv", 1, "x"), ("f1.csv", 1, "x"), ("f2.csv", 2, "y")]


def test_schema_grows_by_name_from_no_columns(spark, workdir):
    landing = os.path.join(workdir, "in")
    wh = Warehouse.fresh(spark, "t")
    write_csv(landing, "f1.csv", ["a", "b"], [[1, "x"]])
    load_new_files(wh, "t", landing, TYPES, merge_schema=True)
    write_csv(landing, "f2.csv", ["b", "a", "c"], [["y", 2, 3]])
    load_new_files(wh, "t", landing, TYPES, merge_schema=True)
    assert wh.read("t").columns == ["source_file", "a", "b", "c"]
    assert rows(wh) == [("f1.csv", 1, "x", None), ("f2.csv", 2, "y", 3)]


def test_value_that_does_not_fit_fails_and_changes_nothing(spark, workdir):
    landing = os.path.join(workdir, "in")
    wh = Warehouse.fresh(spark, "t")
    write_csv(landing, "f1.csv", ["a", "b"], [[1, "x"]])
    load_new_files(wh, "t", landing, TYPES, merge_schema=True)
    write_csv(landing, "f2.csv", ["a", "b"], [["not a number", "y"]])
    with pytest.raises(LoadFailed):
        load_new_files(wh, "t", landing, TYPES, merge_schema=True)
    assert rows(wh) == [("f1.csv", 1, "x")]


def test_crash_between_append_and_record_neither_loses_nor_doubles(spark, workdir, monkeypatch):
    landing = os.path.join(workdir, "in")
    write_csv(landing, "f1.csv", ["a", "b"], [[1, "x"]])
    wh = Warehouse.fresh(spark, "t")
    original = loads._record

    def crash_on_commit(wh_, table, kind, batch_id, paths):
        if kind == "committed":
            raise RuntimeError("crashed before recording the load")  # made up for the test
        original(wh_, table, kind, batch_id, paths)

    monkeypatch.setattr(loads, "_record", crash_on_commit)
    with pytest.raises(RuntimeError):
        load_new_files(wh, "t", landing, TYPES, columns=["source_file", "a", "b"])
    monkeypatch.setattr(loads, "_record", original)
    write_csv(landing, "f2.csv", ["a", "b"], [[2, "y"]])
    load_new_files(wh, "t", landing, TYPES, columns=["source_file", "a", "b"])  # finishes the pending batch
    load_new_files(wh, "t", landing, TYPES, columns=["source_file", "a", "b"])  # then loads f2
    assert rows(wh) == [("f1.csv", 1, "x"), ("f2.csv", 2, "y")]


def test_clone_is_independent_and_skipped_when_present(spark, workdir):
    wh = Warehouse.fresh(spark, "t")
    wh.replace("src", spark.createDataFrame([(1, "a")], "k int, v string"), "bronze", "source table")
    wh.describe("src", properties={"steward": "ops"})
    clone_table(wh, "src", "copy")
    wh.replace("src", spark.createDataFrame([(2, "b")], "k int, v string"))
    clone_table(wh, "src", "copy")
    spark.sql(f"DROP TABLE {wh.name('src')}")
    assert rows(wh, "copy") == [(1, "a")]
    props = wh.properties("copy")
    assert props["steward"] == "ops" and props["quality"] == "bronze"
    assert wh.comment("copy") == "source table"


def test_replace_changes_rows_and_schema_and_keeps_labels(spark):
    wh = Warehouse.fresh(spark, "t")
    wh.replace("dim", spark.createDataFrame([(1, "a")], "k int, v string"), "silver", "a dimension")
    wh.replace("dim", spark.createDataFrame([(2, 3.5, "b")], "k long, w double, v string"))
    assert wh.read("dim").columns == ["k", "w", "v"]
    assert rows(wh, "dim") == [(2, 3.5, "b")]
    assert wh.properties("dim")["quality"] == "silver" and wh.comment("dim") == "a dimension"


def test_header_in_other_case_and_plus_sign_in_file_name(spark, workdir):
    landing = os.path.join(workdir, "in")
    write_csv(landing, "a+b c.csv", ["A", "B"], [[1, "x"]])
    for merge_schema in (False, True):
        wh = Warehouse.fresh(spark, "t")
        load_new_files(wh, "t", landing, TYPES, merge_schema=merge_schema, columns=["source_file", "a", "b"])
        assert rows(wh) == [("a+b c.csv", 1, "x")]


def test_promotions_loaded_before_a_stop_are_not_lost(spark, workdir, monkeypatch):
    from tierflow.plans import promotions
    landing = os.path.join(workdir, "in")
    wh = Warehouse.fresh(spark, "t")
    for name, kind in (("f1.csv", "2"), ("f2.csv", "1")):
        write_csv(landing, name, promotions.PROMOTION_COLUMNS, [[name, 1, kind, "n", "2024-01-01"]])
    with monkeypatch.context() as stopped:
        stopped.setattr(promotions, "update_where", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            promotions.recode_promotions(wh, landing)
    assert sorted((r.promotion_id, r.promotion_type) for r in promotions.recode_promotions(wh, landing).collect()) == [("f1.csv", "4"), ("f2.csv", "1")]


def test_customer_job_merges_only_new_batches_and_lines_without_an_id(spark, workdir):
    from tierflow.plans.customers import run_customer_job
    landing = os.path.join(workdir, "in")
    wh = Warehouse.fresh(spark, "t")
    write_csv(landing, "f1.csv", ["customer_id", "customer_name"], [[1, "a"], [None, "no id"]])
    run_customer_job(wh, landing)
    write_csv(landing, "f2.csv", ["customer_id", "customer_name"], [[1, "changed"], [2, "b"]])
    run_customer_job(wh, landing)
    got = sorted((r.customer_id or 0, r.customer_name) for r in wh.read("customers_silver").collect())
    assert got == [(0, "no id"), (0, "no id"), (1, "a"), (2, "b")]


def test_files_landed_together_are_merged_as_if_one_after_another(spark, workdir):
    from tierflow.plans.customers import run_customer_job
    header = ["customer_id", "customer_name"]
    files = {
        "f1.csv": [[1, "a"], [1, "a"], [None, "none 1"]],
        "f2.csv": [[1, "changed"], [2, "b"], [None, "none 2"]],
        "f3 +%.csv": [[2, "changed"], [3, "c"], [None, "none 3"]],
        "f4.csv": [],
    }
    found = []
    for runs in ([[n] for n in files], [["f1.csv"], ["f2.csv", "f3 +%.csv", "f4.csv"]], [list(files), []]):
        landing = os.path.join(workdir, f"in-{len(found)}")
        wh = Warehouse.fresh(spark, "t")
        for names in runs:
            for name in names:
                write_csv(landing, name, header, files[name])
            run_customer_job(wh, landing, file_by_file=True)
        found.append(sorted((r.customer_id or 0, r.customer_name) for r in wh.read("customers_silver").collect()))
    assert found[0] == [(0, "none 1")] * 4 + [(0, "none 2")] * 3 + [(0, "none 3")] * 2 + [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    assert found[1] == found[0] and found[2] == found[0]

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierflow.functions.cleaning import to_int
from tierflow.operators.conform import conform_types, identifier, normalize_headers, project, with_lineage
from tierflow.operators.quality import load_checks


def test_project_picks_orders_and_renames(spark):
    df = spark.createDataFrame([(1, "a", "x")], "EmpID int, FirstName string, Extra string")
    out = project(df, [("first_name", "FirstName"), ("employee_id", F.col("EmpID") + 0)])
    assert out.columns == ["first_name", "employee_id"] and out.first() == ("a", 1)


def test_normalize_headers_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Employee ID` int, `Work-Life Balance Score` int, `Training Duration(Days)` int")
    assert normalize_headers(df).columns == ["Employee_ID", "Work_Life_Balance_Score", "Training_Duration_Days"]
    assert identifier("  Survey  Date ") == "Survey_Date"
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError):
        normalize_headers(clash)


def test_conform_types_keeps_order_and_other_columns(spark):
    df = spark.createDataFrame([("1", "x", "2.9")], "a string, b string, c string")
    out = conform_types(df, {"a": to_int, "c": to_int})
    assert out.columns == ["a", "b", "c"] and out.first() == (1, "x", 2)
    with pytest.raises(ValueError):
        conform_types(df, {"missing": to_int})


def test_lineage_uses_an_injected_clock(spark):
    df = spark.createDataFrame([(1,)], "v int")
    clock = F.lit(dt.datetime(2024, 5, 1, 12, 0)).cast("timestamp")
    out = with_lineage(df, F.lit("f.csv"), clock)
    assert out.columns == ["processing_time", "source_file", "v"]
    assert out.first() == (dt.datetime(2024, 5, 1, 12, 0), "f.csv", 1)


def test_load_checks_report_failures_instead_of_raising(spark):
    df = spark.createDataFrame([("2",), ("4",), (None,)], "t string")
    got = {r.check: (r.matched, r.passed) for r in load_checks([
        ("not_empty", F.count(F.lit(1)), F.col("matched") > 0),
        ("recoded", F.count_if(F.col("t") == "4"), F.col("matched") > 0),
        ("none_left", F.count_if(F.col("t") == "2"), F.col("matched") == 0),
    ], df).collect()}
    assert got == {"not_empty": (3, True), "recoded": (1, True), "none_left": (1, False)}

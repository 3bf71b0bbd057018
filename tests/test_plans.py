"""Plan checks: built-in expressions only, filters reach the scan, top-1 per key is limited early."""

import pytest

from tierflow.operators.changes import latest_by_key
from tierflow.plans import hr_reports, warehouse_reports, workforce
from pyspark.sql import functions as F

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    hr_reports.headcount_by_department, hr_reports.training_spend_by_program, hr_reports.employee_change_history,
    hr_reports.survey_response_rate, warehouse_reports.kpi_monthly_trend, warehouse_reports.provider_perf_with_version,
])
def test_no_python_in_the_plan(spark, sf001, query):
    plan = executed(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_by_key_limits_rows_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    plan = executed(latest_by_key(df, ["k"], [F.col("v").desc()]))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert sorted(r.v for r in latest_by_key(df, ["k"], [F.col("v").desc()]).collect()) == list(range(993, 1000))


def test_fixed_size_dimensions_are_broadcast(spark, sf001):
    df = warehouse_reports.kpi_monthly_trend(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_version_starts_leave_the_long_texts_behind(spark, sf001):
    starts = hr_reports.version_starts(spark.read.parquet(f"{sf001}/employee_feed.parquet"))
    assert starts.columns == ["employee_id", "processing_time", "__line", *hr_reports.TRACKED_COLUMNS]


def test_monthly_snapshot_builds_the_history_once(spark, sf001):
    assert "FileScan" not in executed(workforce.workforce_monthly_snapshot(spark, sf001))

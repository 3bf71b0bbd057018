import datetime as dt

import pytest

from tierflow.operators.quality import (
    ExpectationFailed,
    apply_drop_rules,
    check_fail_rules,
    enforce,
    geo_outliers,
    rule_tally,
)
from tierflow.plans.hr import VALID_DATE, VALID_EMPLOYEE_ID


def frame(spark, rows):
    return spark.createDataFrame(rows, "source_file string, employee_id int, start_date date")


def test_start_date_rule_is_strict_and_null_fails(spark):
    ok = frame(spark, [("a", 1, dt.date(2018, 1, 2))])
    check_fail_rules(ok, [VALID_DATE])
    for bad in (dt.date(2018, 1, 1), None):
        with pytest.raises(ExpectationFailed) as err:
            check_fail_rules(frame(spark, [("a", 1, bad)]), [VALID_DATE])
        assert err.value.violations == {"valid_date": 1}


def test_fail_rules_see_rows_a_drop_rule_removes(spark):
    # A line with no id and a bad date, alone in its file: dropping it must not hide it.
    df = frame(spark, [("a", None, dt.date(2010, 1, 1))])
    with pytest.raises(ExpectationFailed):
        enforce(df, [VALID_EMPLOYEE_ID, VALID_DATE])


def test_kept_plus_dropped_is_the_input(spark):
    df = frame(spark, [("a", 1, dt.date(2020, 1, 1)), ("a", None, dt.date(2020, 1, 1)), ("b", 2, None)])
    kept = apply_drop_rules(df, [VALID_EMPLOYEE_ID])
    dropped = df.where(~VALID_EMPLOYEE_ID.passes())
    assert kept.count() + dropped.count() == df.count()


def test_rule_tally_reports_every_file_and_rule(spark):
    df = frame(spark, [("a", 1, dt.date(2020, 1, 1)), ("a", None, dt.date(2017, 1, 1)), ("b", 2, dt.date(2019, 5, 1))])
    got = sorted(tuple(r) for r in rule_tally(df, "source_file", [VALID_DATE, VALID_EMPLOYEE_ID]).collect())
    assert got == [
        ("a", "valid_date", 2, 1, False), ("a", "valid_employee_id", 2, 1, False),
        ("b", "valid_date", 1, 0, True), ("b", "valid_employee_id", 1, 0, True),
    ]


def test_geo_outliers_flag_missing_nan_and_outside(spark):
    rows = [(1, 40.0, -90.0), (2, None, -90.0), (3, float("nan"), -90.0), (4, 60.0, -90.0), (5, 35.0, -110.0), (6, 40.0, -74.9)]
    df = spark.createDataFrame(rows, "id int, lat double, lon double")
    got = sorted((r.id, r.reason) for r in geo_outliers(df, "lat", "lon", (35.0, 55.0), (-110.0, -75.0)).collect())
    assert got == [(2, "missing"), (3, "missing"), (4, "outside"), (6, "outside")]

"""Reports over a few made-up rows, with the expected rows worked out by hand."""

import datetime as dt

import pytest

from tierflow.plans import hr_reports, warehouse_reports

MONDAY, FRIDAY = dt.datetime(2023, 1, 2, 8), dt.datetime(2023, 1, 6, 8)


@pytest.fixture
def plant(spark, sf001, workdir):
    """Write rows as a table with the columns of the real one; columns not given are NULL."""

    def write(table, rows):
        schema = spark.read.parquet(f"{sf001}/{table}.parquet").schema
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(f"{workdir}/{table}.parquet")
        return workdir

    return write


def employee(emp_id, start, exit=None, arrived_at=MONDAY):
    return {"source_file": f"{arrived_at:%d}.csv", "arrived_at": arrived_at, "emp_id": emp_id, "start_date": start, "exit_date": exit}


EMPLOYEES = [
    employee("1", "05-Mar-20", "10-Jun-21"),
    employee("2", "01-Jan-21"),
    employee("3", "31-Dec-20", "01-Jan-21"),
    employee("4", "02-Feb-19"),
    employee("4", "02-Feb-19", "15-Jul-22", FRIDAY),  # replaces the line before
]


def test_attrition_counts_exits_against_the_first_of_january(spark, plant):
    got = hr_reports.attrition_by_year(spark, plant("employee_feed", EMPLOYEES)).collect()
    # Employee 2 starts on 1 January 2021, too late for that day's headcount; employee 3 leaves on it and still counts.
    assert sorted(tuple(r) for r in got) == [(2021, 2, 3, pytest.approx(2 / 3)), (2022, 1, 2, 0.5)]


def test_survey_response_rate_counts_people_on_the_books(spark, plant):
    plant("employee_feed", EMPLOYEES)
    answers = [("1", "2021-01-31"), ("1", "2021-01-05"), ("2", "2021-01-10"), ("4", "2020-12-31"),
               ("9", "2021-01-11"), ("9", "2021-04-02"), (None, "2021-03-01"), ("2", "soon")]
    folder = plant("survey_feed", [{"source_file": "s.csv", "arrived_at": MONDAY, "employee_id": e, "survey_date": d} for e, d in answers])
    got = sorted(tuple(r) for r in hr_reports.survey_response_rate(spark, folder).collect())
    assert got == [(dt.date(2020, 12, 1), 1, 3, pytest.approx(1 / 3)), (dt.date(2021, 1, 1), 2, 4, 0.5), (dt.date(2021, 4, 1), 0, 3, 0.0)]


def test_latest_kpi_value_settles_ties(spark, plant):
    plant("kpi_dim", [{"pk_kpi_id": k, "kpi_name": f"kpi {k}"} for k in (1, 2, 3, 4)])
    plant("date_dim", [{"pk_date_id": 20250100 + d, "full_date": dt.date(2025, 1, d)} for d in (1, 2)])
    readings = [
        ("a", 1, 20250101, "5", "2025-03-01"), ("b", 1, 20250102, "7.9", "2025-01-05"), ("c", 1, 20250102, "8", None),
        ("d", 2, 20250102, "n/a", "2025-01-05"),  # no value
        ("e", 3, 20250103, "6", "2025-01-05"),  # no such date
        ("x", 4, 20250101, "1", "2025-01-05"), ("y", 4, 20250101, "2", "2025-01-05"),
    ]
    names = ("source_integration_id", "fk_kpi_id", "fk_kpi_date_id", "kpi_value", "dw_modified_date")
    folder = plant("kpi_fact", [dict(zip(names, r, strict=True)) for r in readings])
    got = sorted(tuple(r) for r in warehouse_reports.kpi_latest_value(spark, folder).collect())
    assert got == [(1, "kpi 1", dt.date(2025, 1, 2), 7, "b"), (4, "kpi 4", dt.date(2025, 1, 1), 2, "y")]

"""HR feeds: cleaning specs for employees, training and surveys, and the keyed views.

Each feed arrives as files of text lines. A landed line carries `source_file`
and `arrived_at` (the file's arrival) next to its source columns. The functions
here turn landed lines into the silver shapes and pick the current row per
employee; the incremental jobs in `tierflow.plans.hr_jobs` and the reports in
`tierflow.plans.hr_reports` are built on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.cleaning import (
    DAY_MON_YY,
    DAY_MONTH_YYYY,
    iso_date,
    parse_date,
    to_decimal,
    to_int,
)
from tierflow.operators.changes import latest_by_key, text_desc
from tierflow.operators.quality import DROP, FAIL, Expectation

# The headers of the three kinds of files, in file order. Normalized, they are the source columns below.
EMPLOYEE_HEADERS = [
    "EmpID", "FirstName", "LastName", "StartDate", "ExitDate", "Title", "Supervisor", "ADEmail",
    "BusinessUnit", "EmployeeStatus", "EmployeeType", "PayZone", "EmployeeClassificationType",
    "TerminationType", "TerminationDescription", "DepartmentType", "Division", "DOB", "State",
    "JobFunctionDescription", "GenderCode", "LocationCode", "RaceDesc", "MaritalDesc",
    "PerformanceScore", "CurrentEmployeeRating",
]
TRAINING_HEADERS = [
    "Employee ID", "Training Date", "Training Program Name", "Training Type", "Training Outcome",
    "Location", "Trainer", "Training Duration(Days)", "Training Cost",
]
SURVEY_HEADERS = ["Employee ID", "Survey Date", "Engagement Score", "Satisfaction Score", "Work-Life Balance Score"]

# The 26 source columns of an employee file, in file order.
EMPLOYEE_SOURCE_COLUMNS = [
    "emp_id", "first_name", "last_name", "start_date", "exit_date", "title", "supervisor",
    "ad_email", "business_unit", "employee_status", "employee_type", "pay_zone",
    "employee_classification_type", "termination_type", "termination_description",
    "department_type", "division", "dob", "state", "job_function_description", "gender_code",
    "location_code", "race_desc", "marital_desc", "performance_score", "current_employee_rating",
]

# The nine source columns of a training file, in file order.
TRAINING_SOURCE_COLUMNS = [
    "employee_id", "training_date", "training_program_name", "training_type", "training_outcome",
    "location", "trainer", "training_duration_days", "training_cost",
]

# The five source columns of an engagement survey file, in file order.
SURVEY_SOURCE_COLUMNS = [
    "employee_id", "survey_date", "engagement_score", "satisfaction_score", "work_life_balance_score",
]

# Start dates must be after this day (the rule is strict).
MIN_START_DATE = "2018-01-01"

VALID_DATE = Expectation("valid_date", f"start_date > DATE'{MIN_START_DATE}'", FAIL)
VALID_EMPLOYEE_ID = Expectation("valid_employee_id", "employee_id IS NOT NULL", DROP)
EMPLOYEE_RULES = [VALID_DATE, VALID_EMPLOYEE_ID]

RAW_ID = "__raw_id"
# Employee columns that typing leaves as they are: they hold their own raw text.
UNTYPED = frozenset(EMPLOYEE_SOURCE_COLUMNS) - {"emp_id", "start_date", "exit_date"}


def raw_columns(source_columns: list[str]) -> list[str]:
    """The columns that hold a line's raw values, all but its id."""
    return [c if c in UNTYPED else f"__raw_{c}" for c in source_columns[1:]]


def employee_lines(landed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type employee lines: int id, dd-MMM-yy dates; the other 23 columns unchanged.

    With `keep_raw`, the raw texts of the typed columns are kept in
    hidden columns so ties between versions can be broken as the rules say.
    """
    cols: list[Column] = [
        F.col("source_file"),
        F.col("arrived_at").alias("processing_time"),
        to_int("emp_id").alias("employee_id"),
        F.col("first_name"),
        F.col("last_name"),
        parse_date("start_date", DAY_MON_YY).alias("start_date"),
        parse_date("exit_date", DAY_MON_YY).alias("exit_date"),
    ]
    cols += [F.col(c) for c in EMPLOYEE_SOURCE_COLUMNS[5:]]
    if keep_raw:
        cols += [F.col("emp_id").alias(RAW_ID)]
        cols += [F.col(c).alias(f"__raw_{c}") for c in EMPLOYEE_SOURCE_COLUMNS[1:] if c not in UNTYPED]
    return landed.select(*cols)


EMPLOYEE_COLUMNS = ["source_file", "processing_time", "employee_id", "first_name", "last_name", "start_date", "exit_date"] + EMPLOYEE_SOURCE_COLUMNS[5:]


def version_order(source_columns: list[str]) -> list[Column]:
    """Order of versions of one key: latest arrival first, then the tie rules.

    Ties on arrival go to the greatest file name, then the greatest raw id
    text, then the line whose remaining raw values, compared as text left to
    right, are greatest.
    """
    return [
        F.col("processing_time").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col(RAW_ID).desc_nulls_last(),
    ] + text_desc(raw_columns(source_columns))


def drop_hidden(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def current_employees(landed: DataFrame) -> DataFrame:
    """One row per employee id: its latest loaded version (NULL ids dropped)."""
    lines = employee_lines(landed, keep_raw=True).where(VALID_EMPLOYEE_ID.passes())
    return drop_hidden(latest_by_key(lines, ["employee_id"], version_order(EMPLOYEE_SOURCE_COLUMNS)))


def training_lines(landed: DataFrame) -> DataFrame:
    """Type training lines: int id and duration, dd-MMM-yy date, decimal(10,2) cost."""
    return landed.select(
        F.col("source_file"),
        F.col("arrived_at").alias("processing_time"),
        to_int("employee_id").alias("employee_id"),
        parse_date("training_date", DAY_MON_YY).alias("training_date"),
        "training_program_name",
        "training_type",
        "training_outcome",
        "location",
        "trainer",
        to_int("training_duration_days").alias("training_duration_days"),
        to_decimal("training_cost", 10, 2).alias("training_cost"),
    )


def training_lines_text(landed: DataFrame) -> DataFrame:
    """Variant typing: dd-MM-yyyy date, decimal(22,7) cost, duration kept as text."""
    return landed.select(
        F.col("source_file"),
        F.col("arrived_at").alias("processing_time"),
        to_int("employee_id").alias("employee_id"),
        parse_date("training_date", DAY_MONTH_YYYY).alias("training_date"),
        "training_program_name",
        "training_type",
        "training_outcome",
        "location",
        "trainer",
        F.col("training_duration_days").cast("string").alias("training_duration_days"),
        to_decimal("training_cost", 22, 7).alias("training_cost"),
    )


TRAINING_JOIN_COLUMNS = [
    "training_date", "training_program_name", "training_type", "training_outcome", "location",
    "trainer", "training_duration_days", "training_cost",
]


def survey_lines(landed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Type survey lines: int id and scores, ISO survey date."""
    cols = [
        to_int("employee_id").alias("employee_id"),
        iso_date("survey_date").alias("survey_date"),
        to_int("engagement_score").alias("engagement_score"),
        to_int("satisfaction_score").alias("satisfaction_score"),
        to_int("work_life_balance_score").alias("work_life_balance_score"),
        F.col("arrived_at").alias("processing_time"),
        F.col("source_file"),
    ]
    if keep_raw:
        cols += [F.col("employee_id").alias(RAW_ID)]
        cols += [F.col(c).alias(f"__raw_{c}") for c in SURVEY_SOURCE_COLUMNS[1:]]
    return landed.select(*cols)


SURVEY_COLUMNS = [
    "employee_id", "survey_date", "engagement_score", "satisfaction_score",
    "work_life_balance_score", "processing_time", "source_file",
]


def latest_surveys(landed: DataFrame) -> DataFrame:
    """Each employee's most recently loaded survey, whatever its survey date."""
    lines = survey_lines(landed, keep_raw=True).where(F.col("employee_id").isNotNull())
    return drop_hidden(latest_by_key(lines, ["employee_id"], version_order(SURVEY_SOURCE_COLUMNS)))


def department(c: str = "department_type") -> Column:
    """Department name with blanks at both ends removed, case kept."""
    return F.trim(F.col(c))


def is_active(c: str = "employee_status") -> Column:
    return F.lower(F.trim(F.col(c))) == "active"

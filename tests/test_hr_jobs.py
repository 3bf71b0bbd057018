import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.landing import  write_csv
from tierflow.operators.conform import identifier
from tierflow.plans import hr
from tierflow.plans.hr import EMPLOYEE_HEADERS, TRAINING_HEADERS, TRAINING_SOURCE_COLUMNS

# Landing files below hold made-up employees and training lines (see tests/landing.py).
T0 = dt.datetime(2024, 1, 1, 8, 0)


def current(wh):
    return sorted((r.employee_id, r.first_name, r.source_file) for r in wh.read("employee_current").collect())


def test_headers_normalize_to_the_source_columns():
    for headers, columns in ((EMPLOYEE_HEADERS, hr.EMPLOYEE_SOURCE_COLUMNS), (TRAINING_HEADERS, hr.TRAINING_SOURCE_COLUMNS),
                             (hr.SURVEY_HEADERS, hr.SURVEY_SOURCE_COLUMNS)):
        assert [identifier(h).lower() for h in headers] == columns


def _no_persist(*_):
    raise AssertionError("a batch's lines must not be held by the executors")

"""Header checks for landed employee files.

CSV values are bound to columns by position, so a file whose header lists the
columns in another order would silently swap values. Before loading, every
landed file's header is compared with the declared headers, which the first
load stores (case ignored). Files are taken in name order; the first file that
differs is rejected and stops the run, and the files after it are skipped.
Only the files before it are loaded, typed and checked like every employee
line (a start date not after 2018-01-01 stops the load).
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.operators.quality import check_fail_rules
from tierflow.plans.hr import EMPLOYEE_HEADERS, VALID_DATE, employee_lines
from tierflow.sources.files import list_files, read_first_lines, read_landed_csv
from tierflow.sources.tables import Warehouse

STATUS_SCHEMA = StructType([StructField("source_file", StringType(), False), StructField("status", StringType(), False)])
SCHEMA_TABLE = "employee_landing_schema"


def header_columns(line: str) -> list[str]:
    return next(csv.reader([line])) if line else []


def expected_headers(wh: Warehouse) -> list[str]:
    """The headers stored at the first load; the declared ones are stored if there are none yet."""
    if not wh.exists(SCHEMA_TABLE):
        declared = list(enumerate(EMPLOYEE_HEADERS))
        wh.replace(SCHEMA_TABLE, wh.spark.createDataFrame(declared, "position int, column_name string"))
    return [r["column_name"] for r in wh.read(SCHEMA_TABLE).orderBy("position").collect()]


def check_headers(wh: Warehouse, landing) -> DataFrame:
    """Load the landed files whose header matches; report each file name's status.

    A name delivered more than once is loaded only if all its files match.
    """
    spark = wh.spark
    expected = [h.lower() for h in expected_headers(wh)]
    statuses: dict[str, str] = {}
    accepted: dict[str, list[str]] = {}
    paths = list_files(spark, landing.path)
    for path, header in zip(paths, read_first_lines(spark, paths)):
        name = path.rsplit("/", 1)[-1]
        if "rejected" in statuses.values():
            statuses.setdefault(name, "skipped")
        elif [h.lower() for h in header_columns(header)] == expected:
            statuses[name] = "loaded"
            accepted.setdefault(name, []).append(path)
        else:
            statuses[name] = "rejected"
            accepted.pop(name, None)
    if accepted:
        paths = [path for same_name in accepted.values() for path in same_name]
        lines = employee_lines(read_landed_csv(spark, paths, EMPLOYEE_HEADERS, landing.arrivals))
        check_fail_rules(lines, [VALID_DATE])
        wh.replace("employee_checked_silver", lines, "silver", "Employee lines of files with a matching header")
    return spark.createDataFrame(list(statuses.items()), STATUS_SCHEMA)

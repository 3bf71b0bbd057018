"""Small landing folders of CSV files written by the tests (made-up rows)."""

from __future__ import annotations

import csv
import datetime as dt
import os

from tierflow.plans.hr import EMPLOYEE_SOURCE_COLUMNS, TRAINING_SOURCE_COLUMNS


def write_csv(folder: str, name: str, header: list[str], rows: list[list], when: dt.datetime | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(header)
        for r in rows:
            w.writerow(["" if v is None else v for v in r])
    if when is not None:
        ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))
    return path


def employee(emp_id, first="Ann", last="Lee", start="05-Mar-21", exit=None, status="Active", dept="Sales", supervisor=None):
    """A made-up employee line with the 26 source columns."""
    values = {c: None for c in EMPLOYEE_SOURCE_COLUMNS}
    values.update(emp_id=emp_id, first_name=first, last_name=last, start_date=start, exit_date=exit,
                  employee_status=status, department_type=dept, supervisor=supervisor, title="Analyst")
    return [values[c] for c in EMPLOYEE_SOURCE_COLUMNS]


def training(emp_id, date="07-Mar-22", program="Safety", cost="100.00", duration="2"):
    values = {c: None for c in TRAINING_SOURCE_COLUMNS}
    values.update(employee_id=emp_id, training_date=date, training_program_name=program, training_cost=cost,
                  training_duration_days=duration, training_type="Internal")
    return [values[c] for c in TRAINING_SOURCE_COLUMNS]

"""The versioned employee history as a stored table that every batch of landed files updates.

Closed versions never change, so they go to an append table. Each employee's open version
is a row of a keyed table. A batch reads its own files and the open versions of its own
employees, and writes what it closes and what it opens. The history is a view over both tables.
It shows a closed version only once a later one is open, so a batch shows up all at
once, however it was interrupted, and a repeated batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.plans.hr import EMPLOYEE_HEADERS
from tierflow.plans.hr_jobs import Landing
from tierflow.plans.hr_reports import START_ORDER, TRACKED_COLUMNS, version_starts
from tierflow.sources.files import stream_landed_csv
from tierflow.sources.tables import Warehouse
from tierflow.streaming.keyed import KeyedTable
from tierflow.streaming.runner import run_available

HISTORY = "employee_history"
OPEN, CLOSED = f"{HISTORY}_open", f"{HISTORY}_closed"
_SPAN = ["employee_id", "version", "valid_from"]


def open_versions(wh: Warehouse) -> KeyedTable:
    return KeyedTable(wh, OPEN, ["employee_id"], [*_SPAN, *TRACKED_COLUMNS], tier="silver", comment="Each employee's open version")


def continued(stored: DataFrame, starts: DataFrame) -> DataFrame:
    """Versions that a batch of lines opens or closes, with `valid_to`, and `stored` for those that were open before.

    `stored` holds the employees' open versions, `starts` what `version_starts` finds in the batch. A line that arrived before its
    employee's open version began stops the batch, as closed versions can't change.
    """
    numbered = starts.select("employee_id", F.row_number().over(Window.partitionBy("employee_id").orderBy(*START_ORDER)).alias("place"),
                             F.col("processing_time").alias("valid_from"), *TRACKED_COLUMNS)
    before = stored.join(starts.select("employee_id").distinct(), "employee_id", "left_semi").withColumn("place", F.lit(0))
    history = Window.partitionBy("employee_id").orderBy("place")
    tracked = F.struct(*TRACKED_COLUMNS)
    rows = before.unionByName(numbered, allowMissingColumns=True).select(
        "*", tracked.eqNullSafe(F.lag(tracked).over(history)).alias("same"), F.lag("valid_from").over(history).alias("since"))
    late = F.raise_error(F.concat(F.lit("a line arrived before the open version of employee "), F.col("employee_id")))
    # Only the first new start can repeat what the stored version says.
    kept = rows.withColumn("valid_from", F.when(F.col("valid_from") < F.col("since"), late).otherwise(F.col("valid_from"))).where("place = 0 OR NOT same")
    first = F.first("version", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select(
        "employee_id", (F.coalesce(first, F.lit(1)) + F.row_number().over(history) - 1).cast("int").alias("version"),
        "valid_from", F.lead("valid_from").over(history).alias("valid_to"), *TRACKED_COLUMNS,
        F.lead(F.lit(False), 1, True).over(history).alias("is_current"), (F.col("place") == 0).alias("stored"))


def run_employee_history(wh: Warehouse, landing: Landing) -> DataFrame:
    """Bring the stored history up to date with the employee files that landed since the last run.

    Files must land in the order of their arrival times; how many land between two runs makes no difference.
    """
    stream = stream_landed_csv(wh.spark, landing.path, EMPLOYEE_HEADERS, landing.arrivals, landing.max_files_per_trigger)
    keyed = open_versions(wh)

    def batch(df: DataFrame, batch_id: int) -> None:
        stored = keyed.before(batch_id)
        if stored is None:
            stored = wh.spark.createDataFrame([], "employee_id int, version int, valid_from timestamp, " + ", ".join(
                f"{c} {'date' if c == 'exit_date' else 'string'}" for c in TRACKED_COLUMNS))
        starts = wh.set_aside(version_starts(df), f"{HISTORY}_starts")
        rows = wh.set_aside(continued(stored, starts), f"{HISTORY}_changes")
        wh.write_batch(CLOSED, rows.where("NOT is_current").select(*_SPAN, "valid_to", *TRACKED_COLUMNS), batch_id, "silver", "Closed employee versions")
        keyed.apply(rows.where("is_current AND NOT stored"), batch_id)

    run_available(stream, batch, f"{wh.path('_checkpoints')}/{HISTORY}")
    values = ", ".join(TRACKED_COLUMNS)
    wh.publish_view(HISTORY, f"""
        SELECT employee_id, version, valid_from, CAST(NULL AS TIMESTAMP) AS valid_to, true AS is_current, {values} FROM {wh.name(OPEN)}
        UNION ALL
        SELECT employee_id, version, valid_from, valid_to, false, {values} FROM {wh.name(CLOSED)} AS c
        LEFT SEMI JOIN {wh.name(OPEN)} AS o ON c.employee_id = o.employee_id AND c.version < o.version""",
                    "gold", "Every period in which an employee's tracked attributes stayed the same")
    return wh.read(HISTORY)

"""Streaming intake counts: training events and cost per arrival day and program.

A stateful streaming aggregation with no watermark: a late file still updates
its day, and the state (one row per day and program) is kept in the
checkpoint, so a restart neither loses nor doubles lines. Each micro-batch
emits the groups it changed (update mode) and a keyed table takes those rows
by key, the later batch winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.time import utc_date
from tierflow.plans.hr import TRAINING_HEADERS, training_lines
from tierflow.sources.files import stream_landed_csv
from tierflow.sources.tables import Warehouse
from tierflow.streaming.keyed import KeyedTable

# A training event is late when it happened more than this many days before
# its file arrived.
LATE_AFTER_DAYS = 30

INTAKE_KEYS = ["arrival_date", "training_program_name"]
INTAKE_COLUMNS = INTAKE_KEYS + ["events", "total_cost", "late_events"]


def daily_intake(lines: DataFrame) -> DataFrame:
    """Events, cost and late events per UTC arrival day and program."""
    day = utc_date(F.col("processing_time"))
    late = F.datediff(day, F.col("training_date")) > LATE_AFTER_DAYS
    return lines.groupBy(day.alias("arrival_date"), "training_program_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("training_cost").cast("decimal(20,2)").alias("total_cost"),
        F.count_if(late).alias("late_events"),
    )


def run_training_intake(wh: Warehouse, landing) -> None:
    """Fold newly landed training files into the daily intake table."""
    stream = stream_landed_csv(wh.spark, landing.path, TRAINING_HEADERS, landing.arrivals, landing.max_files_per_trigger)
    counts = daily_intake(training_lines(stream))

    # Each batch emits the groups it changed with their new totals; the later batch wins.
    table = KeyedTable(wh, "training_intake_daily", INTAKE_KEYS, INTAKE_COLUMNS, tier="gold",
                       comment="Training intake per arrival day and program")

    def batch(df: DataFrame, batch_id: int) -> None:
        table.apply(df, batch_id)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(batch)
        .option("checkpointLocation", f"{wh.path('_checkpoints')}/training_intake")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

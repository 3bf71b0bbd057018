"""Sessions of user activity from a stream of events.

A session is a run of one user's events with no pause longer than `PAUSE`. Rows may
come up to `LATENESS` behind later ones. Once the stream has moved on that far past a session's end, the session
is final: it is appended to the stored table and its state is released. A batch repeated
after a stop writes its own sessions again, so a restart goes on without losing or doubling any.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.sources.tables import Warehouse
from tierflow.streaming.runner import run_available

PAUSE = "30 minutes"
LATENESS = "1 hour 1 second"  # a second more, so that a row just an hour late still finds its session open
TABLE = "user_sessions"
EVENTS = "user_id bigint, ts timestamp, event_type string"


def sessions(events: DataFrame) -> DataFrame:
    """Sessions of a stream (or table) of events; rows without a user or a time are left out."""
    timed = events.withWatermark("ts", LATENESS).where("user_id IS NOT NULL AND ts IS NOT NULL")
    return timed.groupBy("user_id", F.session_window("ts", PAUSE).alias("span")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases")).drop("span")


def run_sessions(wh: Warehouse, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the sessions that the event files (Parquet) landed since the last run have made final."""
    reader = wh.spark.readStream.schema(EVENTS).options(recursiveFileLookup="true", maxFileAge="36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def batch(df: DataFrame, batch_id: int) -> None:
        wh.write_batch(TABLE, df, batch_id, "gold", f"User sessions that end after {PAUSE} without activity")

    run_available(sessions(reader.parquet(path)), batch, f"{wh.path('_checkpoints')}/{TABLE}", output_mode="append")
    return wh.read(TABLE)


def end_input(wh: Warehouse, path: str) -> None:
    """Land a row from the far future, which makes all open sessions final on the next run.

    The row's own session never ends, so it is in no result. Events that land later are too late.
    """
    row = wh.spark.range(1).select(F.col("id").alias("user_id"), F.lit("9999-01-01").cast("timestamp").alias("ts"), F.lit(None).cast("string").alias("event_type"))
    row.write.parquet(f"{path.rstrip('/')}/end-{uuid.uuid4().hex}")

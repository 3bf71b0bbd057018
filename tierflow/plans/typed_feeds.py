"""Landed feeds with column types inferred once, from the first file, and kept for all later files.

A column is a bigint, a double, a date (yyyy-MM-dd) or a string: the first of these that fits all
values of the first file. A later value that does not fit is NULL in the typed table and kept as
text, with its file and column, in a table of its own. NULL and blank text are no values.

A line is stored once, with its typed values and, under `_unfit`, the text of those that don't fit.
Both tables are views of these lines, so they always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.functions.cleaning import strip_blanks
from tierflow.plans.hr_jobs import Landing
from tierflow.sources.files import stream_landed_csv
from tierflow.sources.tables import Warehouse
from tierflow.streaming.runner import run_available

_FORMS = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _value(column: str) -> Column:
    return F.when(strip_blanks(column) != "", F.col(column))


def _typed(column: str, kind: str) -> Column:
    """The column's value under a type; NULL if it does not fit."""
    if kind == "string":
        return _value(column)
    text = strip_blanks(column)
    return F.when(text.rlike(_FORMS[kind]), text.try_cast(kind))


def _unfit(column: str, kind: str) -> Column:
    """The column's value as text if it does not fit the type; any value fits a string."""
    return F.lit(None).cast("string") if kind == "string" else F.when(_typed(column, kind).isNull(), _value(column))


def _inferred(lines: DataFrame, columns: list[str]) -> list[tuple[str, str]]:
    """Each column's type by the values of the file that arrived first."""
    file = F.struct("arrived_at", "source_file")
    first = lines.join(F.broadcast(lines.agg(F.min(file).alias("_first"))), file.eqNullSafe(F.col("_first")))
    fits = first.agg(*[F.struct(F.count(_value(c)).alias("string"), *[F.count(_typed(c, k)).alias(k) for k in _FORMS]).alias(c) for c in columns]).first()
    return [(c, next((k for k in _FORMS if fits[c][k] == fits[c]["string"] > 0), "string")) for c in columns]


def _publish(wh: Warehouse, feed: str, columns: list[str]) -> None:
    stored, names = wh.name(f"{feed}_lines"), ", ".join(f"`{c}`" for c in columns)
    wh.publish_view(f"{feed}_typed", f"SELECT source_file, processing_time, {names} FROM {stored}",
                    "bronze", "Landed lines with the column types of the first file")
    values = ", ".join(f"'{c}', _unfit.`{c}`" for c in columns)
    wh.publish_view(f"{feed}_unfit", f"""
        SELECT * FROM (SELECT source_file, processing_time, stack({len(columns)}, {values}) AS (column_name, value) FROM {stored})
        WHERE value IS NOT NULL""", "bronze", "Values that do not fit their column's type, as text")


def run_typed_feed(wh: Warehouse, landing: Landing, feed: str, headers: list[str], columns: list[str]) -> DataFrame:
    """Load a feed's new files into `<feed>_typed` and `<feed>_unfit`; return what each column holds.

    Columns: table_name, column_name, inferred_type, loaded, unfit.
    """
    spark, stored, types = wh.spark, f"{feed}_lines", f"{feed}_types"
    stream = stream_landed_csv(spark, landing.path, headers, landing.arrivals, landing.max_files_per_trigger)
    origin = ["source_file", F.col("arrived_at").alias("processing_time")]

    def batch(df: DataFrame, batch_id: int) -> None:
        if not wh.exists(types):
            df = wh.set_aside(df, stored)
            wh.replace(types, spark.createDataFrame(_inferred(df, columns), "column_name string, inferred_type string"))
        kinds = dict(map(tuple, wh.read(types).collect()))
        wh.write_batch(stored, df.select(
            *origin, *[_typed(c, kinds[c]).alias(c) for c in columns], F.struct(*[_unfit(c, kinds[c]).alias(c) for c in columns]).alias("_unfit"),
        ), batch_id, "bronze", "Landed lines as typed values, and as text where a value does not fit")

    run_available(stream, batch, f"{wh.path('_checkpoints')}/{feed}_typed_ingest")
    _publish(wh, feed, columns)
    held = wh.read(stored).agg(*[F.struct(F.count(c).alias("loaded"), F.count(f"_unfit.{c}").alias("unfit")).alias(c) for c in columns])
    return wh.read(types).join(held.unpivot([], columns, "column_name", "held"), "column_name").select(
        F.lit(feed).alias("table_name"), "column_name", "inferred_type", "held.loaded", "held.unfit")

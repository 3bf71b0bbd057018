"""Watch the HR feeds for silent changes at the source.

A source system can change codes, units or defaults without a word. The share of
each value among a month's lines then moves. The lines are counted per value and month
first, so that a value's history, which meets in one task, has a row per month at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.time import utc_date
from tierflow.sources.files import read_table

FEEDS = ["employee_feed", "training_feed", "survey_feed"]
ARRIVAL_COLUMNS = ["source_file", "arrived_at"]


def value_counts(feed: DataFrame) -> DataFrame:
    """Lines per column, month of arrival and value, compared as text; NULL counts as a value."""
    month = F.trunc(utc_date(F.col("arrived_at")), "month").alias("month")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in feed.columns if c not in ARRIVAL_COLUMNS]))
    return feed.select(month, cells.alias("cell")).groupBy("cell.column_name", "month", "cell.value").agg(F.count(F.lit(1)).alias("n"))


def monthly_drift(feed: DataFrame) -> DataFrame:
    """Per column and month: lines, NULLs, values never seen before, and how far the shares moved.

    The drift is half the sum of all values' differences in share to the latest earlier
    month with lines: 0 for equal shares, 1 for no value in common, NULL in the first month.
    """
    feed = feed.where("arrived_at IS NOT NULL")
    # One row per month of arrival: a bounded set, ordered in one task and sent to every task.
    by_month = Window.orderBy("month")
    months = feed.groupBy(F.trunc(utc_date(F.col("arrived_at")), "month").alias("month")).agg(F.count(F.lit(1)).alias("lines")).select(
        "month", "lines", *[F.lag(c).over(by_month).alias(f"last_{c}") for c in ("month", "lines")], F.lead("month").over(by_month).alias("next_month"))
    # A value has one row per month, however many lines hold it.
    history = Window.partitionBy("column_name", "value").orderBy("month")
    counts = value_counts(feed).select(
        "*", F.lag("month").over(history).alias("seen"), F.lag("n").over(history).alias("last_n"), F.lead("month").over(history).alias("seen_next"))
    share = F.col("n") / F.col("lines")
    last_share = F.when(F.col("seen") == F.col("last_month"), F.col("last_n") / F.col("last_lines")).otherwise(0)
    moves = counts.join(F.broadcast(months), "month").groupBy("column_name", "month").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_lines"),
        F.count_if(F.col("value").isNotNull() & F.col("seen").isNull()).alias("new_values"),
        F.sum(F.abs(share - last_share)).alias("moved"),
        F.sum(F.when(F.col("seen_next") == F.col("next_month"), 0).otherwise(share)).alias("left"))
    # What a month's values held and the next month lacks has moved as well. Before the first month there is nothing.
    drift = (F.col("moved") + F.lag("left").over(Window.partitionBy("column_name").orderBy("month"))) / 2
    return moves.select("column_name", "month", "lines", "null_lines", "new_values", drift.alias("drift"))


def feed_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every column of the three HR feeds, month by month."""
    return reduce(DataFrame.unionByName, [
        monthly_drift(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in FEEDS])

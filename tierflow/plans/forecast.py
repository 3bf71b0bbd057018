"""Monthly KPI forecasts from exponentially discounted averages.

A KPI is expected to stay at the weighted average of its months so far, in which
every month counts less the older it is. How fast memory fades is learned from the past:
each month of each KPI is forecast from the months that lay one to three months
or more before it, once for every rate, and the rate with the least error stays. Readings are
reduced to one row per KPI and month first; all else are running sums over these rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.plans.warehouse_reports import kpi_monthly_trend

HORIZON = 3  # months
# What a month counts against the one after it. 0 repeats the last value, 1 is the mean of all months.
# Rates between stay at 0.5 or more, so that weights over 80 years fit a double.
MEMORY = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def _level(memory: float, until: int) -> Column:
    """The discounted average of a KPI's months up to `until` months from the current one; NULL without any."""
    frame = Window.partitionBy("kpi_id").orderBy("_month").rangeBetween(Window.unboundedPreceding, until)
    if memory == 0:
        return F.last("avg_value").over(frame)
    weight = F.pow(F.lit(1 / memory), F.col("_age"))
    return F.sum(weight * F.col("avg_value")).over(frame) / F.sum(weight).over(frame)


def monthly_forecast(history: DataFrame, months: int = HORIZON) -> DataFrame:
    """The expected avg_value of every KPI in each of the `months` after the latest month of any KPI.

    `history` has kpi_id, month (its first day) and avg_value, one row per KPI and month, gaps allowed.
    A KPI with a single month repeats it. Rows without a value are left out; an empty history has no forecast.
    """
    number = (F.year("month") * 12 + F.month("month")).alias("_month")
    series = history.where("avg_value IS NOT NULL AND month IS NOT NULL").select("kpi_id", "avg_value", number)
    series = series.withColumn("_age", F.col("_month") - F.min("_month").over(Window.partitionBy("kpi_id")))

    # Errors are summed over all KPIs: a single one has too few months to tell rates apart.
    past = series.select("avg_value", *[_level(m, -h).alias(f"_{i}_{h}") for i, m in enumerate(MEMORY) for h in range(1, months + 1)])
    errors = [sum(F.coalesce(F.sum(F.abs(F.col(f"_{i}_{h}") - F.col("avg_value"))), F.lit(0.0)) for h in range(1, months + 1)) for i in range(len(MEMORY))]
    best = past.agg(F.array_min(F.array(*[F.struct(e.alias("error"), F.lit(i).alias("rate")) for i, e in enumerate(errors)]))["rate"].alias("_rate"))

    newest = F.row_number().over(Window.partitionBy("kpi_id").orderBy(F.col("_month").desc()))
    levels = series.select("kpi_id", "_month", F.array(*[_level(m, 0) for m in MEMORY]).alias("_levels"), newest.alias("_newest")).where("_newest = 1")
    last = series.agg(F.max("_month"))
    ahead = levels.select("kpi_id", "_levels", best.scalar().alias("_rate"), last.scalar().alias("_last"))
    first_day = F.make_date(F.floor((F.col("_last") + F.col("_ahead") - 1) / 12).cast("int"), ((F.col("_last") + F.col("_ahead") - 1) % 12 + 1).cast("int"), F.lit(1))
    return ahead.withColumn("_ahead", F.explode(F.sequence(F.lit(1), F.lit(months)))).select(
        F.col("kpi_id").cast("bigint").alias("kpi_id"), first_day.alias("month"), F.get("_levels", F.col("_rate")).alias("forecast"))


def kpi_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The average value of every KPI and calendar month."""
    return kpi_monthly_trend(spark, tables_dir).select("kpi_id", F.make_date("cal_year", "month", F.lit(1)).alias("month"), "avg_value")


def kpi_monthly_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every KPI's expected monthly average in the three months after its table's latest month."""
    return monthly_forecast(kpi_history(spark, tables_dir))

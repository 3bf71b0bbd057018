"""Campaign list: the best retail promotion open to every customer on a given day.

A promotion addresses an audience: one state or all, and one loyalty segment or
all. Promotions are first reduced to one row per audience. Customers share few
combinations of state and segment, and each combination belongs to at most four
audiences, so no customer is ever paired with single promotions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.cleaning import ISO_DATE, parse_date, to_decimal
from tierflow.plans.customers import latest_versions, typed_customers
from tierflow.sources.files import read_table

AS_OF = "2025-06-30"


def open_promotions(promotions: DataFrame, as_of: str) -> DataFrame:
    """Promotions open on a day, with a usable discount: promotion_id, state, loyalty_segment, discount.

    A missing or impossible first day, or an impossible last day, keeps a promotion closed.
    """
    day = F.lit(as_of).cast("date")
    return promotions.where(
        (parse_date("first_day", ISO_DATE) <= day) & (F.col("last_day").isNull() | (parse_date("last_day", ISO_DATE) >= day))
    ).select("promotion_id", "state", "loyalty_segment", to_decimal("discount_percent", 5, 2).alias("discount")).where("discount IS NOT NULL")


def best_offers(customers: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per customer the number of promotions that apply and the one with the greatest discount.

    `promotions` are open ones. Equal discounts go to the least promotion_id; a customer
    without a promotion has 0 offers and NULLs. A customer whose state or segment is
    NULL gets only promotions that name none.
    """
    rank = F.struct("discount", (-F.col("promotion_id")).alias("least"))
    audiences = promotions.groupBy(F.col("state").alias("to_state"), F.col("loyalty_segment").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("offers"), F.max(rank).alias("best"))
    groups = customers.select("state", "loyalty_segment").distinct()
    states, segments = F.array_distinct(F.array("state", F.lit(None))), F.array_distinct(F.array("loyalty_segment", F.lit(None)))
    addressed = groups.withColumn("one_state", F.explode(states)).withColumn("one_segment", F.explode(segments))
    offered = addressed.join(
        audiences, F.col("one_state").eqNullSafe(F.col("to_state")) & F.col("one_segment").eqNullSafe(F.col("to_segment"))
    ).groupBy(F.col("state").alias("of_state"), F.col("loyalty_segment").alias("of_segment")).agg(
        F.sum("offers").alias("offers"), F.max("best").alias("best"))
    return customers.join(
        offered, F.col("state").eqNullSafe(F.col("of_state")) & F.col("loyalty_segment").eqNullSafe(F.col("of_segment")), "left"
    ).select("customer_id", F.coalesce("offers", F.lit(0)).alias("offers"), (-F.col("best.least")).alias("promotion_id"),
             F.col("best.discount").alias("discount"))


def promotion_best_offer(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every customer's best promotion on a day, from their newest version."""
    customers = latest_versions(typed_customers(read_table(spark, tables_dir, "customer_drops")))
    return best_offers(customers, open_promotions(read_table(spark, tables_dir, "promotions"), as_of))

"""Employee data for analysts, without identifiers and with at least k people behind every published combination of traits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.cleaning import DAY_MONTH_YYYY, parse_date
from tierflow.plans.hr import current_employees, department, latest_surveys
from tierflow.sources.files import read_table

TRAITS = ["department", "state", "gender", "birth_decade"]
COARSENED = ["birth_decade", "state", "gender", "department"]  # in this order
HIDDEN = "*"
SMALLEST_GROUP = 5


def coarsened(people: DataFrame, k: int = SMALLEST_GROUP) -> DataFrame:
    """The rows of `people` with traits hidden one after another until at least k rows share them; other rows are left out.

    Only the distinct combinations and their counts are coarsened. People then look up how
    far theirs went, so they are shuffled once whatever the number of steps.
    """
    counts = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("_n")).withColumn("_hidden", F.lit(None).cast("int"))
    for hidden in range(len(COARSENED) + 1):
        shown = [c for c in TRAITS if c not in COARSENED[:hidden]]
        # Those published before no longer help the others.
        waiting = F.when(F.col("_hidden").isNull(), F.col("_n"))
        sharing = F.sum(waiting).over(Window.partitionBy(*shown))
        counts = counts.withColumn("_hidden", F.when(F.col("_hidden").isNull() & (sharing >= k), hidden).otherwise(F.col("_hidden")))
    steps = counts.where("_hidden IS NOT NULL").select("_hidden", *[F.col(c).alias(f"_{c}") for c in TRAITS])
    same = F.lit(True)
    for c in TRAITS:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    found = people.join(steps, same)
    traits = {c: F.when(F.col("_hidden") > COARSENED.index(c), HIDDEN).otherwise(F.col(c)) for c in TRAITS}
    return found.withColumns(traits).select(*people.columns)


def employee_deidentified_release(spark: SparkSession, tables_dir: str, k: int = SMALLEST_GROUP) -> DataFrame:
    """Traits, performance and engagement of current employees, each combination of traits shared by at least k of them."""
    birth = F.year(parse_date("dob", DAY_MONTH_YYYY))
    people = current_employees(read_table(spark, tables_dir, "employee_feed")).select(
        "employee_id", department().alias("department"), "state", F.col("gender_code").alias("gender"),
        (F.floor(birth / 10) * 10).cast("string").alias("birth_decade"), "performance_score")
    scores = latest_surveys(read_table(spark, tables_dir, "survey_feed")).select("employee_id", "engagement_score")
    return coarsened(people.join(scores, "employee_id", "left").drop("employee_id"), k)

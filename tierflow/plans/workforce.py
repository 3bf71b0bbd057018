"""Reports that follow employees through time: monthly workforce flows, the effect of trainings, late training lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.time import utc_date
from tierflow.operators.changes import latest_by_key
from tierflow.plans.hr import SURVEY_SOURCE_COLUMNS, current_employees, department, survey_lines, training_lines, version_order
from tierflow.plans.hr_reports import versions_from_lines
from tierflow.sources.files import read_table
from tierflow.sources.tables import Warehouse, checkpointed

LATE_DAYS = 30  # a training line may arrive this many days after the event
FLOWS = ["joiners", "leavers", "moved_in", "moved_out"]


def _month(day: Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def monthly_flows(versions: DataFrame) -> DataFrame:
    """Headcount, joiners, leavers and moves per month and department, from rows of the employee history.

    An employee's versions become a few stays: runs of months in one department. Only
    the months in which a stay begins or ends make rows, and a running
    sum per department gives the headcount, so nothing is listed per employee and month.
    """
    # Stored once, as the last month is needed beside the versions themselves.
    versions = checkpointed(versions.select("employee_id", "version", "valid_from", "department_type", "exit_date"))
    last = versions.groupBy("employee_id", _month(utc_date(F.col("valid_from"))).alias("month")).agg(
        F.max_by(F.struct(department().alias("department"), "exit_date"), "version").alias("state"))
    order = Window.partitionBy("employee_id").orderBy("month")
    # A version holds until the next one's month, and counts until the month of its exit.
    until = F.least(F.lead("month").over(order), _month(F.col("state.exit_date")))
    stays = last.select("employee_id", F.col("state.department").alias("department"), "month", until.alias("until")).where(
        "until IS NULL OR until > month")
    near = stays.select(
        "*", F.lag("until").over(order).alias("left"), F.lag("department").over(order).alias("from"),
        F.lead("month").over(order).alias("next"), F.lead("department").over(order).alias("to"))
    came_over, goes_over = F.coalesce(F.col("left") == F.col("month"), F.lit(False)), F.coalesce(F.col("next") == F.col("until"), F.lit(False))

    def flow(name: str, month: str) -> Column:
        return F.struct(F.col(month).alias("month"), F.lit(name).alias("flow"))

    begins = F.when(~came_over, flow("joiners", "month")).when(~F.col("from").eqNullSafe(F.col("department")), flow("moved_in", "month"))
    ends = F.when(~goes_over, flow("leavers", "until")).when(~F.col("to").eqNullSafe(F.col("department")), flow("moved_out", "until"))
    flows = near.select("department", F.explode(F.array(begins, ends)).alias("f")).where("f.month IS NOT NULL").groupBy("department", "f.month").agg(
        *[F.count_if(F.col("f.flow") == name).alias(name) for name in FLOWS])

    # Fill the months in which nothing changed, up to the last month of the history.
    end = versions.agg(_month(utc_date(F.max("valid_from")))).scalar()
    by_month = Window.partitionBy("department").orderBy("month")
    known = flows.withColumn("end", end).where("month <= end")
    upto = F.coalesce(F.lead("month").over(by_month) - 1, F.col("end"))
    headcount = F.sum(F.col("joiners") + F.col("moved_in") - F.col("leavers") - F.col("moved_out")).over(by_month)
    filled = known.select("*", headcount.alias("headcount"), F.col("month").alias("changed"), upto.alias("upto")).withColumn(
        "month", F.explode(F.sequence("month", "upto")))
    day = F.make_date((F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    counts = [F.when(F.col("month") == F.col("changed"), F.col(name)).otherwise(0).alias(name) for name in FLOWS]
    return filled.select(day.alias("month"), "department", "headcount", *counts).where(" OR ".join(f"{c} != 0" for c in ["headcount", *FLOWS]))


def workforce_monthly_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly headcount, joiners, leavers and moves between departments."""
    return monthly_flows(versions_from_lines(read_table(spark, tables_dir, "employee_feed")))


def engagement_effect(trainings: DataFrame, surveys: DataFrame) -> DataFrame:
    """Per program, how engagement changed from the last survey before a training to the first one after it.

    `trainings` and `surveys` are typed lines; surveys keep their raw values, which break ties. Both are reduced to one
    row per employee and day (and program), so a group is bounded by the calendar, and
    put in one order by day. Each training then sees the nearest scores on both sides, without pairs.
    """
    events = trainings.where("employee_id IS NOT NULL AND training_date IS NOT NULL").select(
        "employee_id", F.col("training_date").alias("day"), "training_program_name").distinct()
    scored = surveys.where("employee_id IS NOT NULL AND survey_date IS NOT NULL AND engagement_score IS NOT NULL")
    scores = latest_by_key(scored, ["employee_id", "survey_date"], version_order(SURVEY_SOURCE_COLUMNS)).select(
        "employee_id", F.col("survey_date").alias("day"), F.col("engagement_score").alias("score"))
    both = events.withColumn("event", F.lit(True)).unionByName(scores, allowMissingColumns=True).withColumn("_at", F.unix_date("day"))

    def nearest(order: Column) -> Column:
        earlier = Window.partitionBy("employee_id").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return F.last("score", ignorenulls=True).over(earlier)

    seen = both.withColumn("_back", -F.col("_at")).select("*", nearest(F.col("_at")).alias("before"), nearest(F.col("_back")).alias("after"))
    change = F.col("after") - F.col("before")
    return seen.where("event").groupBy("training_program_name").agg(
        F.count(F.lit(1)).alias("events"), F.count(change).alias("measured"), F.count_if(change > 0).alias("improved"),
        F.count_if(change < 0).alias("worsened"), F.avg(change).alias("avg_change"))


def training_engagement_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement before and after training, per training program."""
    return engagement_effect(training_lines(read_table(spark, tables_dir, "training_feed")),
                             survey_lines(read_table(spark, tables_dir, "survey_feed"), keep_raw=True))


def late_arrivals(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the training lines that arrived late with their delay, and count them per file."""
    delay = F.datediff(utc_date(F.col("processing_time")), F.col("training_date"))
    wh.replace("training_late", lines.withColumn("delay_days", delay).where(F.col("delay_days") > LATE_DAYS), "silver",
               f"Training events that arrived more than {LATE_DAYS} days after they happened")
    late = wh.read("training_late").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("late_events"), F.max("delay_days").alias("max_delay_days"), F.avg("delay_days").alias("avg_delay_days"))
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("events")).join(late, "source_file")


def training_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training files with events that arrived late, and how late they were."""
    return late_arrivals(Warehouse.fresh(spark, "late"), training_lines(read_table(spark, tables_dir, "training_feed")))


def survival(stays: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share still there after each length of stay, per department.

    `stays` has department, tenure_days and left. Those who haven't left count as
    present up to their tenure and say nothing about later. Stays are first
    counted per department and length, so the running figures cover at most one row per day.
    """
    lengths = stays.groupBy("department", "tenure_days").agg(F.count(F.lit(1)).alias("_stays"), F.count_if("left").alias("exits"))
    longest_first = Window.partitionBy("department").orderBy(F.col("tenure_days").desc())
    exits = lengths.withColumn("at_risk", F.sum("_stays").over(longest_first)).where("exits > 0")
    shortest_first = Window.partitionBy("department").orderBy("tenure_days").rowsBetween(Window.unboundedPreceding, 0)
    return exits.select("department", "tenure_days", "at_risk", "exits", F.product(1 - F.col("exits") / F.col("at_risk")).over(shortest_first).alias("survival"))


def tenure_survival_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long employees stay, per department: the share still employed after each length of service.

    The last day is that of the newest file. Employees without a start date, or who start after they left or after the last day, are left out.
    """
    feed = read_table(spark, tables_dir, "employee_feed")
    staff = current_employees(feed).select("start_date", "exit_date", department().alias("department"), feed.agg(utc_date(F.max("arrived_at"))).scalar().alias("_last"))
    left = F.coalesce(F.col("exit_date") <= F.col("_last"), F.lit(False))
    tenure = F.date_diff(F.when(left, F.col("exit_date")).otherwise(F.col("_last")), "start_date")
    return survival(staff.select("department", tenure.alias("tenure_days"), left.alias("left")).where("tenure_days >= 0"))

"""HR reports over current employees, training events and surveys.

Every report is one declarative plan over the extract tables. Counts over
time ("on the books in a month", "headcount at the start of a year") are
computed from per-period deltas and a running sum over the periods, never by
pairing every employee with every period; the only single-task steps run over
one row per calendar year or month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.functions.cleaning import (
    DAY_MON_YY,
    fails_to_convert,
    iso_date,
    parse_date,
    to_decimal,
    to_int,
)
from tierflow.functions.masking import register_mask_suffix
from tierflow.functions.time import utc_date
from tierflow.operators.changes import enrich
from tierflow.operators.graphs import chain_tops
from tierflow.operators.quality import rule_tally
from tierflow.operators.sequences import previous_in_order
from tierflow.plans.hr import (
    EMPLOYEE_RULES,
    EMPLOYEE_SOURCE_COLUMNS,
    RAW_ID,
    SURVEY_SOURCE_COLUMNS,
    TRAINING_JOIN_COLUMNS,
    current_employees,
    department,
    employee_lines,
    is_active,
    latest_surveys,
    raw_columns,
    survey_lines,
    training_lines,
)
from tierflow.sources.files import read_table


def _feeds(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------------------
# Headcount and attrition


def department_headcount(employees: DataFrame) -> DataFrame:
    return (
        employees.groupBy(department().alias("department"))
        .agg(
            F.count(F.lit(1)).alias("employees"),
            F.count_if(is_active()).alias("active"),
            F.count("exit_date").alias("exited"),
        )
    )


def headcount_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees per department, with how many are active and how many left."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    return department_headcount(current_employees(feed))


def running_total_at(deltas: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Sum of `delta` over all delta rows with key <= each point's key.

    `deltas` (key, delta) is first reduced to one row per key; the running sum
    then runs over distinct periods (years or months), a bounded set.
    """
    per_key = deltas.groupBy(key).agg(F.sum("delta").alias("delta"))
    marks = points.select(key).distinct().withColumn("delta", F.lit(0).cast("bigint"))
    merged = per_key.unionByName(marks).groupBy(key).agg(F.sum("delta").alias("delta"))
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumn("running", F.sum("delta").over(w)).select(key, "running")


def yearly_attrition(employees: DataFrame) -> DataFrame:
    e = employees.select("start_date", "exit_date")
    exits = e.where(F.col("exit_date").isNotNull()).groupBy(F.year("exit_date").alias("year")).agg(F.count(F.lit(1)).alias("exits"))
    # On the books at 1 January of y: start year < y, minus those also gone
    # before that day (exit year < y).
    started = e.where(F.col("start_date").isNotNull()).select((F.year("start_date") + 1).alias("year"), F.lit(1).alias("delta"))
    gone = e.where(F.col("start_date").isNotNull() & F.col("exit_date").isNotNull()).select(
        (F.greatest(F.year("start_date"), F.year("exit_date")) + 1).alias("year"), F.lit(-1).alias("delta")
    )
    heads = running_total_at(started.unionByName(gone), exits, "year")
    return (
        exits.join(heads, "year")
        .select(
            F.col("year").cast("int").alias("year"),
            F.col("exits").cast("bigint").alias("exits"),
            F.col("running").cast("bigint").alias("headcount_start"),
        )
        .withColumn("attrition_rate", F.when(F.col("headcount_start") != 0, F.col("exits") / F.col("headcount_start")))
    )


def attrition_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exits of current employees per year against the headcount at the year's start."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    return yearly_attrition(current_employees(feed))


# ---------------------------------------------------------------------------
# Training


def program_spend(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("training_program_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("employee_id").alias("trainees"),
            F.count("training_cost").alias("costed"),
            F.sum("training_cost").cast("decimal(20,2)").alias("total_cost"),
        )
        .withColumn("avg_cost", F.when(F.col("costed") > 0, F.col("total_cost").cast("double") / F.col("costed")))
    )


def training_spend_by_program(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct trainees and cost per training program."""
    (feed,) = _feeds(spark, tables_dir, "training_feed")
    return program_spend(training_lines(feed))


def top_spenders(employees: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    """The k current employees with the highest total training cost.

    Training is aggregated per employee before the join, and the global order
    is a top-k (each task keeps its k best), so neither step moves whole groups.
    """
    per_employee = (
        lines.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.sum("training_cost").cast("decimal(20,2)").alias("total_cost"), F.count("training_program_name").alias("trainings"))
        .where(F.col("total_cost").isNotNull())
    )
    ranked = (
        employees.select("employee_id", "first_name", "last_name", "department_type")
        .join(per_employee, "employee_id")
        .orderBy(F.col("total_cost").desc(), F.col("employee_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total_cost").desc(), F.col("employee_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "employee_id", "first_name", "last_name", "department_type", "total_cost",
        F.col("trainings").cast("bigint").alias("trainings"),
    )


def top_training_spenders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k current employees by total training cost."""
    emp, tr = _feeds(spark, tables_dir, "employee_feed", "training_feed")
    return top_spenders(current_employees(emp), training_lines(tr), k)


def department_coverage(employees: DataFrame, lines: DataFrame) -> DataFrame:
    trained_ids = lines.select(F.col("employee_id").alias("__tid")).where(F.col("__tid").isNotNull()).distinct()
    flagged = employees.join(trained_ids, employees["employee_id"] == trained_ids["__tid"], "left")
    return (
        flagged.groupBy(department().alias("department"))
        .agg(F.count(F.lit(1)).alias("employees"), F.count("__tid").alias("trained"))
        .withColumn("coverage", F.col("trained") / F.col("employees"))
    )


def training_coverage_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current employees per department with at least one training line."""
    emp, tr = _feeds(spark, tables_dir, "employee_feed", "training_feed")
    return department_coverage(current_employees(emp), training_lines(tr))


def orphan_training_lines(employees: DataFrame, lines: DataFrame) -> DataFrame:
    ids = employees.select("employee_id").distinct()
    orphans = lines.join(ids, "employee_id", "left_anti")
    return orphans.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("training_cost").cast("decimal(20,2)").alias("total_cost"),
        F.min("processing_time").alias("first_arrival"),
        F.max("processing_time").alias("last_arrival"),
    )


def orphan_trainings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines that belong to no current employee, per employee id carried."""
    emp, tr = _feeds(spark, tables_dir, "employee_feed", "training_feed")
    return orphan_training_lines(current_employees(emp), training_lines(tr))


def employee_training(employees: DataFrame, lines: DataFrame) -> DataFrame:
    """Current employees left-joined to their training lines (lines without an id left out)."""
    return enrich(employees, lines.where(F.col("employee_id").isNotNull()), "employee_id", TRAINING_JOIN_COLUMNS)


def fiscal_training_cost(lines: DataFrame, dates: DataFrame) -> DataFrame:
    # The date dimension has a fixed size (one row per calendar day), so it is
    # broadcast to the training lines instead of shuffling them.
    cal = F.broadcast(dates.select(
        F.col("full_date"), to_int("fiscal_year").alias("fiscal_year"), to_int("fiscal_quarter").alias("fiscal_quarter")
    ))
    dated = lines.where(F.col("training_date").isNotNull())
    joined = dated.join(cal, dated["training_date"] == cal["full_date"])
    return joined.groupBy(
        "fiscal_year", "fiscal_quarter", F.lower(F.trim("training_type")).alias("training_type")
    ).agg(F.count(F.lit(1)).alias("events"), F.sum("training_cost").cast("decimal(20,2)").alias("total_cost"))


def training_cost_by_fiscal_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training spend per fiscal quarter and training type."""
    tr, dd = _feeds(spark, tables_dir, "training_feed", "date_dim")
    return fiscal_training_cost(training_lines(tr), dd)


def approx_trainees(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and an estimate of distinct trainees per program and arrival month (UTC)."""
    month = F.trunc(utc_date(F.col("processing_time")), "month")
    return (
        lines.where(F.col("employee_id").isNotNull())
        .groupBy("training_program_name", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("employee_id", rsd).cast("double").alias("approx_trainees"))
    )


def distinct_trainees_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct trainees per program and arrival month."""
    (tr,) = _feeds(spark, tables_dir, "training_feed")
    return approx_trainees(training_lines(tr))


def quarantine(landed: DataFrame) -> DataFrame:
    """Training lines the silver cleaning would lose or blank, with the reasons."""
    reasons = F.array(
        F.when(to_int("employee_id").isNull(), F.lit("employee_id")),
        F.when(fails_to_convert("training_date", parse_date("training_date", DAY_MON_YY)), F.lit("training_date")),
        F.when(fails_to_convert("training_cost", to_decimal("training_cost", 10, 2)), F.lit("training_cost")),
        F.when(fails_to_convert("training_duration_days", to_int("training_duration_days")), F.lit("training_duration_days")),
    )
    return (
        landed.select("source_file", "employee_id", "training_date", "training_cost", "training_duration_days",
                      F.array_compact(reasons).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def training_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training lines set aside with the reasons they would be lost or blanked."""
    (tr,) = _feeds(spark, tables_dir, "training_feed")
    return quarantine(tr)


# ---------------------------------------------------------------------------
# Surveys


def surveyed_employees(employees: DataFrame, surveys: DataFrame) -> DataFrame:
    e = employees.select("employee_id", "department_type", "performance_score")
    return surveys.join(e, "employee_id")


def department_engagement(joined: DataFrame) -> DataFrame:
    return joined.groupBy(department().alias("department")).agg(
        F.count(F.lit(1)).alias("respondents"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.avg("work_life_balance_score").alias("avg_work_life_balance"),
    )


def engagement_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average survey scores per department from each current employee's latest survey."""
    emp, sv = _feeds(spark, tables_dir, "employee_feed", "survey_feed")
    return department_engagement(surveyed_employees(current_employees(emp), latest_surveys(sv)))


def performance_engagement(joined: DataFrame) -> DataFrame:
    return joined.groupBy("performance_score").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.avg("engagement_score").alias("avg_engagement"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.count_if(F.col("engagement_score").isin(1, 2)).alias("low_engagement"),
    )


def engagement_by_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average survey scores per performance score of current employees."""
    emp, sv = _feeds(spark, tables_dir, "employee_feed", "survey_feed")
    return performance_engagement(surveyed_employees(current_employees(emp), latest_surveys(sv)))


def applied_order(source_columns: list[str]) -> list[Column]:
    """Order in which an upsert applies one key's lines: arrival, then the tie rules, ascending."""
    rest = [F.col(c).cast("string").asc_nulls_first() for c in raw_columns(source_columns)]
    return [
        F.col("processing_time").asc_nulls_first(),
        F.col("source_file").asc_nulls_first(),
        F.col(RAW_ID).asc_nulls_first(),
    ] + rest


def backdated_replacements(landed: DataFrame) -> DataFrame:
    lines = survey_lines(landed, keep_raw=True).where(F.col("employee_id").isNotNull())
    prev = previous_in_order(lines, "employee_id", applied_order(SURVEY_SOURCE_COLUMNS), ["survey_date"], F.col("processing_time"))
    return prev.where(F.col("survey_date") < F.col("previous_survey_date")).select(
        "employee_id", "source_file", "processing_time", "survey_date", "previous_survey_date"
    )


def backdated_survey_replacements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survey loads that replaced an employee's survey with an older one."""
    (sv,) = _feeds(spark, tables_dir, "survey_feed")
    return backdated_replacements(sv)


def monthly_response_rate(employees: DataFrame, landed_surveys: DataFrame) -> DataFrame:
    lines = survey_lines(landed_surveys).where(F.col("employee_id").isNotNull() & F.col("survey_date").isNotNull())
    lines = lines.select(F.trunc("survey_date", "month").alias("month"), "employee_id")
    months = lines.select("month").distinct()
    current_ids = employees.select("employee_id").distinct()
    respondents = (
        lines.join(current_ids, "employee_id", "left_semi")
        .groupBy("month").agg(F.countDistinct("employee_id").alias("respondents"))
    )
    e = employees.where(F.col("start_date").isNotNull()).select(
        F.trunc("start_date", "month").alias("s"), F.trunc("exit_date", "month").alias("x")
    )
    # On the books in month m: started in or before m, and not gone before m.
    joined = e.select(F.col("s").alias("month"), F.lit(1).alias("delta"))
    gone = e.where(F.col("x").isNotNull()).select(
        F.greatest(F.col("s"), F.add_months(F.col("x"), 1)).alias("month"), F.lit(-1).alias("delta")
    )
    books = running_total_at(joined.unionByName(gone), months, "month")
    return (
        months.join(books, "month").join(respondents, "month", "left")
        .select(
            "month",
            F.coalesce(F.col("respondents"), F.lit(0)).cast("bigint").alias("respondents"),
            F.col("running").cast("bigint").alias("on_books"),
        )
        .withColumn("response_rate", F.when(F.col("on_books") != 0, F.col("respondents") / F.col("on_books")))
    )


def survey_response_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees who answered a survey in a month against employees on the books."""
    emp, sv = _feeds(spark, tables_dir, "employee_feed", "survey_feed")
    return monthly_response_rate(current_employees(emp), sv)


# ---------------------------------------------------------------------------
# Employee structure and history

TRACKED_COLUMNS = [
    "title", "supervisor", "business_unit", "employee_status", "department_type", "division",
    "pay_zone", "performance_score", "exit_date",
]
# The order of an employee's version starts: by arrival, then by the line's number within it.
START_ORDER = ["processing_time", "__line"]


def employee_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned employee history (one row per unchanged period)."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    return versions_from_lines(feed)


def version_starts(landed: DataFrame) -> DataFrame:
    """The lines that open a version: an employee's first, and those with a tracked value that changed.

    Lines are compared within each arrival first, so an employee with very
    many lines is spread over many tasks.
    """
    lines = employee_lines(landed, keep_raw=True).where(F.col("employee_id").isNotNull())
    # Numbered within their arrival, lines need their long texts no more to be put in order.
    arrival = Window.partitionBy("employee_id", "processing_time").orderBy(*applied_order(EMPLOYEE_SOURCE_COLUMNS)[1:])
    numbered = lines.select("employee_id", "processing_time", F.row_number().over(arrival).alias("__line"), F.struct(*TRACKED_COLUMNS).alias("__t"))
    changed = F.col("__p__t").isNull() | ~F.col("__t").eqNullSafe(F.col("__p__t"))
    starts = previous_in_order(numbered, "employee_id", START_ORDER, ["__t"], F.col("processing_time"), prefix="__p", keep=changed)
    return starts.select("employee_id", "processing_time", "__line", "__t.*")


def versions_from_lines(landed: DataFrame) -> DataFrame:
    """Version rows per employee: the lines that open a version, numbered in one scan that also finds where each ends."""
    history = Window.partitionBy("employee_id").orderBy(*START_ORDER)
    return version_starts(landed).select(
        "employee_id", F.row_number().over(history).alias("version"), F.col("processing_time").alias("valid_from"),
        F.lead("processing_time").over(history).alias("valid_to"), F.lead(F.lit(False), 1, True).over(history).alias("is_current"),
        *TRACKED_COLUMNS)


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    return F.concat(F.trim(F.col(first)), F.lit(" "), F.trim(F.col(last)))


def span_of_control(employees: DataFrame) -> DataFrame:
    reports = (
        employees.where(is_active() & F.col("supervisor").isNotNull())
        .groupBy(F.trim("supervisor").alias("supervisor"))
        .agg(F.count(F.lit(1)).alias("direct_reports"))
    )
    names = employees.select(full_name().alias("__name")).where(F.col("__name").isNotNull()).distinct()
    joined = reports.join(names, reports["supervisor"] == names["__name"], "left")
    return joined.select("supervisor", "direct_reports", F.col("__name").isNotNull().alias("known"))


def supervisor_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active direct reports per supervisor name, and whether the name is a current employee."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    return span_of_control(current_employees(feed))


def supervisor_links(employees: DataFrame) -> DataFrame:
    """Each employee's link: the one current employee whose full name is its supervisor.

    No link when the supervisor is NULL, matches nobody, or matches several.
    """
    names = (
        employees.groupBy(full_name().alias("__name"))
        .agg(F.count(F.lit(1)).alias("__n"), F.min("employee_id").alias("__boss"))
        .where(F.col("__n") == 1)
    )
    e = employees.select("employee_id", F.trim("supervisor").alias("__sup"))
    linked = e.join(names, e["__sup"] == names["__name"], "left")
    return linked.select(F.col("employee_id").alias("node"), F.col("__boss").alias("parent"))


def supervisor_chain_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth of each current employee's supervisor chain and its top, marking loops."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    tops = chain_tops(supervisor_links(current_employees(feed)))
    return tops.select(
        F.col("node").alias("employee_id"), "depth", F.col("top").alias("top_employee_id"), "in_cycle"
    )


# ---------------------------------------------------------------------------
# Rules, masking


def employee_rule_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines checked and broken per employee file and rule."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    return rule_tally(employee_lines(feed), "source_file", EMPLOYEE_RULES)


def masked_emails(landed: DataFrame, function_name: str) -> DataFrame:
    return landed.select("source_file", "ad_email", F.expr(f"{function_name}(ad_email)").alias("masked_email"))


def email_mask_suffix(spark: SparkSession, tables_dir: str, function_name: str = "default.mask_suffix") -> DataFrame:
    """E-mail addresses through the stored suffix-masking function."""
    (feed,) = _feeds(spark, tables_dir, "employee_feed")
    register_mask_suffix(spark, function_name)
    return masked_emails(feed, function_name)


# ---------------------------------------------------------------------------
# Data-quality profiles


def _profile(df: DataFrame, table: str, conversions: list[tuple[str, Column]]) -> DataFrame:
    aggs = []
    for i, (name, converted) in enumerate(conversions):
        failing = fails_to_convert(name, converted)
        aggs += [
            F.count(name).alias(f"n{i}"),
            F.count_if(failing).alias(f"f{i}"),
            F.min(F.when(failing, F.col(name).cast("string"))).alias(f"m{i}"),
        ]
    row = df.agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                 F.col(f"n{i}").cast("bigint").alias("non_null"), F.col(f"f{i}").cast("bigint").alias("failed"),
                 F.col(f"m{i}").alias("first_failure"))
        for i, (n, _) in enumerate(conversions)
    ]))
    return row.select(cells.alias("c")).select("c.*")


def cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    emp, tr, sv, kf, hf, pf = _feeds(
        spark, tables_dir, "employee_feed", "training_feed", "survey_feed", "kpi_fact", "hr_perf_fact", "provider_perf_fact"
    )
    parts = [
        _profile(emp, "employee_feed", [
            ("emp_id", to_int("emp_id")),
            ("start_date", parse_date("start_date", DAY_MON_YY)),
            ("exit_date", parse_date("exit_date", DAY_MON_YY)),
        ]),
        _profile(tr, "training_feed", [
            ("employee_id", to_int("employee_id")),
            ("training_date", parse_date("training_date", DAY_MON_YY)),
            ("training_duration_days", to_int("training_duration_days")),
            ("training_cost", to_decimal("training_cost", 10, 2)),
        ]),
        _profile(sv, "survey_feed", [
            ("employee_id", to_int("employee_id")),
            ("survey_date", iso_date("survey_date")),
            ("engagement_score", to_int("engagement_score")),
            ("satisfaction_score", to_int("satisfaction_score")),
            ("work_life_balance_score", to_int("work_life_balance_score")),
        ]),
        _profile(kf, "kpi_fact", [
            ("kpi_value", to_int("kpi_value")),
            ("dw_created_date", iso_date("dw_created_date")),
            ("dw_modified_date", iso_date("dw_modified_date")),
        ]),
        _profile(hf, "hr_perf_fact", [
            ("curr_qtr", to_decimal("curr_qtr", 22, 7)),
            ("ytd", to_decimal("ytd", 22, 7)),
            ("threshold_value", to_int("threshold_value")),
            ("order_seq", to_int("order_seq")),
        ]),
        _profile(pf, "provider_perf_fact", [
            ("curr_value", to_decimal("curr_value", 22, 2)),
            ("prior_value", to_decimal("prior_value", 22, 2)),
            ("threshold_value", to_int("threshold_value")),
            ("order_seq", to_int("order_seq")),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per converted raw column: non-NULL values and how many fail to convert."""
    return cast_failures(spark, tables_dir)


def repeated_lines(df: DataFrame, table: str) -> DataFrame:
    """Per file with exactly repeated lines: lines, distinct lines, repeats, most copies."""
    per_line = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_file = per_line.groupBy("source_file").agg(
        F.sum("__copies").alias("lines"), F.count(F.lit(1)).alias("distinct_lines"), F.max("__copies").alias("max_copies")
    )
    return per_file.where(F.col("lines") > F.col("distinct_lines")).select(
        F.lit(table).alias("table_name"),
        "source_file",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("distinct_lines").cast("bigint").alias("distinct_lines"),
        (F.col("lines") - F.col("distinct_lines")).cast("bigint").alias("repeated"),
        F.col("max_copies").cast("bigint").alias("max_copies"),
    )


def duplicate_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files of the four feeds that contain exactly repeated lines."""
    out = None
    for name in ("employee_feed", "training_feed", "survey_feed", "customer_drops"):
        part = repeated_lines(read_table(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out

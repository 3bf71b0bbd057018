"""Reports over the typed star schema: KPI trends, provider performance, key checks.

Fact tables are large and skewed (one KPI holds about a tenth of the KPI
rows; large providers have far more rows than small ones), so every report
aggregates with partial (map-side) aggregation before any shuffle. The date
and KPI dimensions have a fixed size and are broadcast; the provider
dimension grows with the data and is left to the planner (AQE turns the join
into a broadcast at run time only when the measured side is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.operators.changes import latest_by_key
from tierflow.operators.versions import attach_version, effective_ranges, version_as_of, version_gaps
from tierflow.plans.warehouse import calendar, typed
from tierflow.sources.files import read_table

# Default day for the provider versions report.
DEFAULT_AS_OF = "2025-06-30"


def _kpi_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = typed(spark, tables_dir, "fact_kpi").where(F.col("kpi_value").isNotNull())
    kpis = F.broadcast(read_table(spark, tables_dir, "kpi_dim").select("pk_kpi_id", "kpi_group", "kpi_name"))
    dates = calendar(typed(spark, tables_dir, "dim_date").select("pk_date_id", "full_date", "cal_year", "fiscal_year"))
    return facts.join(kpis, facts["fk_kpi_id"] == kpis["pk_kpi_id"]).join(dates, facts["fk_kpi_date_id"] == dates["pk_date_id"])


def kpi_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings, total and average KPI value per KPI and calendar month."""
    r = _kpi_readings(spark, tables_dir)
    return (
        r.groupBy(F.col("pk_kpi_id").alias("kpi_id"), "kpi_group", "kpi_name", "cal_year", F.month("full_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("readings"), F.sum("kpi_value").cast("bigint").alias("total_value"))
        .withColumn("avg_value", F.col("total_value") / F.col("readings"))
    )


def kpi_group_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and totals per KPI group and fiscal year, with group subtotals and a grand total."""
    r = _kpi_readings(spark, tables_dir)
    return (
        r.rollup("kpi_group", "fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("kpi_value").cast("bigint").alias("total_value"),
            F.grouping_id().alias("__g"),
        )
        .select("kpi_group", "fiscal_year", (F.col("__g") > 0).alias("is_subtotal"), "readings", "total_value")
    )


def kpi_latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest reading of every KPI, by reading date, then modified date and id."""
    facts = typed(spark, tables_dir, "fact_kpi").where(F.col("kpi_value").isNotNull())
    dates = calendar(typed(spark, tables_dir, "dim_date").select("pk_date_id", "full_date"))
    kpis = F.broadcast(read_table(spark, tables_dir, "kpi_dim").select("pk_kpi_id", "kpi_name"))
    dated = facts.join(dates, facts["fk_kpi_date_id"] == dates["pk_date_id"])
    joined = dated.join(kpis, dated["fk_kpi_id"] == kpis["pk_kpi_id"])
    latest = latest_by_key(joined, ["pk_kpi_id"], [
        F.col("full_date").desc(), F.col("dw_modified_date").desc_nulls_last(), F.col("source_integration_id").desc_nulls_last()
    ])
    return latest.select(
        F.col("pk_kpi_id").alias("kpi_id"), "kpi_name", F.col("full_date").alias("reading_date"), "kpi_value", "source_integration_id"
    )


def kpi_value_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each KPI's values (rank error about n / accuracy)."""
    facts = typed(spark, tables_dir, "fact_kpi").where(F.col("kpi_value").isNotNull())
    q = F.percentile_approx("kpi_value", [0.5, 0.9], accuracy)
    return facts.groupBy(F.col("fk_kpi_id").alias("kpi_id")).agg(F.count(F.lit(1)).alias("readings"), q.alias("__q")).select(
        "kpi_id", "readings", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90")
    )


def normalized_name(c: str) -> F.Column:
    """Name with white space trimmed and collapsed to single blanks, lower-cased."""
    collapsed = F.regexp_replace(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    return F.lower(collapsed)


def kpi_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI entries whose names are equal apart from case and white space."""
    kpis = read_table(spark, tables_dir, "kpi_dim")
    return (
        kpis.groupBy(normalized_name("kpi_name").alias("normalized_name"))
        .agg(F.sort_array(F.collect_list("pk_kpi_id")).alias("kpi_ids"), F.count(F.lit(1)).alias("entries"))
        .where(F.col("entries") >= 2)
    )


def hr_perf_by_fiscal_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HR measures summed per fiscal quarter and attribute."""
    facts = typed(spark, tables_dir, "fact_hr")
    dates = calendar(typed(spark, tables_dir, "dim_date").select("pk_date_id", "fiscal_year", "fiscal_quarter"))
    joined = facts.join(dates, facts["fk_date_id"] == dates["pk_date_id"])
    return joined.groupBy("fiscal_year", "fiscal_quarter", "attribute_group", "attribute").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("curr_qtr").cast("decimal(32,7)").alias("curr_qtr_total"),
        F.max("threshold_value").alias("max_threshold"),
    )


def provider_perf_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current against prior totals per provider, with the percentage change."""
    facts = typed(spark, tables_dir, "fact_provider").where(F.col("curr_value").isNotNull() & F.col("prior_value").isNotNull())
    agg = facts.groupBy(F.col("fk_service_provider_id").alias("provider_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("curr_value").cast("decimal(32,2)").alias("curr_total"),
        F.sum("prior_value").cast("decimal(32,2)").alias("prior_total"),
    )
    change = ((F.col("curr_total") - F.col("prior_total")) * 100).cast("double") / F.col("prior_total").cast("double")
    return agg.withColumn("change_pct", F.when(F.col("prior_total") != 0, change))


def provider_threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings below threshold per provider, with the worst shortfall."""
    facts = typed(spark, tables_dir, "fact_provider").where(F.col("curr_value").isNotNull() & F.col("threshold_value").isNotNull())
    breach = F.col("curr_value") < F.col("threshold_value")
    gap = (F.col("threshold_value") - F.col("curr_value")).cast("decimal(23,2)")
    return (
        facts.groupBy(F.col("fk_service_provider_id").alias("provider_id"))
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(breach).alias("breaches"), F.max(F.when(breach, gap)).alias("worst_gap"))
        .where(F.col("breaches") > 0)
    )


def top_providers_by_speciality(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k providers with the highest total current value in each speciality."""
    facts = typed(spark, tables_dir, "fact_provider").where(F.col("curr_value").isNotNull())
    per_provider = facts.groupBy("fk_service_provider_id").agg(F.sum("curr_value").cast("decimal(32,2)").alias("total_value"))
    dims = typed(spark, tables_dir, "dim_provider").select(
        "pk_service_provider_id", F.col("service_provider_speciality").alias("speciality"),
        F.col("service_provider_name").alias("provider_name"),
    )
    joined = per_provider.join(dims, per_provider["fk_service_provider_id"] == dims["pk_service_provider_id"])
    w = Window.partitionBy("speciality").orderBy(F.col("total_value").desc(), F.col("pk_service_provider_id").asc())
    ranked = joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("speciality", F.col("rank").cast("int").alias("rank"), F.col("pk_service_provider_id").alias("provider_id"),
                         "provider_name", "total_value")


# Readings are flagged when their z-score is beyond this many deviations, for
# providers with at least this many readings.
ANOMALY_Z = 3.0
ANOMALY_MIN_READINGS = 10


def provider_value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far (|z| > 3) from their provider's mean."""
    facts = typed(spark, tables_dir, "fact_provider").where(F.col("curr_value").isNotNull())
    stats = (
        facts.groupBy("fk_service_provider_id")
        .agg(F.count(F.lit(1)).alias("__n"), F.avg(F.col("curr_value").cast("double")).alias("mean_value"),
             F.stddev_pop(F.col("curr_value").cast("double")).alias("std_value"))
        .where((F.col("__n") >= ANOMALY_MIN_READINGS) & (F.col("std_value") != 0))
    )
    joined = facts.join(stats, "fk_service_provider_id")
    z = (F.col("curr_value").cast("double") - F.col("mean_value")) / F.col("std_value")
    return joined.withColumn("z", z).where(F.abs(F.col("z")) > ANOMALY_Z).select(
        F.col("fk_service_provider_id").alias("provider_id"), "fk_date_id", "curr_value", "mean_value", "std_value", "z"
    )


def provider_version_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each provider code's version in effect on `as_of`."""
    dims = typed(spark, tables_dir, "dim_provider")
    return version_as_of(dims, "service_provider_code", F.lit(as_of).cast("date"), "effective_start_date",
                         "effective_end_date", "record_cancelled_date", [F.col("pk_service_provider_id").desc()])


def provider_segment_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day ranges without overlaps of every provider code, each with its version in effect, to join facts by code and date."""
    ranges = effective_ranges(typed(spark, tables_dir, "dim_provider"), "service_provider_code", "pk_service_provider_id", "effective_start_date",
                              "effective_end_date", "record_cancelled_date", ["service_provider_speciality", "service_provider_rank_code"])
    return ranges.withColumnsRenamed({"service_provider_speciality": "speciality", "service_provider_rank_code": "rank_code"})


def provider_version_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps and gaps between consecutive versions of each provider code."""
    dims = typed(spark, tables_dir, "dim_provider")
    gaps = version_gaps(dims, "service_provider_code", "pk_service_provider_id", "effective_start_date", "effective_end_date")
    return gaps.select("service_provider_code", F.col("pk_service_provider_id").alias("version_id"), "previous_version_id",
                       "previous_end", "effective_start_date", "issue")


def provider_perf_with_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider reading with the speciality and rank of the version in effect on its date."""
    facts = typed(spark, tables_dir, "fact_provider")
    dates = calendar(typed(spark, tables_dir, "dim_date").select("pk_date_id", F.col("full_date").alias("reading_date")))
    dims = typed(spark, tables_dir, "dim_provider")
    codes = dims.select(F.col("pk_service_provider_id").alias("__pid"), "service_provider_code")
    f = (
        facts.select("fk_service_provider_id", "fk_date_id", "curr_value")
        .join(dates, F.col("fk_date_id") == dates["pk_date_id"], "left").drop("pk_date_id")
    )
    f = f.join(codes, f["fk_service_provider_id"] == codes["__pid"], "left").drop("__pid")
    versions = dims.select(
        "service_provider_code", "effective_start_date", "effective_end_date", "record_cancelled_date",
        F.col("pk_service_provider_id").alias("version_id"), F.col("service_provider_speciality").alias("speciality"),
        F.col("service_provider_rank_code").alias("rank_code"),
    )
    out = attach_version(
        f, "service_provider_code", "reading_date", versions, "service_provider_code", "effective_start_date",
        "effective_end_date", "record_cancelled_date", ["version_id"], ["speciality", "rank_code"],
    )
    return out.select(
        F.col("fk_service_provider_id").alias("provider_id"), "fk_date_id", "reading_date", "curr_value",
        "service_provider_code", "version_id", "speciality", "rank_code",
    )


def _orphans(fact: DataFrame, fact_name: str, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    per_key = fact.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__n"))
    known = dim.select(F.col(dim_key).alias("__d")).distinct()
    flagged = per_key.join(known, per_key["__k"] == known["__d"], "left")
    unmatched = F.col("__d").isNull()
    return flagged.agg(
        F.sum("__n").alias("total_rows"),
        F.sum(F.when(unmatched, F.col("__n"))).alias("orphan_rows"),
        F.count(F.when(unmatched, F.col("__k"))).alias("orphan_keys"),
    ).select(
        F.lit(f"{fact_name}.{key}").alias("fact_column"),
        F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.col("orphan_keys").cast("bigint").alias("orphan_keys"),
    )


def fact_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact foreign key: rows whose key is NULL or matches no dimension row."""
    kf, hf, pf = (read_table(spark, tables_dir, n) for n in ("kpi_fact", "hr_perf_fact", "provider_perf_fact"))
    kd, dd, pd_ = (read_table(spark, tables_dir, n) for n in ("kpi_dim", "date_dim", "provider_dim"))
    parts = [
        _orphans(kf, "kpi_fact", "fk_kpi_id", kd, "pk_kpi_id"),
        _orphans(kf, "kpi_fact", "fk_kpi_date_id", dd, "pk_date_id"),
        _orphans(hf, "hr_perf_fact", "fk_date_id", dd, "pk_date_id"),
        _orphans(pf, "provider_perf_fact", "fk_date_id", dd, "pk_date_id"),
        _orphans(pf, "provider_perf_fact", "fk_service_provider_id", pd_, "pk_service_provider_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Warehouse loads: dimension and fact extracts to bronze, silver and gold tiers.

Every load runs the same three steps against a relational target: bronze is
replaced by the raw extract, silver by the typed rows read back from bronze,
and gold by a copy of silver. Targets are JDBC databases or catalog tables
(`tierflow.sources.jdbc`). The typing of each extract is a column-to-converter
map applied in one projection.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.cleaning import DAY_MONTH_YY, iso_date, parse_date, to_decimal, to_int
from tierflow.operators.conform import Converter, conform_types
from tierflow.sources.files import read_table
from tierflow.sources.jdbc import CatalogTarget
from tierflow.sources.tables import Warehouse


def _dec(p: int, s: int) -> Converter:
    return lambda c: to_decimal(c, p, s)


def _modified_date(c: Column) -> Column:
    return parse_date(c, DAY_MONTH_YY)


DATE_DIM_TYPES: Mapping[str, Converter] = {
    c: to_int for c in [
        "pk_date_id", "day", "day_of_year", "week_of_month", "week_of_year", "cal_quarter", "cal_year",
        "fiscal_month", "fiscal_quarter", "fiscal_week", "fiscal_year", "yearmonthno",
    ]
}

# The KPI dimension keeps exactly these columns, in this order.
KPI_DIM_COLUMNS = ["pk_kpi_id", "kpi_group", "kpi_name", "kpi_sequence", "source_identifier_key", "dw_created_date", "dw_modified_date"]
KPI_DIM_TYPES: Mapping[str, Converter] = {"dw_modified_date": _modified_date}

PROVIDER_DIM_TYPES: Mapping[str, Converter] = {
    **{c: to_int for c in [
        "pk_service_provider_id", "service_provider_rank", "mcrdcrno", "record_created_by",
        "record_modified_by", "record_cancelled_by",
    ]},
    **{c: iso_date for c in [
        "record_created_date", "record_modified_date", "record_cancelled_date", "effective_start_date",
        "effective_end_date", "dw_created_date", "dw_modified_date",
    ]},
}

HR_FACT_TYPES: Mapping[str, Converter] = {
    "fk_date_id": to_int, "threshold_value": to_int, "order_seq": to_int,
    "curr_qtr": _dec(22, 7), "ytd": _dec(22, 7),
}

KPI_FACT_COLUMNS = ["fk_kpi_id", "fk_kpi_date_id", "kpi_value", "source_integration_id", "dw_created_date", "dw_modified_date"]
KPI_FACT_TYPES: Mapping[str, Converter] = {
    "fk_kpi_id": to_int, "fk_kpi_date_id": to_int, "kpi_value": to_int,
    "dw_created_date": iso_date, "dw_modified_date": iso_date,
}

PROVIDER_FACT_TYPES: Mapping[str, Converter] = {
    "fk_service_provider_id": to_int, "fk_date_id": to_int, "threshold_value": to_int, "order_seq": to_int,
    "curr_value": _dec(22, 2), "prior_value": _dec(22, 2),
}


@dataclass(frozen=True)
class LoadSpec:
    """How one extract is typed: optional column list, then converters."""

    name: str
    extract: str
    types: Mapping[str, Converter]
    columns: tuple[str, ...] | None = None
    key: str | None = None  # rows with equal keys are copies, of which one is kept

    def typed(self, df: DataFrame) -> DataFrame:
        if self.columns:
            df = df.select(*self.columns)
        if self.key:
            df = df.dropDuplicates([self.key])
        return conform_types(df, self.types)


LOADS = {
    "dim_date": LoadSpec("dim_date", "date_dim", DATE_DIM_TYPES),
    "dim_kpi": LoadSpec("dim_kpi", "kpi_dim", KPI_DIM_TYPES, tuple(KPI_DIM_COLUMNS)),
    "dim_provider": LoadSpec("dim_provider", "provider_dim", PROVIDER_DIM_TYPES),
    "fact_hr": LoadSpec("fact_hr", "hr_perf_fact", HR_FACT_TYPES),
    "fact_kpi": LoadSpec("fact_kpi", "kpi_fact", KPI_FACT_TYPES, tuple(KPI_FACT_COLUMNS)),
    "fact_provider": LoadSpec("fact_provider", "provider_perf_fact", PROVIDER_FACT_TYPES),
}

TIERS = ("bronze", "silver", "gold")


def tiered_load(target, spec: LoadSpec, extract: DataFrame) -> DataFrame:
    """Replace the bronze, silver and gold tables of one extract; return gold."""
    target.replace(f"{spec.name}_bronze", extract, "bronze")
    target.replace(f"{spec.name}_silver", spec.typed(target.read(f"{spec.name}_bronze")), "silver")
    target.replace(f"{spec.name}_gold", target.read(f"{spec.name}_silver"), "gold")
    return target.read(f"{spec.name}_gold")


def load_extract(spark: SparkSession, tables_dir: str, load: str, target=None) -> DataFrame:
    """Run one named load from a folder of extracts into `target` (a fresh warehouse by default)."""
    spec = LOADS[load]
    target = target or CatalogTarget(Warehouse.fresh(spark, "dw"))
    return tiered_load(target, spec, read_table(spark, tables_dir, spec.extract))


def dim_date_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension through three tiers, twelve calendar and fiscal columns as int."""
    return load_extract(spark, tables_dir, "dim_date")


def dim_kpi_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI dimension through three tiers: seven columns, modified date parsed."""
    return load_extract(spark, tables_dir, "dim_kpi")


def dim_provider_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider dimension through three tiers, every version kept."""
    return load_extract(spark, tables_dir, "dim_provider")


def fact_hr_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HR performance facts through three tiers, decimal(22,7) measures."""
    return load_extract(spark, tables_dir, "fact_hr")


def fact_kpi_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI facts through three tiers, KPI value truncated to int."""
    return load_extract(spark, tables_dir, "fact_kpi")


def kpi_fact_dedup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI facts through three tiers, keeping one row per source id, since rows with equal ids are copies."""
    spec = LoadSpec("fact_kpi", "kpi_fact", KPI_FACT_TYPES, tuple(KPI_FACT_COLUMNS), key="source_integration_id")
    return tiered_load(CatalogTarget(Warehouse.fresh(spark, "dw")), spec, read_table(spark, tables_dir, spec.extract))


def fact_provider_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider performance facts through three tiers, decimal(22,2) measures."""
    return load_extract(spark, tables_dir, "fact_provider")


def run_all_loads(spark: SparkSession, tables_dir: str, target, parallel: int = 3) -> None:
    """Run the six loads into one target; independent loads run as concurrent Spark jobs.

    The loads share no table, so running them from a few threads lets small
    dimension loads use the cores a large fact load leaves idle. Any failure
    is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(load_extract, spark, tables_dir, load, target) for load in LOADS]
        for f in futures:
            f.result()


def tier_row_counts(spark: SparkSession, tables_dir: str, target=None) -> DataFrame:
    """Run all six loads, then count the rows of each of the 18 tier tables."""
    target = target or CatalogTarget(Warehouse.fresh(spark, "dw"))
    run_all_loads(spark, tables_dir, target)
    counts = None
    for load in LOADS:
        for tier in TIERS:
            part = target.read(f"{load}_{tier}").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(load).alias("table_name"), F.lit(tier).alias("tier"), "row_count"
            )
            counts = part if counts is None else counts.unionByName(part)
    return counts


# ---------------------------------------------------------------------------
# Typed views of the extracts, for reports.


def typed(spark: SparkSession, tables_dir: str, load: str) -> DataFrame:
    spec = LOADS[load]
    return spec.typed(read_table(spark, tables_dir, spec.extract))


def calendar(dates: DataFrame) -> DataFrame:
    """The date dimension, a fixed-size table (one row per day), marked for broadcast."""
    return F.broadcast(dates)

"""Relational sinks for the tiered warehouse loads.

A target replaces a named table with a frame's rows and schema and reads a
table back. `JdbcTarget` talks to a relational database through Spark's JDBC
source; `CatalogTarget` keeps the tiers as tables of a `Warehouse`. The
connection properties are passed to Spark as they are and never printed, so
credentials stay in the caller's configuration.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tierflow.sources.tables import Warehouse


@dataclass(frozen=True)
class JdbcPartitioning:
    """Split a read on a numeric column into parallel range queries."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int


@dataclass
class JdbcTarget:
    """Tables of a relational database reached over JDBC."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10000
    fetch_size: int = 10000
    partitioning: Mapping[str, JdbcPartitioning] = field(default_factory=dict)

    def __repr__(self) -> str:
        return "JdbcTarget(<connection hidden>)"

    def replace(self, table: str, df: DataFrame, tier: str | None = None, comment: str | None = None) -> None:
        props = dict(self.properties)
        props["batchsize"] = str(self.batch_size)
        df.write.jdbc(self.url, table, mode="overwrite", properties=props)

    def read(self, table: str) -> DataFrame:
        props = dict(self.properties)
        props["fetchsize"] = str(self.fetch_size)
        part = self.partitioning.get(table)
        if part is None:
            return self.spark.read.jdbc(self.url, table, properties=props)
        return self.spark.read.jdbc(
            self.url, table, column=part.column, lowerBound=part.lower_bound, upperBound=part.upper_bound,
            numPartitions=part.num_partitions, properties=props,
        )


@dataclass
class CatalogTarget:
    """Tiers kept as Parquet tables of a warehouse database."""

    warehouse: Warehouse

    def replace(self, table: str, df: DataFrame, tier: str | None = None, comment: str | None = None) -> None:
        self.warehouse.replace(table, df, tier, comment)

    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partitioning: JdbcPartitioning | None = None) -> DataFrame:
    """Read a whole remote table, in parallel ranges when a partitioning is given."""
    target = JdbcTarget(spark, url, properties, partitioning={table: partitioning} if partitioning else {})
    return target.read(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Replace a remote table, schema and rows, with `df`."""
    JdbcTarget(df.sparkSession, url, properties).replace(table, df)

"""Stored tables for the bronze, silver and gold tiers.

A `Warehouse` is a catalog database whose tables live under one shared folder.
That folder comes from the caller or from the session's `spark.checkpoint.dir`,
the folder a cluster shares between executors. Tables are Parquet and come
in two layouts, both safe to rewrite after a failure:

* append tables keep one sub-folder per load batch (`batch-<id>`); writing a
  batch overwrites only its own folder, so replaying a batch never doubles
  rows. The catalog entry reads every batch folder.
  A batch can also be stored once for all (`append_once`): its folder then appears
  complete and never changes, so that other streams can read the table.
* snapshot tables are replaced whole: each version is written to a new
  sub-folder (`v-<id>`) and the catalog entry is then pointed at it, so
  readers never see a half-written table and the old version stays readable
  while the new one is computed from it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIER_PROPERTY = "quality"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the session's checkpoint folder.

    On a local master with no checkpoint folder set, a fresh folder is taken
    and set as the checkpoint folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tierflow-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and stored in the shared checkpoint folder, with its lineage cut.

    Later steps read the stored rows, so a lost executor never recomputes the
    plan before it and every branch that uses `df` sees the same rows.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _same_columns(a: StructType, b: StructType) -> bool:
    """Same column names and types, nullability aside."""
    return [(f.name.lower(), f.dataType.simpleString()) for f in a] == [(f.name.lower(), f.dataType.simpleString()) for f in b]


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


class Warehouse:
    """A catalog database with its tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote(self.root)}/_db'")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> Warehouse:
        """A new, empty warehouse under the shared folder."""
        token = uuid.uuid4().hex[:12]
        return cls(spark, f"{shared_root(spark)}/tierflow/{name}-{token}", f"{name}_{token}")

    # -- names and paths -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        if not self.is_view(table):
            self.spark.catalog.refreshTable(self.name(table))
        return self.spark.read.table(self.name(table))

    # -- metadata ----------------------------------------------------------
    def is_view(self, table: str) -> bool:
        return self.spark.catalog.getTable(f"{self.database}.{table}").tableType == "VIEW"

    def describe(self, table: str, tier: str | None = None, comment: str | None = None,
                 properties: Mapping[str, str] | None = None) -> None:
        """Set the tier property, a comment and other properties on a table or view."""
        props = dict(properties or {})
        if tier:
            props[TIER_PROPERTY] = tier
        if comment is not None:
            props["comment"] = comment
        if props:
            body = ", ".join(f"'{_quote(k)}' = '{_quote(v)}'" for k, v in props.items())
            kind = "VIEW" if self.is_view(table) else "TABLE"
            self.spark.sql(f"ALTER {kind} {self.name(table)} SET TBLPROPERTIES ({body})")

    def publish_view(self, view: str, sql: str, tier: str | None = None, comment: str | None = None) -> None:
        """Create or replace a stored view over this warehouse's tables, with tier and comment."""
        parts = []
        if comment is not None:
            parts.append(f"COMMENT '{_quote(comment)}'")
        if tier:
            parts.append(f"TBLPROPERTIES ('{TIER_PROPERTY}' = '{_quote(tier)}')")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} {' '.join(parts)} AS {sql}")

    def comment(self, table: str) -> str | None:
        return self.spark.catalog.getTable(f"{self.database}.{table}").description

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def _register(self, table: str, schema: StructType, location: str, recursive: bool) -> None:
        if self.exists(table):
            return
        options = {"recursiveFileLookup": "true"} if recursive else {}
        self.spark.catalog.createTable(
            f"{self.database}.{table}", path=location, source="parquet", schema=schema, **options
        )

    # -- append tables -----------------------------------------------------
    def write_batch(self, table: str, df: DataFrame, batch_id: int, tier: str | None = None,
                    comment: str | None = None) -> None:
        """Write one batch of an append table; rewriting the same batch id replaces it."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch-{batch_id:010d}")
        if not self.exists(table):
            self._register(table, df.schema, self.path(table), recursive=True)
            self.describe(table, tier, comment)
        self.spark.catalog.refreshTable(self.name(table))

    def append_once(self, table: str, df: DataFrame, batch_id: int, tier: str | None = None, comment: str | None = None) -> None:
        """Store one batch of an append table for good; a batch that is stored already is left as it is.

        The rows are written beside the table and moved into it as one folder, so
        a stream that reads the table never meets a part of a batch.
        """
        fs, target = _fs(self.spark, f"{self.path(table)}/batch-{batch_id:010d}")
        if not fs.exists(target):
            written = f"{self.root}/_written/{table}-{batch_id:010d}-{uuid.uuid4().hex}"
            df.write.parquet(written)
            fs.mkdirs(target.getParent())
            if not fs.rename(_fs(self.spark, written)[1], target):
                raise OSError(f"could not move {written} to {target}")
        if not self.exists(table):
            self._register(table, df.schema, self.path(table), recursive=True)
            self.describe(table, tier, comment)
        self.spark.catalog.refreshTable(self.name(table))

    def set_aside(self, df: DataFrame, name: str) -> DataFrame:
        """`df` computed once and stored beside the tables, in compressed columns, for several later steps."""
        written = f"{self.root}/_written/{name}-{uuid.uuid4().hex}"
        df.write.parquet(written)
        return self.spark.read.schema(df.schema).parquet(written)

    def stream(self, table: str) -> DataFrame:
        """The rows of an append table as a stream, each batch folder's files read once however old they are."""
        schema = self.spark.table(self.name(table)).schema
        return self.spark.readStream.schema(schema).options(recursiveFileLookup="true", maxFileAge="36500d").parquet(self.path(table))

    def create_empty(self, table: str, schema: StructType, tier: str | None = None,
                     comment: str | None = None, snapshot: bool = False) -> None:
        """Create a table with declared columns and no rows if it does not exist."""
        if self.exists(table):
            return
        location = f"{self.path(table)}/v-empty" if snapshot else self.path(table)
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(location)
        self._register(table, schema, location, recursive=not snapshot)
        self.describe(table, tier, comment)

    # -- snapshot tables ---------------------------------------------------
    def snapshots(self, table: str) -> list[int]:
        """Versions of a snapshot table whose write completed, ascending."""
        fs, p = _fs(self.spark, self.path(table))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith("v-") and n[2:].isdigit():
                done = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if fs.exists(done):
                    out.append(int(n[2:]))
        return sorted(out)

    def snapshot_path(self, table: str, version: int) -> str:
        return f"{self.path(table)}/v-{version:010d}"

    def read_snapshot_before(self, table: str, version: int) -> DataFrame | None:
        """The latest completed version older than `version`, or None."""
        older = [v for v in self.snapshots(table) if v < version]
        if not older:
            return None
        return self.spark.read.parquet(self.snapshot_path(table, older[-1]))

    def write_snapshot(self, table: str, df: DataFrame, version: int, tier: str | None = None,
                       comment: str | None = None) -> None:
        """Write version `version` of a snapshot table and point the catalog at it."""
        location = self.snapshot_path(table, version)
        df.write.mode("overwrite").parquet(location)
        self.point(table, location, df.schema, tier, comment)

    def point(self, table: str, location: str, schema: StructType, tier: str | None = None,
              comment: str | None = None, recursive: bool = False) -> None:
        """Register `table` over `location`, or move its catalog entry there.

        When the new version has other columns, the entry is registered again
        with the new schema and the same comment and properties; the files of
        older versions stay where they are.
        """
        if self.exists(table) and not _same_columns(self.spark.table(self.name(table)).schema, schema):
            kept_comment = self.comment(table)
            kept = {k: v for k, v in self.properties(table).items() if not k.startswith(("transient", "spark."))}
            self.spark.sql(f"DROP TABLE {self.name(table)}")
            self._register(table, schema, location, recursive=recursive)
            self.describe(table, comment=kept_comment, properties=kept)
        elif not self.exists(table):
            self._register(table, schema, location, recursive=recursive)
            self.describe(table, tier, comment)
        else:
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{_quote(location)}'")
        self.spark.catalog.refreshTable(self.name(table))

    def replace(self, table: str, df: DataFrame, tier: str | None = None, comment: str | None = None) -> None:
        """Replace a table's rows and schema with `df` (a new snapshot version)."""
        versions = self.snapshots(table)
        self.write_snapshot(table, df, (versions[-1] + 1) if versions else 1, tier, comment)
        if self.exists(table):
            self.spark.catalog.refreshTable(self.name(table))

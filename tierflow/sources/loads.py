"""Load-once file ingestion into append tables, with schema growth.

`load_new_files` appends every file of a landing folder to a table exactly
once, however often it runs:

1. the folder is listed (a `binaryFile` scan that reads metadata only) and
   files already recorded as loaded are removed with a left-anti join;
2. the new file list is recorded as a pending batch before any data is
   written;
3. the batch's rows are written to the batch's own folder (overwrite), so a
   retry rewrites rather than doubles;
4. the batch is recorded as committed.

A run that finds a pending batch with no commit first finishes that batch
with the same files, so a crash between the append and the record neither
loses nor doubles a file. A file is known by its path: a changed file under
a loaded path is not loaded again.

CSV files are read by header name in any case, never by position: files are grouped by
their header and each group is read with its own column list. With
`merge_schema`, columns not yet in the table are added (in first-seen order)
and existing columns keep their type; a value that does not fit its column's
type fails the load before anything is written.
"""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tierflow.sources.files import CSV_OPTIONS, file_name, read_first_lines, text_schema
from tierflow.sources.tables import Warehouse


class LoadFailed(RuntimeError):
    """A file's value does not fit its column's type; nothing was written."""


@dataclass(frozen=True)
class LoadReport:
    batch_id: int | None
    files: tuple[str, ...]
    rows_added: int


def _log_path(wh: Warehouse, table: str, kind: str) -> str:
    return f"{wh.path(table)}_load_log/{kind}"


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    from tierflow.sources.tables import _fs

    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def loaded_files(wh: Warehouse, table: str) -> DataFrame:
    """Files recorded as loaded into `table`, with their batch id."""
    spark = wh.spark
    committed = _read_log(spark, _log_path(wh, table, "committed"))
    if committed is None:
        return spark.createDataFrame([], "path string, batch_id long")
    return committed


def _pending(wh: Warehouse, table: str) -> tuple[int, list[str]] | None:
    spark = wh.spark
    pending = _read_log(spark, _log_path(wh, table, "pending"))
    if pending is None:
        return None
    committed = loaded_files(wh, table).select("batch_id").distinct()
    open_batches = pending.join(committed, "batch_id", "left_anti")
    rows = open_batches.orderBy("batch_id", "path").collect()
    if not rows:
        return None
    first = rows[0]["batch_id"]
    return first, [r["path"] for r in rows if r["batch_id"] == first]


def _record(wh: Warehouse, table: str, kind: str, batch_id: int, paths: Sequence[str]) -> None:
    rows = [(p, batch_id) for p in paths]
    wh.spark.createDataFrame(rows, "path string, batch_id long").coalesce(1).write.mode("overwrite").parquet(
        f"{_log_path(wh, table, kind)}/batch-{batch_id:010d}"
    )


def list_landed(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Paths of the files under `path`, listed by a metadata-only scan."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")


def new_files(wh: Warehouse, table: str, landing: str, glob: str = "*") -> list[str]:
    """Landed files not yet recorded as loaded into `table`, in name order."""
    landed = list_landed(wh.spark, landing, glob)
    done = loaded_files(wh, table).select("path")
    return [r["path"] for r in landed.join(done, "path", "left_anti").orderBy("path").collect()]


def _header_groups(spark: SparkSession, paths: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    groups: dict[tuple[str, ...], list[str]] = {}
    for p, line in zip(paths, read_first_lines(spark, paths)):
        header = tuple(next(csv.reader([line])))
        groups.setdefault(header, []).append(p)
    return groups


def _typed(name: str, dtype: DataType) -> Column:
    return F.col(name).try_cast(dtype) if not isinstance(dtype, StringType) else F.col(name)


def read_csv_by_header(spark: SparkSession, paths: Sequence[str], types: Mapping[str, DataType]) -> list[tuple[list[str], DataFrame]]:
    """Read CSV files grouped by header; each group as (columns, text frame with source_file)."""
    out = []
    for header, files in _header_groups(spark, paths).items():
        cols = list(header)
        df = spark.read.options(**CSV_OPTIONS).schema(text_schema(cols)).csv(list(files))
        df = df.select(file_name(F.col("_metadata.file_path")).alias("source_file"), *cols)
        out.append((cols, df))
    return out


def load_new_files(
    wh: Warehouse,
    table: str,
    landing: str,
    types: Mapping[str, DataType],
    merge_schema: bool = False,
    columns: Sequence[str] | None = None,
    tier: str | None = "bronze",
    comment: str | None = None,
    glob: str = "*",
) -> LoadReport:
    """Append the files of `landing` not loaded before; return what was added.

    `types` declares the type of each known column. Without `merge_schema`
    the table has the declared `columns` (default: `source_file` then the
    declared columns) and values that do not fit become NULL. With it, the
    table starts with no columns and grows with each new header.
    """
    spark = wh.spark
    resumed = _pending(wh, table)
    if resumed is not None:
        batch_id, paths = resumed
    else:
        paths = new_files(wh, table, landing, glob)
        if not paths:
            return LoadReport(None, (), 0)
        batch_id = None

    groups = read_csv_by_header(spark, paths, types)
    if merge_schema:
        target = _grown_schema(wh, table, groups, types)
        _check_fit(groups, target)
    else:
        names = list(columns) if columns else ["source_file", *types]
        target = StructType([StructField(n, types.get(n, StringType()), True) for n in names])
    parts = []
    for cols, df in groups:
        present = {c.lower() for c in cols} | {"source_file"}
        parts.append(df.select(*[
            (_typed(f.name, f.dataType) if f.name.lower() in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]))
    batch = parts[0]
    for p in parts[1:]:
        batch = batch.unionByName(p)

    if batch_id is None:
        done = loaded_files(wh, table).agg(F.max("batch_id")).first()[0]
        pend = _read_log(spark, _log_path(wh, table, "pending"))
        last_pending = pend.agg(F.max("batch_id")).first()[0] if pend is not None else None
        batch_id = max(x for x in (done, last_pending, 0) if x is not None) + 1
        _record(wh, table, "pending", batch_id, paths)
    if merge_schema and wh.exists(table):
        _add_columns(wh, table, target)
    wh.write_batch(table, batch, batch_id, tier, comment)
    _record(wh, table, "committed", batch_id, paths)
    # Counted from the written batch folder (Parquet row counts come from file footers).
    added = spark.read.parquet(f"{wh.path(table)}/batch-{batch_id:010d}").count()
    return LoadReport(batch_id, tuple(paths), added)


def _grown_schema(wh: Warehouse, table: str, groups, types: Mapping[str, DataType]) -> StructType:
    fields = list(wh.read(table).schema.fields) if wh.exists(table) else []
    known = {name.lower(): dtype for name, dtype in types.items()}
    seen = {f.name.lower() for f in fields}
    if "source_file" not in seen:
        fields.insert(0, StructField("source_file", StringType(), True))
        seen.add("source_file")
    for cols, _ in groups:
        for c in cols:
            if c.lower() not in seen:
                fields.append(StructField(c, known.get(c.lower(), StringType()), True))
                seen.add(c.lower())
    return StructType(fields)


def _check_fit(groups: Sequence[tuple[list[str], DataFrame]], target: StructType) -> None:
    """Fail if a value of any group does not fit its column's type; all groups are read side by side."""
    typed = [f for f in target.fields if not isinstance(f.dataType, StringType)]
    if not typed:
        return
    counts = []
    for cols, df in groups:
        present = {c.lower() for c in cols}
        counts.append(df.select(*[
            ((F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()) if f.name.lower() in present else F.lit(False)).alias(f.name)
            for f in typed
        ]).agg(*[F.count_if(f.name).alias(f.name) for f in typed]))
    rows = reduce(DataFrame.unionByName, counts).collect()
    bad = {f.name: n for f in typed if (n := sum(r[f.name] for r in rows))}
    if bad:
        raise LoadFailed(f"values that do not fit their column type: {bad}")


def _add_columns(wh: Warehouse, table: str, target: StructType) -> None:
    current = {f.name.lower() for f in wh.read(table).schema.fields}
    new = [f for f in target.fields if f.name.lower() not in current]
    if new:
        body = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} ADD COLUMNS ({body})")

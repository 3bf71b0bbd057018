"""File sources: extract tables, landed CSV files and file listings.

A *landing* folder receives CSV files with a header. Reading it yields one row
per data line with the file's base name (`source_file`) and its arrival time
(`arrived_at`), under the normalized names of its headers. Files may lie in
subfolders, one per delivery, so that a name can arrive more than once. Arrival
comes from an optional arrival log, a table of (`delivery`, `source_file`,
`arrived_at`) kept by whatever delivers the files (`delivery` is the subfolder's
name), or else from the file's modification time.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.operators.conform import normalize_headers
from tierflow.sources.tables import checkpointed


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet extract `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_schema(columns: Sequence[str]) -> StructType:
    """A schema of nullable text columns, as a header-only CSV read gives."""
    return StructType([StructField(c, StringType(), True) for c in columns])


# Options for CSV files with a header and standard double-quote quoting; values
# may span lines. With enforceSchema off, a file whose header does not match
# the expected columns (names or order, case ignored) fails the read instead
# of binding values by position.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unfit_line",
}
READERS = 16  # files whose first lines are read at the same time
# In a typed read, the whole line where a value does not fit its column's type.
UNFIT_LINE = StructField("unfit_line", StringType(), True)


def _decoded(name: Column) -> Column:
    # This runs for every line, and most names hold nothing to decode.
    return F.when(name.contains("%"), F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))).otherwise(name)


def file_name(path: Column) -> Column:
    """Base name of a file URI, percent-decoding included; a plus sign stands for itself."""
    return _decoded(F.substring_index(path, "/", -1))


def with_file_lineage(df: DataFrame, arrivals: DataFrame | None = None) -> DataFrame:
    """`df` under normalized column names, with `source_file` and `arrived_at` in front.

    `df` must expose the hidden `_metadata` column of a file source.
    """
    path = F.col("_metadata.file_path")
    lined = normalize_headers(df.select(
        file_name(path).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        _decoded(F.substring_index(F.substring_index(path, "/", -2), "/", 1)).alias("delivery"),
        *[F.col(f"`{c}`") for c in df.columns],
    ))
    columns = [c for c in lined.columns if c not in ("source_file", "arrived_at", "delivery")]
    if arrivals is None:
        return lined.drop("delivery")
    # Reduced and stored once, so a stream's micro-batches join a small stored
    # table instead of reducing the log again each time. It has one row per file, as
    # the file listing does, so it goes to every task and no line has to move.
    log = checkpointed(
        arrivals.groupBy(F.col("delivery").alias("__delivery"), F.col("source_file").alias("__file")).agg(F.max("arrived_at").alias("__arrived"))
    )
    joined = lined.join(F.broadcast(log), (F.col("delivery") == F.col("__delivery")) & (F.col("source_file") == F.col("__file")), "left")
    return joined.select("source_file", F.coalesce("__arrived", "arrived_at").alias("arrived_at"), *columns)


def read_csv_inferred(spark: SparkSession, path: str | Sequence[str], samplingRatio: float = 1.0) -> DataFrame:
    """CSV files with a header, column types inferred from the values (one extra pass)."""
    return spark.read.csv(path, header=True, inferSchema=True, samplingRatio=samplingRatio, multiLine=True, escape='"', recursiveFileLookup=True)


def inferred_schema(spark: SparkSession, path: str, samplingRatio: float = 1.0) -> StructType:
    """Column types inferred from the files landed so far, for a typed file stream.

    A stream needs its schema up front; infer it once from the landed files and
    keep it, so later files are read with the same types.
    """
    return read_csv_inferred(spark, path, samplingRatio).schema


def read_landed_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    headers: Sequence[str],
    arrivals: DataFrame | None = None,
) -> DataFrame:
    """Batch read of every CSV file under `path` as landed lines of text."""
    reader = spark.read.options(**CSV_OPTIONS, recursiveFileLookup="true").schema(text_schema(headers))
    return with_file_lineage(reader.csv(list(path) if not isinstance(path, str) else path), arrivals)


def stream_landed_csv(
    spark: SparkSession,
    path: str,
    headers: Sequence[str],
    arrivals: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Streaming read of CSV files as they land under `path`, as landed lines.

    Every value is text unless `schema` gives types for the headers.
    Each file is read once per checkpoint. `maxFileAge` is opened wide so files
    delivered late, with old modification times, are still picked up.
    """
    options = CSV_OPTIONS | {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
    reader = spark.readStream.options(**options).schema(schema or text_schema(headers))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_file_lineage(reader.csv(path), arrivals)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """The files under `path`, subfolders included, by name and then by folder.

    A listing of file metadata only, through the cluster's file system.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    out = []
    while found.hasNext():
        file = found.next().getPath()
        if not file.getName().startswith((".", "_")):
            out.append((file.getName(), file.toString()))
    return [path for _, path in sorted(out)]


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """The first line of each text file (a CSV file's header), many files at a time, read through the file system."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    # Looked up once: each part of a class name asked of the JVM costs a call.
    to_path, decode, buffer = jvm.org.apache.hadoop.fs.Path, jvm.java.io.InputStreamReader, jvm.java.io.BufferedReader

    def first_line(path: str) -> str:
        p = to_path(path)
        stream = p.getFileSystem(conf).open(p)
        try:
            return (buffer(decode(stream, "UTF-8")).readLine() or "").lstrip("\ufeff")
        finally:
            stream.close()

    with ThreadPoolExecutor(READERS) as pool:
        return list(pool.map(first_line, paths))

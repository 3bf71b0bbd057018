"""Customer table maintenance: load-once bronze, insert-only silver, clones and checks.

Customer files land in a folder over time, a later file may repeat a
customer with changed values, and later files carry two extra columns. The
jobs keep a bronze table of every landed line (each file loaded once, by
header name) and a silver table that only ever gains customers it has not
seen, the insert-only merge of the source system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructField, StructType

from tierflow.functions.text import address_form, fold, sorted_tokens, sounds_like
from tierflow.operators.changes import insert_new, latest_by_key, text_desc
from tierflow.operators.graphs import connected_components
from tierflow.operators.quality import check_report, geo_outliers
from tierflow.sources.files import read_table
from tierflow.sources.loads import LoadReport, load_new_files, loaded_files
from tierflow.sources.tables import Warehouse

# Declared customer columns and their types, in table order.
CUSTOMER_TYPES: dict[str, DataType] = {
    "customer_id": IntegerType(),
    "tax_id": DoubleType(),
    "tax_code": StringType(),
    "customer_name": StringType(),
    "state": StringType(),
    "city": StringType(),
    "postcode": StringType(),
    "street": StringType(),
    "number": StringType(),
    "unit": StringType(),
    "region": StringType(),
    "district": StringType(),
    "lon": DoubleType(),
    "lat": DoubleType(),
    "ship_to_address": StringType(),
    "valid_from": IntegerType(),
    "valid_to": DoubleType(),
    "units_purchased": DoubleType(),
    "loyalty_segment": IntegerType(),
}
CUSTOMER_COLUMNS = list(CUSTOMER_TYPES)
BRONZE_COLUMNS = ["source_file", *CUSTOMER_COLUMNS]
SILVER_SCHEMA = StructType([StructField(c, t, True) for c, t in CUSTOMER_TYPES.items()])

# The expected service area: latitude and longitude ranges, bounds included.
SERVICE_LAT = (35.0, 55.0)
SERVICE_LON = (-110.0, -75.0)


def typed_customers(df: DataFrame) -> DataFrame:
    """Customer lines with the declared types, `source_file` first."""
    return df.select("source_file", *[F.col(c).try_cast(t).alias(c) for c, t in CUSTOMER_TYPES.items()])


def load_customer_files(wh: Warehouse, landing: str, table: str = "customers_bronze") -> LoadReport:
    """Append newly landed customer files to bronze, once each, with the declared columns."""
    return load_new_files(wh, table, landing, CUSTOMER_TYPES, columns=BRONZE_COLUMNS, comment="Customer lines as landed")


def load_customer_files_growing(wh: Warehouse, landing: str, table: str = "customers_bronze") -> LoadReport:
    """Append newly landed customer files, adding columns the table has not seen yet."""
    return load_new_files(wh, table, landing, CUSTOMER_TYPES, merge_schema=True, comment="Customer lines as landed")


def merge_new_customers(wh: Warehouse, source: DataFrame, table: str = "customers_silver", batch_id: int | None = None) -> int:
    """Insert source lines whose customer id is not in silver yet; existing rows are never rewritten.

    Silver is created with the declared columns if absent. The inserted rows
    go to a new batch folder of the append table.
    """
    wh.create_empty(table, SILVER_SCHEMA, "silver", "Customers, first version seen")
    target = wh.read(table)
    new_rows = insert_new(target, source, ["customer_id"])
    if batch_id is None:
        batch_id = _next_batch(wh, table)
    wh.write_batch(table, new_rows, batch_id)
    return batch_id


def _next_batch(wh: Warehouse, table: str) -> int:
    from tierflow.sources.tables import _fs

    fs, p = _fs(wh.spark, wh.path(table))
    if not fs.exists(p):
        return 1
    ids = [int(s.getPath().getName()[6:]) for s in fs.listStatus(p) if s.getPath().getName().startswith("batch-")]
    return max(ids, default=0) + 1


_MERGED = "merged_batch"
_BATCH = "__batch"


def _unmerged(bronze: DataFrame, merged: int) -> DataFrame:
    """Lines that a merge can insert: those of later batches, and lines without an id, which are always new."""
    lines = bronze.withColumn(_BATCH, F.regexp_extract(F.col("_metadata.file_path"), r"/batch-(\d+)/", 1).cast("long"))
    return lines.where(F.col(_BATCH) > merged).unionByName(lines.where((F.col(_BATCH) <= merged) & F.col("customer_id").isNull()))


def _merged_in_turn(lines: DataFrame, files: DataFrame) -> DataFrame:
    """What merges of one file after another insert from `lines`, found all at once.

    An id comes from the first file that has it. A line without an id is new to the
    merge of its own file and to every later one, so it comes once for each.
    """
    count = files.count()
    # One row per file: a bounded set, numbered in one task.
    turns = files.select(F.col("batch_id").alias(_BATCH), F.regexp_extract("path", r"([^/]*)$", 1).alias("source_file"),
                         F.row_number().over(Window.orderBy("batch_id", "path")).alias("__turn"))
    placed = lines.join(F.broadcast(turns), [_BATCH, "source_file"], "left")
    first = placed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("__turn").alias("__turn"))
    merges = F.lit(count + 1) - F.coalesce("__turn", F.lit(1))
    unknown = placed.where(F.col("customer_id").isNull() & (merges > 0)).withColumn("__merge", F.explode(F.sequence(F.lit(1), merges)))
    return placed.join(first, ["customer_id", "__turn"], "left_semi").unionByName(unknown.drop("__merge"))


def run_customer_job(wh: Warehouse, landing: str, file_by_file: bool = False) -> LoadReport:
    """The repeatable job: load new files into bronze, then insert the customers that silver lacks.

    The last merged batch is kept as a property of the silver table, so that a
    run reads only what an earlier one has not merged. With `file_by_file`, silver
    is as if the job had run after the arrival of each single file.
    """
    report = load_customer_files_growing(wh, landing)
    if wh.exists("customers_bronze"):
        merged = int(wh.properties("customers_silver").get(_MERGED, 0)) if wh.exists("customers_silver") else 0
        loaded = loaded_files(wh, "customers_bronze")
        last = loaded.agg(F.max("batch_id")).first()[0]
        bronze = _unmerged(wh.read("customers_bronze"), merged)
        if file_by_file:
            bronze = _merged_in_turn(bronze, loaded.where(F.col("batch_id") > merged))
        # Columns no landed file has carried yet are NULL for every line so far.
        unseen = {c: F.lit(None).cast(t) for c, t in CUSTOMER_TYPES.items() if c not in bronze.columns}
        merge_new_customers(wh, bronze.withColumns(unseen))
        wh.describe("customers_silver", properties={_MERGED: str(last)})
    return report


def clone_table(wh: Warehouse, source: str, target: str) -> DataFrame:
    """Independent copy of a table with its comment and properties; skipped if the copy exists."""
    if not wh.exists(target):
        props = {k: v for k, v in wh.properties(source).items() if not k.startswith(("transient", "spark."))}
        wh.replace(target, wh.read(source))
        wh.describe(target, comment=wh.comment(source), properties=props)
    return wh.read(target)


def customer_checks(wh: Warehouse, expected_files: int) -> DataFrame:
    """The four post-load checks, reported rather than raised."""
    silver = wh.read("customers_silver")
    counts = [
        ("bronze_not_empty", wh.read("customers_bronze").agg(F.count(F.lit(1)).alias("matched"))),
        ("silver_not_empty", silver.agg(F.count(F.lit(1)).alias("matched"))),
        ("all_files_loaded", loaded_files(wh, "customers_bronze").agg(F.countDistinct("path").alias("matched"))),
        ("new_segment_rows", silver.agg(F.count("loyalty_segment").alias("matched"))),
    ]
    return check_report(counts, {
        "bronze_not_empty": F.col("matched") > 0,
        "silver_not_empty": F.col("matched") > 0,
        "all_files_loaded": F.col("matched") == expected_files,
        "new_segment_rows": F.col("matched") > 0,
    })


# ---------------------------------------------------------------------------
# Reports straight from the landed lines


def customer_geo_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lines with missing coordinates or outside the service area."""
    drops = read_table(spark, tables_dir, "customer_drops")
    return geo_outliers(drops, "lat", "lon", SERVICE_LAT, SERVICE_LON).select("source_file", "customer_id", "lat", "lon", "reason")


LATEST_COLUMNS = [
    "customer_id", "source_file", "customer_name", "state", "city", "postcode", "ship_to_address", "lon", "lat",
    "units_purchased", "loyalty_segment",
]


def latest_versions(lines: DataFrame) -> DataFrame:
    """The newest version of every customer: greatest file, then greatest values as text."""
    known = lines.where(F.col("customer_id").isNotNull())
    order = [F.col("source_file").desc_nulls_last(), *text_desc(CUSTOMER_COLUMNS)]
    return latest_by_key(known, ["customer_id"], order).select(*LATEST_COLUMNS)


def customer_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest version of every customer across all landed files."""
    return latest_versions(typed_customers(read_table(spark, tables_dir, "customer_drops")))


def units_by_state(latest: DataFrame) -> DataFrame:
    per_state = latest.groupBy("state").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("units_purchased").alias("total_units"),
        F.count("loyalty_segment").alias("segmented"),
    )
    per_segment = (
        latest.where(F.col("loyalty_segment").isNotNull())
        .groupBy("state", "loyalty_segment").agg(F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy("state").orderBy(F.col("__n").desc(), F.col("loyalty_segment").asc())
    top = per_segment.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        F.col("state").alias("__state"), F.col("loyalty_segment").alias("top_segment")
    )
    joined = per_state.join(top, per_state["state"].eqNullSafe(top["__state"]), "left")
    return joined.select("state", "customers", "total_units", "segmented", "top_segment")


def customer_units_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, units and the most common loyalty segment per state, from newest versions."""
    return units_by_state(latest_versions(typed_customers(read_table(spark, tables_dir, "customer_drops"))))


def split_old_new(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of the older half of the files (rounded down) and of the rest, by file name."""
    files = lines.select("source_file").distinct()
    # One row per file name: a bounded set, ranked in one task.
    everything = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = files.withColumn("__i", F.row_number().over(Window.orderBy("source_file"))).withColumn(
        "__n", F.count(F.lit(1)).over(everything)
    )
    old = ranked.where(F.col("__i") <= F.floor(F.col("__n") / 2)).select("source_file")
    return (
        lines.join(old, "source_file", "left_semi"),
        lines.join(old, "source_file", "left_anti"),
    )


def customer_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from the older files, then customers of newer files inserted only when unseen."""
    lines = typed_customers(read_table(spark, tables_dir, "customer_drops"))
    old, new = split_old_new(lines)
    wh = Warehouse.fresh(spark, "cust")
    wh.create_empty("customers_silver", SILVER_SCHEMA, "silver", "Customers, first version seen")
    wh.write_batch("customers_silver", old.select(*CUSTOMER_COLUMNS), 1)
    merge_new_customers(wh, new, batch_id=2)
    return wh.read("customers_silver")


def party_keys(lines: DataFrame) -> DataFrame:
    """Matching keys of each customer line; lines sharing any key name the same party.

    Every key pairs a name form with an address form, so neither a shared
    address nor a shared name alone joins two parties: the same words in any
    case, order or accent at the same address; names that sound alike at the
    same address; the same name at the same postcode.
    """
    name = sorted_tokens(F.col("customer_name"))
    address = address_form(F.col("ship_to_address"))

    def key(tag: str, *parts):
        complete = F.lit(True)
        for p in parts:
            complete = complete & p.isNotNull() & (p != "")
        return F.when(complete, F.concat_ws("|", F.lit(tag), *parts))

    keys = F.array(
        key("name+address", name, address),
        key("sound+address", sounds_like(F.col("customer_name")), address),
        key("name+postcode", name, fold(F.col("postcode"))),
    )
    return lines.select("__line", F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def fuzzy_parties(lines: DataFrame) -> DataFrame:
    """Every line with a party id: the smallest line id among lines linked to it by shared keys."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in lines.columns]
    with_id = lines.withColumn("__line", F.xxhash64(*values))
    parties = connected_components(party_keys(with_id), "__line", "key")
    out = with_id.join(parties, with_id["__line"] == parties["item"], "left")
    out = out.withColumn("party_id", F.coalesce(F.col("label"), F.col("__line")))
    sizes = out.groupBy("party_id").agg(F.count(F.lit(1)).alias("party_lines"))
    return out.join(sizes, "party_id").drop("__line", "item", "label")


def customer_fuzzy_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer lines grouped into parties despite differing spelling, case or address form."""
    drops = read_table(spark, tables_dir, "customer_drops")
    grouped = fuzzy_parties(drops)
    return grouped.select(
        "party_id", "party_lines", "source_file", "customer_id", "customer_name", "postcode", "ship_to_address"
    )

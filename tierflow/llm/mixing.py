"""Mixing sources to target weights with hash thresholds.

Every row has a fixed place on a hash line. A source that should give a share
of its words takes the rows below a threshold on that line; one that should give
more than all of them takes every row once and those below the threshold twice,
so a larger budget always keeps what a smaller one took. The threshold comes
from histograms: words are summed by source and hash bucket, the bucket where
the budget runs out is split into finer buckets, and so on until it holds one
place. Rows are never sorted, and equal inputs give equal mixes.

Rows without text have size 0. Rows with equal ids and texts share a place and
are taken together. NULL is a source like others, the last in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.words import word_count
from tierflow.sources.tables import checkpointed

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
SHARE = 1.5  # words of the mix for each word of the input
MOST_COPIES = 2
LINE_BITS, STEP_BITS = 60, 12  # places on the hash line; buckets of a step: 2**12


def place(*columns: str | Column) -> Column:
    """A row's place on the hash line, from columns that identify it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - LINE_BITS)


def source_targets(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Words each source should give: columns source, source_size, target.

    Sources share `share` times all words by weight. None gives more than `most`
    times its own words; what it can't give goes to the others by weight.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.selectExpr("*", "row_number() OVER (ORDER BY source ASC NULLS LAST) - 1 AS _rank")
    weighted = ranked.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int")))
    # Sources are full in the order of limit by weight. Filling more of them raises the level of the others
    # as long as these are below it, and lowers it afterwards: the highest level is the one that holds.
    order = f"ORDER BY {most} * source_size / _weight, _rank"
    full = f"coalesce(sum({most} * source_size) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    open_ = f"sum(_weight) OVER ({order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    levels = weighted.selectExpr("*", f"({share} * sum(source_size) OVER () - {full}) / {open_} AS _level")
    return levels.selectExpr("source", "source_size", f"CAST(least({most} * source_size, _weight * max(_level) OVER ()) AS DOUBLE) AS target")


def thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with `copies`, taken of every row, and `below`: rows placed before it are taken once more.

    `rows` has source, size and place.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    need = F.col("target") - F.col("copies") * F.col("source_size")
    cut = checkpointed(targets.withColumn("copies", whole.cast("int")).select(
        "*", need.alias("_need"), F.lit(0).cast("long").alias("below"), (need <= 0).alias("_done")))
    for left in range(LINE_BITS - STEP_BITS, -1, -STEP_BITS):
        open_ = cut.where("NOT _done").select(F.col("source").alias("_source"), F.col("below").alias("_from"), "_need")
        inside = rows.join(open_, F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright("place", left + STEP_BITS) == F.shiftright("_from", left + STEP_BITS)))
        buckets = inside.groupBy("source", "_need", F.shiftright("place", left).alias("_bucket")).agg(
            F.sum("size").alias("_size"), F.min("place").alias("_least"), F.max("place").alias("_greatest"))
        upto = buckets.withColumn("_upto", F.expr("sum(_size) OVER (PARTITION BY source ORDER BY _bucket)"))
        # The first bucket that goes beyond the budget; one that holds a single place is taken if most of it fits.
        edge = upto.where("_upto > _need").groupBy("source").agg(F.min_by(F.struct("_bucket", "_upto", "_size", "_least", "_greatest", "_need"), "_bucket").alias("e"))
        rest = F.col("e._need") - F.col("e._upto") + F.col("e._size")
        single = F.col("e._least") == F.col("e._greatest")
        found = edge.select(
            F.col("source").alias("_source"), rest.alias("_rest"), single.alias("_single"),
            F.when(single, F.col("e._least") + (2 * rest >= F.col("e._size")).cast("long")).otherwise(F.shiftleft("e._bucket", left)).alias("_below"))
        cut = checkpointed(cut.join(found, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "copies", F.coalesce("_rest", "_need").alias("_need"),
            F.coalesce("_below", "below").alias("below"), (F.col("_done") | F.coalesce("_single", F.lit(True))).alias("_done")))
        if cut.where("NOT _done").isEmpty():
            break
    return cut.drop("_need", "_done")


def with_copies(df: DataFrame, cuts: DataFrame, into: str = "n_copies") -> DataFrame:
    """`df` (with source and place) joined to its source's row of `cuts`, and how often the mix takes each row."""
    cuts = cuts.withColumnRenamed("source", "_source")
    return df.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn(
        into, F.col("copies") + (F.col("place") < F.col("below")).cast("int")).drop("_source", "copies", "below")


def measured(docs: DataFrame) -> DataFrame:
    """Id, source, size in words and place of every document, stored once."""
    return checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), document_place().alias("place")))


def document_place() -> Column:
    return place("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document, and its source's target."""
    rows = measured(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    mixed = with_copies(rows, thresholds(rows, source_targets(rows)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    rows = measured(docs)
    cuts = thresholds(rows, source_targets(rows)).drop("source_size", "target")
    # Whole rows travel in one column, so no column of the table can clash with those of the mix.
    taken = with_copies(docs.select("source", document_place().alias("place"), F.struct("*").alias("row")), cuts)
    return taken.where("n_copies > 0").select("row", F.explode(F.sequence(F.lit(1), "n_copies"))).select("row.*")

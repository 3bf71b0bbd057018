"""Dealing rows to shards down a weighted hash tree of regions, racks and shards.

At each level every child draws a number from the row's key and its own name,
divided by its weight, and the row follows the least draw. A draw depends on
nothing else, so changing a weight moves rows only into or out of the subtrees
whose weights change. `grown` gives a new shard a region of its own: the
rows it draws go to the new shard, and no other row moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Regions hold racks, racks hold the weights of their shards. Shards count from 0 in this order.
Tree = tuple[tuple[tuple[float, ...], ...], ...]

EIGHT_SHARDS: Tree = (((1, 1), (1, 1)), ((1, 1), (1, 1)))

PIECE_BITS = 12  # the shards' rows are numbered in 2**12 pieces each


def grown(tree: Tree, weight: float = 1) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return (*tree, ((weight,),))


def _weight(node) -> float:
    return sum(map(_weight, node)) if isinstance(node, tuple) else node


def _follow(key: Column, name: str, children: tuple) -> Column:
    """Index of the child with the least weighted draw for `key`."""
    draws = []
    for i, child in enumerate(children):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{name}/{i}")), 11)
        draws.append(F.struct((-F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(_weight(child)))).alias("draw"),
                              F.lit(i).alias("child")))
    return F.least(*draws)["child"] if len(draws) > 1 else F.lit(0)


def _case(choices: list[tuple[Column, Column]]) -> Column:
    out = F.when(*choices[0])
    for condition, value in choices[1:]:
        out = out.when(condition, value)
    return out


def with_shard(df: DataFrame, key: str, tree: Tree, into: str = "shard") -> DataFrame:
    """`df` with the shard of every row, which the key's value and the tree decide.

    Rows with equal keys, also NULL ones, share a shard. Only the column `into` is added.
    """
    region, rack = f"_{into}_region", f"_{into}_rack"
    racks = [(r, k, shards) for r, racks in enumerate(tree) for k, shards in enumerate(racks)]
    first = dict(zip([(r, k) for r, k, _ in racks], [sum(len(s) for *_, s in racks[:i]) for i in range(len(racks))], strict=True))
    key_value = F.col(key)
    return (
        df.withColumn(region, _follow(key_value, "", tree))
        .withColumn(rack, _case([(F.col(region) == r, _follow(key_value, f"/{r}", node)) for r, node in enumerate(tree)]))
        .withColumn(into, _case([((F.col(region) == r) & (F.col(rack) == k), F.lit(first[r, k]) + _follow(key_value, f"/{r}/{k}", shards))
                                 for r, k, shards in racks]).cast("int"))
        .drop(region, rack)
    )


def numbered(df: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """`df` with a gapless number from 0 for every row of a shard, in the order of a hash.

    Equal rows are counted before the shuffle and told apart after it. Each
    shard is numbered in pieces by the leading bits of the hash, so no task sees
    a whole shard. The columns must be comparable, and small: all are shuffled.
    """
    columns = df.columns
    piece = F.shiftrightunsigned("_order", 64 - PIECE_BITS)
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_order", F.xxhash64(*columns)).withColumn("_piece", piece)
    by_piece = f"PARTITION BY {shard} ORDER BY _piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    starts = rows.groupBy(shard, "_piece").agg(F.sum("_n").alias("_rows")).select(
        F.col(shard).alias("_shard"), F.col("_piece").alias("_at"),
        F.expr(f"coalesce(sum(_rows) OVER ({by_piece}), 0L)").alias("_start"))
    names = ", ".join(f"`{c}`" for c in columns)
    before = F.expr(f"coalesce(sum(_n) OVER (PARTITION BY {shard}, _piece ORDER BY _order, {names}"
                    " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)")
    placed = rows.withColumn("_before", before).join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_piece") == F.col("_at")))
    first = F.col("_start") + F.col("_before")
    return placed.select(*columns, F.explode(F.sequence(first, first + F.col("_n") - 1)).alias(into))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among eight, its place in it, and its shard once there are nine.

    Size is the text's UTF-8 bytes plus 1; a NULL text has none.
    """
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = with_shard(with_shard(docs, "doc_id", EIGHT_SHARDS), "doc_id", grown(EIGHT_SHARDS), "grown_shard")
    return numbered(dealt).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

"""Ordered scans per key that stay parallel when one key holds most of the rows.

A window over a whole key sends all its rows to one task. Here every key is cut
into pieces by a column that leads its order, such as the arrival time or a range of
numbers. The scan runs inside each piece, and only the first and last rows of
the pieces meet in a second scan, which tells each piece what came before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_order(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str], piece: Column,
                      prefix: str = "previous_", keep: Column | None = None) -> DataFrame:
    """Add the values of `columns` from the previous row of the same key in `order`.

    The first row of a key gets NULLs. `order` must be a total order within a
    key for the result to be deterministic, and `piece` must never fall back along it.

    `keep` is a condition on a row and its previous values; only rows that meet it are returned.
    If it leaves few rows of a key, it spares a second scan of all pieces: what it keeps goes
    with the pieces' first and last rows.
    """
    inside = Window.partitionBy(key, "__piece").orderBy(*order)
    cut = df.withColumn("__piece", piece).select(
        "*", *[F.lag(c).over(inside).alias(f"{prefix}{c}") for c in columns],
        F.lag(F.lit(True), 1, False).over(inside).alias("__follows"), F.lead(F.lit(True), 1, False).over(inside).alias("__goes_on"))
    across = Window.partitionBy(key).orderBy(*order)
    before = {f"{prefix}{c}": F.lag(c).over(across) for c in columns}
    if keep is None:
        edges = cut.where("NOT __follows OR NOT __goes_on").withColumns(before)
        found = cut.where("__follows").unionByName(edges.where("NOT __follows"))
    else:
        met = cut.where(~F.col("__follows") | ~F.col("__goes_on") | keep)
        found = met.withColumns({name: F.when(F.col("__follows"), F.col(name)).otherwise(last) for name, last in before.items()}).where(keep)
    return found.drop("__piece", "__follows", "__goes_on")

"""Keyed change operators: latest row per key, insert-only merge, update, enrichment.

All are plain DataFrame compositions, so Catalyst plans the shuffles:

* `latest_by_key` is `row_number() = 1` over a window per key. Spark turns it
  into a WindowGroupLimit on both sides of the shuffle, so each map task sends at
  most one row per key: a key holding a third of the rows costs one row per map
  task in the exchange, not a third of the data.
* `insert_new` is a left-anti join on the key against the target's distinct keys.
* `enrich` is a left join written as an inner join plus an anti join against
  the right side's distinct keys, so that a hot key on the right can be split.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__tierflow_rank"


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], few_per_key: bool = False) -> DataFrame:
    """Keep one row per key: the first row under `order` (give descending columns).

    `order` must end in enough columns to make the choice deterministic; the
    result then does not depend on partitioning or on how rows were batched.

    `few_per_key` says that no key holds many rows. Rows then go to their key's
    task as they are: to sort them all before the shuffle would drop few of them,
    and wide rows would spill.
    """
    if few_per_key:
        df = df.repartition(*keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def text_desc(columns: Iterable[str]) -> list[Column]:
    """Descending order on columns compared as text, NULL lowest."""
    return [F.col(c).cast("string").desc_nulls_last() for c in columns]


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `source` whose key matches no row of `target` (SQL equality).

    A NULL key never matches, so such rows are always new; two source rows with
    the same new key are both returned. Source columns are aligned to the
    target by name and cast to the target's types; extra columns are ignored
    and a missing column is an error.
    """
    missing = [f.name for f in target.schema.fields if f.name not in source.columns]
    if missing:
        raise ValueError(f"source lacks target columns: {missing}")
    aligned = source.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    existing = target.select(*keys).dropna().distinct()
    cond = [aligned[k] == existing[k] for k in keys]
    return aligned.join(existing, cond, "left_anti")


def merge_insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows unchanged, plus the source rows `insert_new` selects."""
    return target.unionByName(insert_new(target, source, keys))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on rows where `predicate` is true; other rows are unchanged.

    The predicate and every new value are computed from the old row, and each
    column keeps its type.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    updates = {}
    for name, value in assignments.items():
        v = value if isinstance(value, Column) else F.lit(value)
        updates[name] = F.when(predicate, v.cast(types[name])).otherwise(F.col(name))
    return df.withColumns(updates)


def enrich(left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Left join `left` to `right` on `key`, adding `columns` from `right`.

    Every left row appears once per matching right row, or once with NULL
    added columns when nothing matches. The matches are a plain inner join, in which
    adaptive execution can split the partitions of a hot key.
    """
    r = right.select(F.col(key).alias("__key"), *columns).where(F.col("__key").isNotNull())
    matched = left.join(r, left[key] == r["__key"], "inner").drop("__key")
    keys_with_match = r.select("__key").distinct()
    unmatched = left.join(keys_with_match, left[key] == keys_with_match["__key"], "left_anti")
    rtypes = dict((f.name, f.dataType) for f in r.schema.fields)
    unmatched = unmatched.select("*", *[F.lit(None).cast(rtypes[c]).alias(c) for c in columns])
    return matched.unionByName(unmatched)

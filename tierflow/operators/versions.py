"""Versioned dimensions: the version in effect on a date, and gaps between versions.

A versioned dimension holds one row per version of a natural key, valid from
`start` to `end` (both inclusive) unless cancelled on or before the date.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.operators.changes import latest_by_key


def in_effect(start: Column, end: Column, cancelled: Column, on: Column) -> Column:
    """True when a version covers day `on`: start <= on <= end, not cancelled by then."""
    return (start <= on) & (on <= end) & (cancelled.isNull() | (cancelled > on))


def version_as_of(dim: DataFrame, key: str, as_of: Column, start: str, end: str, cancelled: str,
                  tie: Sequence[Column]) -> DataFrame:
    """One row per key: its version in effect on `as_of`; ties go to `tie` (descending columns)."""
    live = dim.where(in_effect(F.col(start), F.col(end), F.col(cancelled), as_of))
    return latest_by_key(live, [key], [F.col(start).desc(), *tie])


def version_gaps(dim: DataFrame, key: str, version_id: str, start: str, end: str) -> DataFrame:
    """Consecutive versions of a key that overlap, or leave days uncovered.

    Versions are ordered by start date, then id. A version overlaps when it
    starts on or before the previous one's end, and leaves a gap when it starts
    more than one day after it.
    """
    rows = dim.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    w = Window.partitionBy(key).orderBy(F.col(start), F.col(version_id))
    paired = rows.select(
        key, version_id, start,
        F.lag(version_id).over(w).alias("previous_version_id"),
        F.lag(end).over(w).alias("previous_end"),
    ).where(F.col("previous_version_id").isNotNull())
    issue = (
        F.when(F.col(start) <= F.col("previous_end"), F.lit("overlap"))
        .when(F.col(start) > F.date_add(F.col("previous_end"), 1), F.lit("gap"))
    )
    return paired.withColumn("issue", issue).where(F.col("issue").isNotNull())


def attach_version(facts: DataFrame, fact_key: str, fact_date: str, versions: DataFrame, key: str,
                   start: str, end: str, cancelled: str, tie: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add to each fact row the columns of its key's version in effect on the fact's date.

    The version is found once for each distinct key and date, which the facts
    then join. The matching version with the latest start, then the greatest `tie`
    columns, wins. Facts without a key, a date or a version in effect keep NULL
    columns; repeated facts stay repeated.
    """
    asked = facts.select(F.col(fact_key).alias("__key"), F.col(fact_date).alias("__date")).dropna().distinct()
    v = versions.select(
        F.col(key).alias("__vkey"), F.col(start).alias("__vstart"), F.col(end).alias("__vend"),
        F.col(cancelled).alias("__vcancel"), *tie, *[c for c in columns if c not in tie],
    ).where(F.col("__vstart").isNotNull() & F.col("__vend").isNotNull())
    cond = (asked["__key"] == v["__vkey"]) & in_effect(v["__vstart"], v["__vend"], v["__vcancel"], asked["__date"])
    best = latest_by_key(asked.join(v, cond), ["__key", "__date"], [F.col("__vstart").desc(), *[F.col(t).desc_nulls_last() for t in tie]])
    found = best.drop("__vkey", "__vstart", "__vend", "__vcancel")
    same = (facts[fact_key] == found["__key"]) & (facts[fact_date] == found["__date"])
    return facts.join(found, same, "left").drop("__key", "__date")


_NO_DAY = 2**31 - 1


def _winners(versions: Iterator[dict]) -> Iterator[tuple[int, int, dict]]:
    """First day, last day and version of every range of one key, from its versions in the order of their starts.

    The versions in effect on a day are kept in a heap with the latest start on top. A version
    that another one interrupts stays in it, and wins again once the other has ended.
    """
    live: list[tuple[int, dict]] = []
    day = 0

    def until(end: int) -> Iterator[tuple[int, int, dict]]:
        nonlocal day
        while live and day < end:
            version = live[0][1]
            if version["_last"] < day:
                heapq.heappop(live)
                continue
            last = min(version["_last"], end - 1)
            yield day, last, version
            day = last + 1
        day = max(day, end)

    for place, version in enumerate(versions):
        yield from until(version["_first"])
        day = version["_first"]
        heapq.heappush(live, (-place, version))
    yield from until(_NO_DAY)


def effective_ranges(dim: DataFrame, key: str, version_id: str, start: str, end: str, cancelled: str, columns: Sequence[str]) -> DataFrame:
    """Day ranges without overlaps, each with the version that `version_as_of` gives for its days.

    Columns: key, valid_from and valid_to (both included), version_id and `columns`. Each key's
    versions are read in the order of their starts, so a task holds only those still in effect.
    Versions without a start or an end, or that end before they start, are never in effect.
    """
    last = F.least(F.col(end), F.date_sub(F.col(cancelled), 1))
    rows = dim.select(key, version_id, *columns, F.unix_date(start).alias("_first"), F.when(F.col(end).isNotNull(), F.unix_date(last)).alias("_last"))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, found = None, []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(found, schema=kinds)

        def lines() -> Iterator[dict]:
            nonlocal kinds
            for b in batches:
                kinds = kinds or b.schema
                yield from b.to_pylist()

        for _, versions in groupby(lines(), key=lambda r: r[key]):
            for first, final, version in _winners(versions):
                found.append(version | {"_first": first, "_last": final})
                if len(found) == 10_000:
                    yield batch()
                    found = []
        if found:
            yield batch()

    ranges = rows.where("_first <= _last").repartition(key).sortWithinPartitions(key, "_first", version_id).mapInArrow(sweep, rows.schema)
    return ranges.select(key, F.date_from_unix_date("_first").alias("valid_from"), F.date_from_unix_date("_last").alias("valid_to"),
                         F.col(version_id).alias("version_id"), *columns)

"""Connected parts of a table of links, also where one node holds a large share of them.

Every node ties its larger neighbours, then its smaller ones, to the least node it
knows, until the links no longer change. A large group of copies ends as a star: all its
links meet in one node. Such a node must not send its links to one task, so nodes are
told apart by their part of all links. Only a few thousand can hold more than a
thousandth each, however large the table is: their least neighbours are broadcast,
and their links stay where they are. All other nodes meet their links in a shuffle.

The search takes many short steps. Their number of tasks follows the number of links,
so that few links over many partitions don't cost more in files and tasks than in work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierflow.sources.tables import checkpointed

LARGE = 1000  # a node is large if it holds more than one in LARGE links
TASK_LINKS = 100_000  # links to a task


def _state(links: DataFrame) -> tuple[int, ...]:
    """Number of links and two sums of their hashes: equal for equal sets of links."""
    sums = [F.sum(F.pmod(F.xxhash64(F.lit(seed), "a", "b"), F.lit(2**31 - 1))) for seed in (1, 2)]
    return tuple(links.agg(F.count(F.lit(1)), *sums).first())


def _tied(links: DataFrame, n_links: int, keep: Column) -> DataFrame:
    """The neighbours b of every a that `keep` picks, and a itself, tied to the least node around a."""
    around = links.groupBy("a").agg(F.min("b").alias("_b"), F.count(F.lit(1)).alias("_n")).select(
        F.col("a").alias("_of"), F.least("a", "_b").alias("_least"), (F.col("_n") * LARGE > n_links).alias("_large"))
    tasks = 1 + n_links // TASK_LINKS
    # At most 3 * LARGE rows: no step sees more than three times the links it is measured by.
    large = F.broadcast(around.where("_large").coalesce(tasks))
    at = F.col("a") == F.col("_of")
    picked = links.where(keep)
    there = picked.join(large, at).select("b", "_least")
    moved = picked.join(large, at, "left_anti").join(around.where("NOT _large"), at).select("b", "_least")
    tied = there.union(moved).union(around.select("_of", "_least")).toDF("a", "b").where("a != b")
    return tied.coalesce(tasks).distinct().coalesce(tasks)


def linked_parts(links: DataFrame) -> DataFrame:
    """Every linked node with the least node it can reach: columns node, label.

    `links` has a and b. A link with a NULL end, or from a node to itself, links nothing;
    repeated links count once. Without links the result is empty.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    found = checkpointed(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(found)
    while now != before:
        before = now
        found = found.coalesce(1 + now[0] // TASK_LINKS)
        both = found.union(found.select("b", "a"))
        found = checkpointed(_tied(both, now[0], F.col("b") > F.col("a")))
        found = checkpointed(_tied(found, now[0], F.lit(True)))
        now = _state(found)
    return found.toDF("node", "label").union(found.select("b", "b").distinct())

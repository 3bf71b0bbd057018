"""Graph walks over tables: chains of parent links, and connected components.

Both run as a few rounds of joins and aggregates, each round doubling the
distance covered (chains) or tying nodes closer to the smallest one they can reach
(components). Every round is checkpointed to the session's checkpoint folder,
so the plan stays short and a lost executor only repeats the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.sources.tables import checkpointed

# Safety bound on rounds; chains of 2**MAX_ROUNDS links cannot occur.
MAX_ROUNDS = 64


def _cut(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def chain_tops(links: DataFrame, node: str = "node", parent: str = "parent") -> DataFrame:
    """Follow parent links from every node to the end of its chain (pointer doubling).

    `links` has one row per node with its parent (NULL at a chain's top).
    Returns node, depth (links followed), top (the last node reached) and
    in_cycle; a node whose walk reaches a node already visited is in_cycle,
    with NULL depth and top.
    """
    state = links.select(
        F.col(node).alias("node"),
        F.col(parent).alias("hop"),
        F.when(F.col(parent).isNull(), 0).otherwise(1).alias("dist"),
        F.when(F.col(parent).isNull(), F.col(node)).alias("top"),
    )
    state = _cut(state)
    done = state.where(F.col("top").isNotNull()).count()
    for _ in range(MAX_ROUNDS):
        t = state.select(F.col("node").alias("t_node"), F.col("hop").alias("t_hop"),
                         F.col("dist").alias("t_dist"), F.col("top").alias("t_top"))
        joined = state.join(t, state["hop"] == t["t_node"], "left")
        settled = F.col("top").isNotNull()
        nxt = joined.select(
            "node",
            F.when(settled, F.col("hop")).otherwise(F.col("t_hop")).alias("hop"),
            F.when(settled, F.col("dist")).otherwise(F.col("dist") + F.col("t_dist")).alias("dist"),
            F.when(settled, F.col("top")).otherwise(F.col("t_top")).alias("top"),
        )
        state = _cut(nxt)
        now = state.where(F.col("top").isNotNull()).count()
        if now == done:
            break
        done = now
    cycle = F.col("top").isNull()
    return state.select(
        "node",
        F.when(cycle, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
        "top",
        cycle.alias("in_cycle"),
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their count and an order-free hash."""
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
    return tuple(row)


def _stars(edges: DataFrame, both: DataFrame, keep) -> DataFrame:
    """Tie the neighbours `keep` picks to the least node around each node."""
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
    tied = both.join(least, F.col("a") == F.col("c")).where(keep)
    return tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.select(F.col("c").alias("a"), F.col("m").alias("b"))
    ).where("a != b").distinct()


def linked_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the least node id it can reach: columns node, label.

    Alternates two steps until the links no longer change: every node ties its
    larger neighbours, then its smaller ones, to the least node it knows. Both
    keep components intact and at most as many links as before plus one per
    node; chains halve with each pass. Nodes without a link (a NULL end, or
    only a link to themselves) are left out.
    """
    edges = _cut(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    seen = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _cut(_stars(edges, both, F.col("b") > F.col("a")))
        edges = _cut(_stars(edges, edges, F.lit(True)))
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots.select("b", F.col("b")))


def connected_components(memberships: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """Label every item with the smallest item id of its component: columns item, label.

    Items are linked when they share a key; `memberships` lists (item, key)
    pairs. Each key ties its items to its smallest one, so a key shared by
    many items is a star, never all pairs. An item with only NULL keys is
    left out; one that shares no key is its own component.
    """
    pairs = _cut(memberships.select(F.col(item).alias("item"), F.col(key).alias("key")).where("key IS NOT NULL AND item IS NOT NULL").distinct())
    hubs = pairs.groupBy("key").agg(F.min("item").alias("hub"))
    labels = linked_components(pairs.join(hubs, "key"), "item", "hub")
    return pairs.select("item").distinct().join(labels, F.col("item") == F.col("node"), "left").select(
        "item", F.coalesce("label", "item").alias("label"))

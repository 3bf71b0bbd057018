"""Which beginnings conversations share, counted with double-array tries.

Every distinct sequence of first turns is a node. Each conversation becomes a path of
turn keys, and all paths are sorted across the cluster, so that conversations with a common
beginning lie side by side and no beginning is too common for one task. Runs of neighbouring
paths form shards of bounded size. A shard numbers its distinct turns densely and packs its trie into two arrays:
turn t leads from state s to state BASE[s] + t, and CHECK holds the state it came from.
Walking the paths counts members, and following CHECK back sums up subtrees.

A node inside a shard is complete. Nodes on a shard's first or last path may go on in the next
one; their counts are merged over all shards, and what two neighbours have both counted is taken off once.

A turn is its role and text, NULL ones counting as empty. Turns are ordered by position, and
equal positions by turn. A row without a position only names a conversation, so that one without turns
is a member of the root. An empty table has no nodes. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierflow.llm.wordhash import mixed
from tierflow.sources.tables import checkpointed

SHARD_TURNS = 100_000
KEY_BYTES = 16
_SALTS = 32
_NO_ID = np.iinfo(np.int64).max
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "kind string, key binary, parent binary, depth long, conv_id long, parent_conv_id long, upper boolean, below_upper boolean, " + ", ".join(
    f"{c} long" for c in _COUNTS) + ", ends binary, first binary, last binary, sizes array<long>"


class DoubleArray:
    """A trie over dense turn ids, packed into two arrays; state 0 is the root."""

    def __init__(self) -> None:
        self.base, self.check, self.low = np.zeros(1024, np.int64), np.full(1024, -1, np.int64), 1
        self.check[0] = 0

    def _room(self, upto: int) -> None:
        if upto > len(self.check):
            more = max(upto, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def add(self, parent: np.ndarray, turn: np.ndarray) -> None:
        """Add a level of distinct (parent state, turn) pairs, with the turns of each parent side by side."""
        cuts = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1], [True]]))
        count = np.diff(cuts)
        for i in np.flatnonzero(count > 1)[np.argsort(-count[count > 1], kind="stable")]:
            self._place(int(parent[cuts[i]]), turn[cuts[i]: cuts[i + 1]])
        # A single turn fits anywhere.
        lone = cuts[:-1][count == 1]
        self._room(self.low + len(lone) + int((self.check[self.low:] >= 0).sum()))
        slots = self.low + np.flatnonzero(self.check[self.low:] < 0)[: len(lone)]
        self.base[parent[lone]], self.check[slots] = slots - turn[lone], parent[lone]
        self.low = int(slots[-1]) + 1 if len(slots) else self.low

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Find the first base at which the slots of all turns are free."""
        offset = turns - turns.min()
        lo, width = self.low, 64
        while True:
            self._room(lo + width + int(offset.max()) + 1)
            slots = lo + np.flatnonzero(self.check[lo: lo + width] < 0)
            fits = (self.check[slots[:, None] + offset] < 0).all(axis=1)
            if fits.any():
                first = slots[fits.argmax()]
                self.base[parent], self.check[first + offset] = first - turns.min(), parent
                return
            lo, width = lo + width, min(2 * width, max(64, 4_000_000 // len(turns)))

    def step(self, state: np.ndarray, turn: np.ndarray) -> np.ndarray:
        after = self.base[state] + turn
        if not (self.check[after] == state).all():
            raise LookupError("no such path")
        return after


def shard_nodes(paths: list[bytes], sizes: np.ndarray, members: np.ndarray, least: np.ndarray) -> dict[str, np.ndarray]:
    """All nodes of sorted distinct paths, the root first and parents before children.

    `sizes` holds the bytes of every turn's text, path after path, `members` how many
    conversations take each path, and `least` their smallest id. `at` gives each path's last node.
    """
    length = np.fromiter(map(len, paths), np.int64, len(paths)) // KEY_BYTES
    data = b"".join(paths)
    _, turn = np.unique(np.frombuffer(data, f"S{KEY_BYTES}"), return_inverse=True)
    halves = np.frombuffer(data, ">u8").astype(np.uint64).reshape(-1, 2)
    start, trie = np.cumsum(length) - length, DoubleArray()

    # Pack the trie level by level.
    rows, state = np.arange(len(paths)), np.zeros(len(paths), np.int64)
    for depth in range(int(length.max(initial=0))):
        go = length[rows] > depth
        rows, state = rows[go], state[go]
        turns = turn[start[rows] + depth]
        new = np.ones(len(rows), bool)
        new[1:] = (state[1:] != state[:-1]) | (turns[1:] != turns[:-1])
        trie.add(state[new], turns[new])
        state = trie.step(state, turns)

    # Walk all paths from the root.
    slots = len(trie.check)
    node = {c: np.zeros(slots, np.int64) for c in ("depth", "size", "number", *_COUNTS)}
    key, first, upper = np.zeros((slots, 2), np.uint64), np.full(slots, _NO_ID), np.zeros(slots, bool)
    rows, state, levels, at = np.arange(len(paths)), np.zeros(len(paths), np.int64), [], np.zeros(len(paths), np.int64)
    depth = 0
    while len(rows):
        found = state[np.concatenate([[True], state[1:] != state[:-1]])]
        levels.append(found)
        np.add.at(node["n_convs"], state, members[rows])
        np.minimum.at(first, state, least[rows])
        node["depth"][found] = depth
        upper[state[rows == 0]] = upper[state[rows == len(paths) - 1]] = True
        at[rows] = state
        go = length[rows] > depth
        rows, state = rows[go], state[go]
        place = start[rows] + depth
        after = trie.step(state, turn[place])
        node["size"][after] = sizes[place]
        key[after] = mixed((key[state] + np.uint64(1)) * _FACTOR + halves[place])
        state, depth = after, depth + 1

    # Sum up subtrees, from the deepest level to the root.
    node["saved_tokens"] = (node["n_convs"] - 1) * node["size"]
    for level in levels[::-1]:
        node["n_leaves"][level[node["n_children"][level] == 0]] = 1
        if level[0]:
            above = trie.check[level]
            np.add.at(node["n_children"], above, 1)
            for column in ("n_leaves", "saved_tokens"):
                np.add.at(node[column], above, node[column][level])

    order = np.concatenate(levels)
    node["number"][order] = np.arange(len(order))
    return {c: node[c][order] for c in ("depth", *_COUNTS)} | {
        "key": key[order], "conv_id": first[order], "upper": upper[order],
        "parent": node["number"][trie.check[order]], "at": node["number"][at]}


def _node_rows(nodes: dict[str, np.ndarray], ends: list[str | None], sign: int = 1) -> pa.RecordBatch:
    """Rows of a shard's nodes; `ends` holds the ids of the conversations that end at each node."""
    keys = [k.tobytes() for k in nodes["key"]]
    parent, upper = nodes["parent"], nodes["upper"]
    columns = {
        "kind": ["node"] * len(keys), "key": keys, "parent": [None, *(keys[p] for p in parent[1:])],
        "depth": nodes["depth"], "conv_id": nodes["conv_id"], "parent_conv_id": nodes["conv_id"][parent],
        "upper": upper, "below_upper": upper[parent],
        **{c: sign * nodes[c] for c in _COUNTS},
        "ends": [None if u else hashlib.sha256((e or "").encode()).digest() for u, e in zip(upper, ends, strict=True)],
    }
    return _batch(columns)


def _batch(columns: dict) -> pa.RecordBatch:
    schema = pa.schema([(c, {"string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64())}.get(t, pa.int64()))
                        for c, t in (f.strip().split(" ") for f in _NODE.split(","))])
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _seam(last: bytes, first: bytes, sizes: list[int]) -> pa.RecordBatch:
    """What two neighbouring shards have both counted: the nodes that the last path of one shares with the first path of the other."""
    shared = 0
    while last[shared: shared + KEY_BYTES] == first[shared: shared + KEY_BYTES] != b"":
        shared += KEY_BYTES
    nodes = shard_nodes([first[:shared]], np.array(sizes[: shared // KEY_BYTES], np.int64), np.zeros(1, np.int64), np.array([_NO_ID]))
    if shared < len(last):  # the last path ends elsewhere, in a leaf that stays one
        nodes["n_leaves"][:] = 0
    return _node_rows(nodes, [None] * len(nodes["key"]), sign=-1)


def _shard(rows: list[tuple[bytes, list[int], int]]) -> Iterator[pa.RecordBatch]:
    """Nodes of a shard of sorted (path, sizes, conversation) rows, and the conversations that end at nodes it may share."""
    cuts = [i for i, r in enumerate(rows) if not i or r[0] != rows[i - 1][0]] + [len(rows)]
    own = [rows[i] for i in cuts[:-1]]
    nodes = shard_nodes([r[0] for r in own], np.array([s for r in own for s in r[1]], np.int64), np.diff(cuts), np.array([r[2] for r in own]))
    ends: list[str | None] = [None] * len(nodes["key"])
    for place, lo, hi in zip(nodes["at"], cuts[:-1], cuts[1:], strict=True):
        ends[place] = ",".join(str(r[2]) for r in rows[lo:hi])
    yield _node_rows(nodes, ends)
    shared = [i for i in np.flatnonzero(nodes["upper"]) if ends[i] is not None]
    if shared:
        first = {int(place): r[2] for place, r in zip(nodes["at"], own, strict=True)}
        yield _batch({"kind": ["ends"] * len(shared), "key": [nodes["key"][i].tobytes() for i in shared],
                      "conv_id": [first[int(i)] for i in shared], "ends": [ends[i].encode() for i in shared]})


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple[bytes, list[int], int]] = []
    turns, first, last = 0, None, None
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns >= SHARD_TURNS:
                yield from _shard(rows)
                yield _seam(rows[-1][0], row[0], row[1])
                rows, turns = [], 0
            first = first or row
            rows.append(row)
            turns += 1 + len(row[1])
    if rows:
        yield from _shard(rows)
        last = rows[-1][0]
        yield _batch({"kind": ["edge"], "first": [first[0]], "sizes": [first[1]], "conv_id": [first[2]], "last": [last]})


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for last, first, sizes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield _seam(last, first, sizes)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key's lists of ids, which arrive in order."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.digest()])], names=["key", "digest"])
                key, digest = own, hashlib.sha256()
            digest.update(text)
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.digest()])], names=["key", "digest"])


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations in `turns` (conv_id, position, role, text).

    conv_id is the smallest member and parent_conv_id that of the beginning one turn shorter (NULL for the root).
    n_convs counts members, n_children the beginnings one turn longer, n_leaves those in the subtree that nothing continues.
    saved_tokens sums, over the subtree, the bytes of every last text that members beyond the first need not store again.
    ends_sha256 is the digest of the ids of the members that end here, ascending and joined by commas.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.when(F.col("position").isNotNull(), F.struct("position", key.alias("key"), F.octet_length(text).cast("long").alias("size")))
    paths = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.size").alias("sizes"), "conv_id")
    found = checkpointed(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_shards, _NODE))
    nodes = found.where("kind = 'node'")

    # One row for every task's first and last path tells what neighbouring tasks share.
    neighbours = found.where("kind = 'edge'").select(F.lag("last").over(Window.orderBy("first", "conv_id")).alias("before"), "first", "sizes")
    both = neighbours.where("before IS NOT NULL").mapInArrow(_seams, _NODE)
    ends = found.where("kind = 'ends'").repartition("key").sortWithinPartitions("key", "conv_id").select("key", "ends").mapInArrow(
        _digests, "key binary, digest binary")
    merged = nodes.where("upper").unionByName(both).groupBy("key").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS))
    upper = checkpointed(merged.join(ends, "key", "left").withColumn("ends", F.coalesce("digest", F.unhex(F.sha2(F.lit(b""), 256)))).drop("digest"))

    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, F.lower(F.hex("ends")).alias("ends_sha256")]
    # Many nodes can follow one merged node, so it is looked up under several numbers.
    above = upper.select(F.col("key").alias("_key"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("_part"))
    below = nodes.where("NOT upper AND below_upper").select(*upper.columns).unionByName(upper).join(
        above, (F.col("parent") == F.col("_key")) & (F.pmod(F.hash("key"), F.lit(_SALTS)) == F.col("_part")), "left")
    return nodes.where("NOT upper AND NOT below_upper").select(*columns).unionByName(below.select(*columns))

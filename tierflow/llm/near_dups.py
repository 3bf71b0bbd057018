"""Near duplicates by b-bit MinHash, confirmed on full shingle sets.

A document's set holds its distinct runs of `SHINGLE` words, with A-Z lowered.
Documents with equal sets form one class. Every class keeps the minima of many
hash functions: groups of full minima (bands) bring likely matches together, and
the lowest bits of all minima, packed into a few words, estimate the similarity by a
bit count, corrected for bits that agree by chance. Classes that may be
similar form clusters, whose full sets are then compared exactly.

A comparison never lists all pairs of a group. It walks from member to
member, comparing each with those not reached yet, and so finds every
connected part. Groups beyond `BLOCK` members are cut into blocks, and each pair
of blocks is walked in a task of its own.

At a similarity of 0.8 a pair shares a band in all but 4 of 10 million cases, and
the estimate is allowed to be five standard errors low. A text with fewer words than a
shingle has all its words as its only one. Texts without words, also NULL ones, are
linked with nothing. Rows that share an id and a text count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierflow.llm import wordhash
from tierflow.llm.components import linked_parts
from tierflow.sources.tables import checkpointed

SHINGLE = 4  # words
SIMILAR = 80  # per cent of all shingles of two documents that they must share
BANDS, BAND_ROWS = 28, 4
BITS = 4  # kept of every minimum
BLOCK = 1024  # members of a group compared in one task

_HASHES = BANDS * BAND_ROWS
_FACTORS = np.random.default_rng(4).integers(0, 2**63, _HASHES, np.int64).view(np.uint64) * np.uint64(2) + np.uint64(1)
_CHANCE = 2.0**-BITS
_BIT_COUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)
# Least estimate at which two classes may be similar enough.
_LEAST_ESTIMATE = SIMILAR / 100 - 5 * np.sqrt(SIMILAR / 100 * (1 - SIMILAR / 100) / _HASHES)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of blocks of texts: first and last row, all hashes, and where each row's begin."""
    for lo, hi, words in wordhash.blocks(texts):
        hashes = words.hashes(lower=True)
        at, found = words.windows(hashes, size)
        rows = words.row[at]
        short = np.flatnonzero((words.count > 0) & (words.count < size))
        if len(short):
            found = np.concatenate([found, wordhash.run_hashes(hashes, words.first[short], words.first[short + 1])])
            rows = np.concatenate([rows, short])
        order = np.lexsort((found, rows))
        found, rows = found[order], rows[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (rows[1:] != rows[:-1])
        yield lo, hi, found[new], np.searchsorted(rows[new], np.arange(hi - lo + 1))


def _signed(texts: pa.Array, size: int) -> list[pa.Array]:
    """Set size, set id, packed bits and band keys of every text; the last three are NULL without words."""
    sizes, ids, bits, bands = [], [], [], []
    for _, _, found, first in shingle_sets(texts, size):
        count = np.diff(first)
        sizes.append(count)
        full = np.flatnonzero(count)
        start = first[:-1][full]
        least = np.empty((len(full), _HASHES), np.uint64)
        both = np.empty((len(full), 2), np.uint64)
        if len(full):
            for k, factor in enumerate(_FACTORS):
                least[:, k] = np.minimum.reduceat(found * factor, start)
            both[:, 0] = np.add.reduceat(wordhash.mixed(found), start)
            both[:, 1] = np.bitwise_xor.reduceat(wordhash.mixed(found + np.uint64(1)), start)
        low = wordhash.mixed(least) & np.uint64(2**BITS - 1)
        packed = (low[:, ::2] | low[:, 1::2] << np.uint64(BITS)).astype(np.uint8)
        grouped = (least.reshape(-1, BANDS, BAND_ROWS) * _FACTORS[:BAND_ROWS]).sum(axis=2, dtype=np.uint64)
        keys = wordhash.mixed(grouped + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        place = np.full(len(count), -1)
        place[full] = np.arange(len(full))
        ids += [both[i].tobytes() if i >= 0 else None for i in place]
        bits += [packed[i].tobytes() if i >= 0 else None for i in place]
        bands += [keys[i] if i >= 0 else None for i in place]
    count = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
    return [pa.array(count, pa.int64()), pa.array(ids, pa.binary()), pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]


def _sign(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "text_hash", "n_shingles", "set_id", "bits", "bands"]
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *_signed(batch.column("text"), size)], names=names)
    return run


def _walk(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Links that tie together every connected part of n members: a member and those reached from it."""
    left = np.arange(n)
    while len(left) > 1:
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            member = todo.pop()
            hit = similar(member, left)
            if hit.any():
                yield member, left[hit]
                todo += left[hit].tolist()
                left = left[~hit]


def _alike_bits(bits: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether the similarity estimated from packed bits may be high enough."""
    def similar(member: int, others: np.ndarray) -> np.ndarray:
        apart = bits[others] ^ bits[member]
        apart |= apart >> 1
        apart |= apart >> 2
        same = 1 - _BIT_COUNT[apart & 0x11].sum(axis=1) / _HASHES
        return (same - _CHANCE) / (1 - _CHANCE) >= _LEAST_ESTIMATE
    return similar


def _alike_sets(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Whether two full sets are similar enough."""
    size = np.array([len(s) for s in sets])
    names, every = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(size)])
    marked = np.zeros(len(names), bool)

    def similar(member: int, others: np.ndarray) -> np.ndarray:
        own = every[first[member]: first[member + 1]]
        out = np.zeros(len(others), bool)
        near = np.flatnonzero(100 * np.minimum(size[others], size[member]) >= SIMILAR * np.maximum(size[others], size[member]))
        if len(near):
            marked[own] = True
            each = size[others[near]]
            ends = np.cumsum(each)
            at = np.repeat(first[others[near]] - (ends - each), each) + np.arange(ends[-1])
            shared = np.add.reduceat(marked[every[at]].astype(np.int64), ends - each)
            marked[own] = False
            out[near] = 100 * shared >= SIMILAR * (each + size[member] - shared)
        return out
    return similar


def _links(compare: Callable) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("unit", "ascending")]).combine_chunks()
        unit, ids = rows["unit"].to_numpy(), rows["set_id"].to_pylist()
        cuts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1], [True]]))
        a, b = [], []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            if hi - lo > 1:
                for member, reached in _walk(hi - lo, compare(rows["content"].slice(lo, hi - lo).to_pylist())):
                    a += [ids[lo + member]] * len(reached)
                    b += [ids[lo + i] for i in reached]
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})
    return run


def _compare_bits(contents: list[bytes]):
    return _alike_bits(np.frombuffer(b"".join(contents), np.uint8).reshape(len(contents), -1))


def _compare_sets(contents: list[bytes]):
    return _alike_sets([np.frombuffer(c, np.uint64) for c in contents])


def _linked(members: DataFrame, compare: Callable) -> DataFrame:
    """Links a, b within groups of members (group, n_members, set_id, content)."""
    spark = members.sparkSession
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.ceil(F.col("n_members") / BLOCK)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    units = members.withColumn("_blocks", blocks).withColumn("_own", own).withColumn(
        "_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    unit = F.xxhash64("group", F.least("_own", "_other"), F.greatest("_own", "_other"))
    return units.select(unit.alias("unit"), "set_id", "content").withColumn("task", F.pmod("unit", F.lit(tasks))).groupBy("task").applyInArrow(
        _links(compare), "a binary, b binary")


def text_hash() -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _placed(docs: DataFrame, shingle: int) -> DataFrame:
    """Each row's doc_id, text_hash, n_shingles and linked group (`_part`, NULL without words)."""
    texts = docs.select("doc_id", text_hash().alias("text_hash"), "text")
    signed = checkpointed(texts.mapInArrow(_sign(shingle), "doc_id long, text_hash long, n_shingles long, set_id binary, bits binary, bands array<long>"))
    classes = signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min(F.struct("bits", "bands")).alias("kept"))
    banded = classes.select("set_id", F.explode("kept.bands").alias("group"))
    shared = banded.groupBy("group").agg(F.count(F.lit(1)).alias("n_members")).where("n_members > 1")
    bits = classes.select("set_id", F.col("kept.bits").alias("content"))
    clusters = checkpointed(linked_parts(_linked(banded.join(shared, "group").join(bits, "set_id"), _compare_bits)))

    # Only members of clusters need their full sets.
    sizes = clusters.groupBy("label").agg(F.count(F.lit(1)).alias("n_members"))
    wanted = clusters.join(sizes, "label").join(classes.select("set_id", "first"), F.col("node") == F.col("set_id")).select(
        "set_id", F.col("label").alias("group"), "n_members",
        F.coalesce("first.doc_id", F.lit(0)).alias("_doc"), F.col("first.text_hash").alias("_hash"))
    found = texts.join(wanted, (F.coalesce("doc_id", F.lit(0)) == F.col("_doc")) & (F.col("text_hash") == F.col("_hash")))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            # Repeated rows of a document come one after another from the join; one of them is enough.
            ids = batch.column("set_id").to_pylist()
            batch = batch.filter(pa.array([one != before for one, before in zip(ids, [last, *ids], strict=False)], pa.bool_()))
            last = ids[-1] if ids else last
            sets = [s[a:b].tobytes() for _, _, s, first in shingle_sets(batch.column("text"), shingle) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.binary())], names=["group", "n_members", "set_id", "content"])

    full = found.select("group", "n_members", "set_id", "text").mapInArrow(contents, "group binary, n_members long, set_id binary, content binary")
    parts = checkpointed(linked_parts(_linked(full, _compare_sets)))
    return signed.select("doc_id", "text_hash", "n_shingles", "set_id").join(parts, F.col("set_id") == F.col("node"), "left").withColumn(
        "_part", F.coalesce("label", "set_id"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Each document's set size and the smallest id among the documents it is linked with.

    `docs` has doc_id and text. Columns: doc_id, text_hash, n_shingles, component_id, kept.
    """
    placed = _placed(docs, shingle)
    least = placed.where("_part IS NOT NULL").groupBy("_part").agg(F.min("doc_id").alias("_least")).withColumnRenamed("_part", "_of")
    component = F.coalesce("_least", "doc_id")
    return placed.join(least, F.col("_part") == F.col("_of"), "left").select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """The rows of `docs` (doc_id, text and others) with exactly one row of each linked group.

    The row with the smallest id stays; rows without an id come last, and equal ids go by
    text hash. Of rows that share an id and a text, the first stays. Rows without words all stay.
    """
    key = ["_no_id", "_doc", "_hash"]
    no_id, doc = F.col("doc_id").isNull().alias("_no_id"), F.coalesce("doc_id", F.lit(0)).alias("_doc")
    linked = _placed(docs, shingle).where("_part IS NOT NULL").select("_part", F.struct(no_id, doc, F.col("text_hash").alias("_hash")).alias("_key"))
    first = linked.groupBy("_part").agg(F.min("_key").alias("_first")).withColumnRenamed("_part", "_of")
    gone = linked.join(first, F.col("_part") == F.col("_of")).where("_key != _first").select("_key.*").distinct()

    # A row without words has its own number for a hash, so it equals no other row.
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.withColumn("_row", F.monotonically_increasing_id()).select(
        "*", no_id, doc, F.when(has_words, text_hash()).otherwise(F.col("_row")).alias("_hash"))
    copy = F.row_number().over(Window.partitionBy(*key).orderBy("_row"))
    return rows.withColumn("_copy", copy).where("_copy = 1").join(gone, key, "left_anti").select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet")).select("doc_id", "n_shingles", "component_id", "kept")

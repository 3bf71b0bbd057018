"""Compress vectors to short codes: the nearest codebook entry for every part of a vector.

Components become whole steps of 1/`SCALE`, so that distances are exact and every run
gives the same codes. Vectors are cut into equal parts, and each part position
has a codebook of its own, fitted by a few rounds of k-means over all rows. The nearest entry is
found by Orchard's search: every entry keeps a list of all entries by distance. A search reads
the list of the best entry so far, moves on to a better entry's list as soon as it meets one,
passes over entries it has compared before, and stops where the listed distance is more
than twice the current one, since nothing behind that can be nearer.

Tasks send only sums per entry, so a round shuffles a few thousand numbers,
and the codebooks are all that the driver holds. Equally near entries go to the lower index.
Shorter vectors count as filled up with zeros. Vectors that are NULL, or hold a component that is NULL,
not finite or at least `LARGEST`, get no code and are left out.
Rows may share an id, and extra columns pass through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tierflow.sources.tables import checkpointed

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 2**15  # larger components would make distances that 64 bits can't hold
ROWS_AT_ONCE = 4096
_SALTS = 32


class Orchard:
    """Finds the nearest of a few entries for many points of whole numbers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of every point's nearest entry, and their squared distance."""
        n, k = len(points), len(self.entries)
        at, step = np.zeros(n, np.int64), np.zeros(n, np.int64)
        best = ((points - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((n, k), bool)
        seen[:, 0] = True
        open_ = np.arange(n)
        while len(open_):
            open_ = open_[step[open_] < k]
            # Squared distances: beyond twice the distance is beyond four times its square.
            open_ = open_[self.apart[at[open_], step[open_]] <= 4 * best[open_]]
            entry = self.order[at[open_], step[open_]]
            step[open_] += 1
            new = ~seen[open_, entry]
            rows, entry = open_[new], entry[new]
            seen[rows, entry] = True
            distance = ((points[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (distance < best[rows]) | ((distance == best[rows]) & (entry < at[rows]))
            rows = rows[better]
            at[rows], best[rows], step[rows] = entry[better], distance[better], 0
        return at, best


@dataclass
class Codebooks:
    """Entries by part, index and component."""

    entries: np.ndarray

    def search(self) -> list[Orchard]:
        return [Orchard(book) for book in self.entries]

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def in_steps(df: DataFrame, vector: str = "vector") -> DataFrame:
    """The rows of `df` whose vector can be coded, with its components as packed whole numbers of one common count."""
    longest = df.agg(F.max(F.size(vector))).first()[0] or 0
    width = max(PARTS, -(-longest // PARTS) * PARTS)
    at = df.columns.index(vector)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            sizes = np.array(lists.value_lengths().fill_null(0), np.int64)
            values = np.zeros((len(lists), width))
            values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            fit = (np.abs(values) < LARGEST).all(axis=1) & lists.is_valid().to_numpy(zero_copy_only=False)
            steps = np.floor(SCALE * values[fit]).astype("<i4")
            kept = batch.filter(pa.array(fit))
            packed = pa.array([row.tobytes() for row in steps], pa.binary())
            yield pa.RecordBatch.from_arrays([packed if i == at else c for i, c in enumerate(kept.columns)], names=batch.schema.names)

    schema = StructType([StructField(vector, BinaryType()) if f.name == vector else f for f in df.schema.fields])
    return df.mapInArrow(run, schema)


def _blocks(packed: pa.Array) -> Iterator[np.ndarray]:
    """Packed vectors as arrays of rows, parts and components."""
    for lo in range(0, len(packed), ROWS_AT_ONCE):
        rows = packed.slice(lo, ROWS_AT_ONCE).to_pylist()
        yield np.frombuffer(b"".join(rows), "<i4").astype(np.int64).reshape(len(rows), PARTS, -1)


def fit(steps: DataFrame, order: str, vector: str = "vector") -> Codebooks:
    """Codebooks for the rows of `in_steps`, starting from the first rows by `order`.

    `order` should be unique; equal values are told apart by the vectors, and
    NULLs come last. With fewer rows than entries the codebooks hold one entry a row.
    """
    first = steps.orderBy(F.col(order).asc_nulls_last(), vector).select(vector).limit(ENTRIES).collect()
    if not first:
        return Codebooks(np.empty((PARTS, 0, 1), np.int64))
    entries = next(_blocks(pa.array([r[0] for r in first], pa.binary()))).transpose(1, 0, 2).copy()

    for _ in range(ROUNDS):
        books = Codebooks(entries.copy())

        def sums(batches: Iterator[pa.RecordBatch], books: Codebooks = books) -> Iterator[pa.RecordBatch]:
            search, total = books.search(), np.zeros_like(books.entries)
            count = np.zeros(total.shape[:2], np.int64)
            for batch in batches:
                for rows in _blocks(batch.column(0)):
                    for part, book in enumerate(search):
                        nearest, _ = book.nearest(rows[:, part])
                        np.add.at(total[part], nearest, rows[:, part])
                        count[part] += np.bincount(nearest, minlength=count.shape[1])
            place = np.arange(total.size)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), total.shape[2]))],
                                             names=["place", "total", "n"])

        found = steps.select(vector).mapInArrow(sums, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n")).collect()
        flat = entries.reshape(-1)
        for place, total, n in found:
            if n:
                flat[place] = total // n
    return Codebooks(entries)


def encode(steps: DataFrame, books: Codebooks, vector: str = "vector") -> DataFrame:
    """The rows of `in_steps` with `code`, two hex digits a part, and `error`, the squared distance to what it stands for, in place of the vector."""
    if taken := {"code", "error"} & set(steps.columns):
        raise ValueError(f"the table already has a column {', '.join(sorted(taken))}")
    at = steps.columns.index(vector)
    names = [c for c in steps.columns if c != vector]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = books.search()
        for batch in batches:
            codes, errors = [], []
            for rows in _blocks(batch.column(at)):
                found = [book.nearest(rows[:, part]) for part, book in enumerate(search)]
                codes += [row.tobytes().hex() for row in np.stack([i for i, _ in found], axis=1).astype(np.uint8)]
                errors.append(sum(d for _, d in found))
            kept = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(codes, pa.string()), pa.array(np.concatenate(errors) if errors else [], pa.int64())],
                                             names=[*names, "code", "error"])

    return steps.mapInArrow(run, StructType([*(steps.schema[c] for c in names), StructField("code", StringType()), StructField("error", LongType())]))


def with_group_error(coded: DataFrame, group: str, row: str) -> DataFrame:
    """`coded` with the summed error of all rows of its group; NULLs form a group.

    Each group's sum is repeated under a few numbers, so that the rows of a large group meet it in many tasks.
    """
    sums = coded.groupBy(group).agg(F.sum("error").alias(f"{group}_error")).withColumnRenamed(group, "_group").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.pmod(F.hash(row), F.lit(_SALTS)) == F.col("_part"))
    return coded.join(sums, same).drop("_group", "_part")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the summed error of its label, and a digest of the codebooks."""
    table = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", F.col("embedding").alias("vector"))
    steps = checkpointed(in_steps(table))
    books = fit(steps, "vec_id")
    coded = checkpointed(encode(steps, books))
    return with_group_error(coded, "label", "vec_id").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))

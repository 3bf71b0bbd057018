"""Quality classifier: nearest-neighbour voting among labelled documents.

A text is described by its terms: its words, the shapes of its words (`Aa` for
"The", `A!` for "THE!!"), words that repeat the one before, and its length.
Latent-semantic analysis of a sample of labelled documents turns terms into
short vectors. The sample's vectors are broadcast; every document takes the
labels of the most similar ones, weighted by cosine similarity.

The sample holds at most `MOST_LABELLED` documents whatever the input's size,
and scoring reads every text whole. Only texts enter a score. A NULL text
scores like an empty one, and a text similar to no labelled one scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tierflow.llm import wordhash

MOST_LABELLED = 5000  # labelled documents the vectors are learned from and compared with
TERMS = 1024  # terms are hashed to so many columns
DIMENSIONS = 48
NEIGHBOURS = 15
GOOD = 0.3  # a document with this score or more is kept
FOLDS = 5  # one fold in five is never learned from

# What a byte of a word counts as in the word's shape: a small letter (also any letter beyond ASCII), a capital, a digit or itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123], _SHAPE[128:], _SHAPE[65:91], _SHAPE[48:58] = 97, 97, 65, 48
_COLUMNS = np.uint64(TERMS // 4)  # each kind of term has its own quarter


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold that is never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def _shapes(words: wordhash.Words) -> np.ndarray:
    """A hash of every word's shape, in which a run of like characters counts once."""
    kind = _SHAPE[words.data]
    turns = np.ones(len(kind), bool)
    turns[1:] = kind[1:] != kind[:-1]
    turns[words.start] = True
    before = np.concatenate([[0], np.cumsum(turns)])
    return wordhash.run_hashes(wordhash.BYTE_VALUES[kind[turns]], before[words.start], before[words.end])


def term_vectors(texts: pa.Array) -> np.ndarray:
    """A row of term weights for every text. Each kind of term weighs the same in every text."""
    out = np.zeros((len(texts), TERMS), np.float32)
    quarter = int(_COLUMNS)
    for lo, hi, words in wordhash.blocks(texts):
        rows, hashes = hi - lo, words.hashes(lower=True)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
        total = np.maximum(words.count, 1)[:, None]
        for at, columns in enumerate((hashes % _COLUMNS, _shapes(words) % _COLUMNS, again)):
            seen = np.bincount(words.row * quarter + columns.astype(np.int64), minlength=rows * quarter).reshape(rows, quarter)
            out[lo:hi, at * quarter: (at + 1) * quarter] = np.sqrt(seen / total)
        length = np.log2(words.count + 1).astype(np.int64)
        out[np.arange(lo, hi), 3 * quarter + length] = 1
    return out


class Voters(NamedTuple):
    """Labelled documents in latent-semantic space."""

    weight: np.ndarray  # of every term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # unit vectors of the labelled documents
    labels: np.ndarray

    def place(self, terms: np.ndarray) -> np.ndarray:
        """Unit vectors of texts; a text without known terms has the zero vector."""
        found = (terms * self.weight) @ self.axes
        return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray, rows: int = 256) -> np.ndarray:
        """Each text's share of good neighbours, weighted by similarity."""
        out = np.zeros(len(terms))
        k = min(NEIGHBOURS, len(self.labels))
        for lo in range(0, len(terms) if k else 0, rows):
            similar = self.place(terms[lo: lo + rows]) @ self.vectors.T
            near = np.argpartition(-similar, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(similar, near, axis=1), 0) ** 8
            out[lo: lo + rows] = (weight * self.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
        return np.clip(out, 0, 1)


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Voters:
    """Place a sample of at most `most` labelled documents, none from the held-out fold.

    `labels` has doc_id and quality (0 or 1). The sample follows a hash of the id.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .withColumnRenamed("doc_id", "_id"))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "_label", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [v.astype(np.float16).tobytes() for v in term_vectors(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_label").cast(pa.int32()), pa.array(rows, pa.binary())], names=["id", "label", "terms"])

    # One row per labelled document, also where the table repeats it.
    sample = texts.mapInArrow(terms, "id long, label int, terms binary").groupBy("id").agg(F.min("label"), F.min("terms")).orderBy("id").toArrow()
    matrix = np.frombuffer(b"".join(sample.column(2).to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    weight = np.log((1 + len(matrix)) / (1 + (matrix > 0).sum(axis=0))).astype(np.float32) + 1
    _, axes = np.linalg.eigh((matrix * weight).T @ (matrix * weight))
    empty = Voters(weight, np.ascontiguousarray(axes[:, -DIMENSIONS:]), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, np.float32))
    return empty._replace(vectors=empty.place(matrix), labels=sample.column(1).to_numpy().astype(np.float32))


def with_score(docs: DataFrame, voters: Voters, text: str = "text", into: str = "score") -> DataFrame:
    """`docs` with the quality score of every text, between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for lo in range(0, whole.num_rows, 1024):
                batch = whole.slice(lo, 1024)
                scores = shared.value.score(term_vectors(batch.column(at)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(into, DoubleType())]))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    voters = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_score(docs, voters).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))

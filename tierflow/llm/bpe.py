"""Byte-level BPE encoding and decoding with a given rank table.

Texts are cut into pieces by the vocabulary's split pattern and every piece is
merged on its own. The distinct pieces of a batch that the worker has not met
before are merged together: pieces of similar length form one padded matrix of
token ranks, and each round merges the leftmost pair of least rank in every
row, looks new pairs up in a hash table and closes the gaps. No text is
shuffled, and what a worker remembers is bounded.

Missing texts encode like empty ones, to no tokens. Texts of any length are
encoded whole. Decoding gives back the exact bytes; NULL token lists decode to
no bytes. Extra columns pass through.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tierflow.llm.batches import slices

# How this vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHE_BYTES = 60_000_000  # what a worker remembers of the parts of texts before it starts afresh
PART_BYTES = 200  # taken by a part beside its letters and tokens
MATRIX_WIDTH = 1024  # longer pieces are merged one by one, in n log n steps
MATRIX_CELLS = 4_000_000
_NONE = np.int64(2**40)  # rank of a pair that is no token
_WIDE_GAP = re.compile(r"\s\s").search


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from a local file of `base64 rank` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Merger:
    """Merges pieces of text into token ids by rank."""

    def __init__(self, tokens: list[bytes]):
        rank = {t: i for i, t in enumerate(tokens)}
        self.rank = rank
        self.tokens = tokens
        self.byte_ids = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        # Every way to join two tokens into a third, as an open-addressing hash table.
        left, right, made = [], [], []
        for i, t in enumerate(tokens):
            for cut in range(1, len(t)):
                a, b = rank.get(t[:cut]), rank.get(t[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), made.append(i)
        keys = np.array(left, np.int64) << 32 | np.array(right, np.int64)
        self.bits = max(4, int(np.ceil(np.log2(2 * len(keys) + 1))))
        size = 1 << self.bits
        self.keys, self.made = np.full(size, -1, np.int64), np.full(size, _NONE, np.int64)
        todo, ids, slot = keys, np.array(made, np.int64), self._slot(keys)
        self.probes = 0
        while len(todo):
            self.probes += 1
            free = self.keys[slot] == -1
            at, first = np.unique(np.where(free, slot, -1), return_index=True)
            first = first[at >= 0]
            self.keys[slot[first]], self.made[slot[first]] = todo[first], ids[first]
            left_over = np.ones(len(todo), bool)
            left_over[first] = False
            todo, ids, slot = todo[left_over], ids[left_over], (slot[left_over] + 1) & (size - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token each pair joins to, or a rank beyond all tokens."""
        keys = left << 32 | right
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.made[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1) & (left >= 0) & (right >= 0))
        for _ in range(self.probes):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            hit = self.keys[slot[open_]] == keys[open_]
            found[open_[hit]] = self.made[slot[open_[hit]]]
            open_ = open_[~hit & (self.keys[slot[open_]] != -1)]
        return found

    def merge_matrix(self, ids: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of a matrix padded with -1 until no pair is a token; the merged rows and their lengths."""
        out, out_length = ids.copy(), length.copy()
        row = np.arange(len(ids))
        rank = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while rank.shape[1]:
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(ids)), at]
            done = best == _NONE
            if done.any():
                out[row[done], : ids.shape[1]], out_length[row[done]] = ids[done], length[done]
                go = ~done
                ids, rank, row, length, at, best = ids[go], rank[go], row[go], length[go], at[go], best[go]
                if not len(ids):
                    return out, out_length
            n, width = ids.shape
            ids[np.arange(n), at] = best
            # Close the gap: all that stands right of the merged pair moves one to the left.
            cols = np.arange(width)
            ids = ids[cols != at[:, None] + 1].reshape(n, width - 1)
            length = length - 1
            if width > 2:
                rank = rank[cols[:-1] != np.minimum(at, width - 3)[:, None] + (at < width - 2)[:, None]].reshape(n, width - 2)
                has = np.flatnonzero(at < width - 2)
                rank[has, at[has]] = self.pair_ranks(ids[has, at[has]], ids[has, at[has] + 1])
                has = np.flatnonzero(at > 0)
                rank[has, at[has] - 1] = self.pair_ranks(ids[has, at[has] - 1], ids[has, at[has]])
            else:
                rank = rank[:, :0]
            width = int(length.max())
            ids, rank = ids[:, :width], rank[:, : max(width - 1, 0)]
        out[row, : ids.shape[1]], out_length[row] = ids, length
        return out, out_length

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, found with a heap."""
        ids: list = [int(self.byte_ids[b]) for b in piece]
        start = np.cumsum([0] + [1] * len(piece)).tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        end = len(ids)
        heap: list = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < end:
                j = after[i]
                stop = after[j] if after[j] < end else end
                rank = self.rank.get(piece[start[i]: start[stop]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(end):
            offer(i)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            if ids[i] != a or after[i] >= end or ids[after[i]] != b:
                continue
            j = after[i]
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[i] < end:
                before[after[i]] = i
            offer(before[i]), offer(i)
        return np.array([t for t in ids if t is not None], np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after another, and how many each has."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(length, kind="stable")
        short = int(np.searchsorted(length[order], MATRIX_WIDTH, "right"))
        found, sizes, lo = [], np.zeros(len(pieces), np.int64), 0
        while lo < short:
            least = int(length[order[lo]])
            hi = int(np.searchsorted(length[order[:short]], max(least + 1, least * 5 // 4), "right"))
            hi = min(hi, lo + max(1, MATRIX_CELLS // int(length[order[hi - 1]])))
            part = order[lo:hi]
            inside = np.arange(length[part[-1]]) < length[part][:, None]
            ids = np.full(inside.shape, -1, np.int64)
            ids[inside] = self.byte_ids[np.frombuffer(b"".join([pieces[i] for i in part]), np.uint8)]
            merged, sizes[part] = self.merge_matrix(ids, length[part])
            found.append(merged[np.arange(merged.shape[1]) < sizes[part][:, None]])
            lo = hi
        for i in order[short:]:
            found.append(self.merge_long(pieces[i]))
            sizes[i] = len(found[-1])
        flat = np.concatenate(found) if found else np.empty(0, np.int64)
        starts = np.empty(len(pieces), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return _gathered(flat, starts, sizes).astype(np.int32), sizes


def _gathered(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """flat[start : start + size] for every pair of bounds, one after another."""
    ends = np.cumsum(size)
    return flat[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


class Encoder:
    """Encodes batches of texts, remembering the parts of texts merged so far.

    No piece reaches across a single blank between two words, so texts are cut at
    blanks first, and only parts not met before are split by the pattern. Texts with
    several white-space characters in a row are split whole.
    """

    def __init__(self, tokens: list[bytes], pattern: str):
        self.merger, self.split = Merger(tokens), regex.compile(pattern).findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.letters = 0
        self.flat, self.start, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _parts(self, text: str) -> list[str]:
        """Keys of the parts of a text: what follows a blank, or a line feed and what stands there as it is."""
        if _WIDE_GAP(text):
            return ["\n" + piece for piece in self.split(text)]
        parts = text.split(" ")
        parts[0] = "\n" + parts[0]
        return parts

    def _learn(self, parts: list[str]) -> None:
        pieces = [self.split(p[1:] if p[:1] == "\n" else " " + p) for p in parts]
        distinct = dict.fromkeys(chain.from_iterable(pieces))
        flat, size = self.merger.merge([p.encode("utf-8") for p in distinct])
        start = np.cumsum(size) - size
        number = dict(zip(distinct, range(len(distinct)), strict=True))
        count = np.fromiter(map(len, pieces), np.int64, len(pieces))
        used = np.fromiter(map(number.__getitem__, chain.from_iterable(pieces)), np.int64, int(count.sum()))
        sums = np.concatenate([[0], np.cumsum(size[used])])[np.concatenate([[0], np.cumsum(count)])]
        self.known.update(zip(parts, range(len(self.size), len(self.size) + len(parts)), strict=True))
        self.letters += sum(map(len, parts))
        self.start = np.concatenate([self.start, len(self.flat) + sums[:-1]])
        self.size = np.concatenate([self.size, np.diff(sums)])
        self.flat = np.concatenate([self.flat, _gathered(flat, start[used], size[used])])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids one after another, and where each text's ids start."""
        if self.letters + PART_BYTES * len(self.known) + self.flat.nbytes > CACHE_BYTES:
            self._forget()
        cut = [self._parts(t) for t in texts]
        parts = list(chain.from_iterable(cut))
        new = list(dict.fromkeys(parts).keys() - self.known.keys())
        if new:
            self._learn(new)
        code = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        size = self.size[code]
        bounds = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, cut)])]
        return _gathered(self.flat, self.start[code], size), bounds


def _with_columns(df: DataFrame, ranks_path: str, column: str, fields: dict, start: Callable[[list[bytes]], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """`df` with new columns, made from one column by what `start` returns for the rank table."""
    if taken := set(fields) & set(df.columns):
        raise ValueError(f"the table already has a column {', '.join(sorted(taken))}")
    shared = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    at = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = None
        for whole in batches:
            step = step or start(shared.value)
            for batch in slices(whole, at):
                yield pa.RecordBatch.from_arrays([*batch.columns, *step(batch.column(at))], names=[*batch.schema.names, *fields])

    return df.mapInArrow(run, StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in fields.items())]))


def _encoding(pattern: str) -> Callable[[list[bytes]], Callable[[pa.Array], list[pa.Array]]]:
    def start(tokens: list[bytes]) -> Callable[[pa.Array], list[pa.Array]]:
        encoder = Encoder(tokens, pattern)

        def step(texts: pa.Array) -> list[pa.Array]:
            ids, bounds = encoder.encode([t or "" for t in texts.to_pylist()])
            return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))]
        return step
    return start


def _decoding(tokens: list[bytes]) -> Callable[[pa.Array], list[pa.Array]]:
    size = np.fromiter(map(len, tokens), np.int64)
    flat, start = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size

    def step(lists: pa.Array) -> list[pa.Array]:
        ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = np.array(lists.value_lengths().fill_null(0), np.int64)
        data = _gathered(flat, start[ids], size[ids])
        bounds = np.concatenate([[0], np.cumsum(size[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return [pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data.tobytes())])]
    return step


def encode(df: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """`df` with the token ids of its text column, without special tokens."""
    return _with_columns(df, ranks_path, text, {into: ArrayType(IntegerType())}, _encoding(pattern))


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """`df` with the bytes that its token ids stand for."""
    return _with_columns(df, ranks_path, ids, {into: BinaryType()}, _decoding)


def round_trip(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded",
               pattern: str = SPLIT_PATTERN) -> DataFrame:
    """`df` with its texts' token ids and the bytes decoded from them, by a single worker for each task."""
    def start(tokens: list[bytes]) -> Callable[[pa.Array], list[pa.Array]]:
        encoding, decoding = _encoding(pattern)(tokens), _decoding(tokens)

        def step(texts: pa.Array) -> list[pa.Array]:
            coded = encoding(texts)
            return [*coded, *decoding(coded[0])]
        return step
    return _with_columns(df, ranks_path, text, {ids: ArrayType(IntegerType()), decoded: BinaryType()}, start)


def token_digests(df: DataFrame, ranks_path: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text; per document the token count and digests of ids and decoded bytes."""
    return round_trip(df.select(id_column, text), ranks_path, text).select(
        id_column,
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, with the multilingual rank table in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks_file(tokenizer_dir))


def ranks_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")

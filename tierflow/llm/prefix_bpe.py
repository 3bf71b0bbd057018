"""Byte-level BPE by dynamic programming over prefixes, with a tokenizer file's own merges.

Every prefix of a piece of text has exactly one last token in its encoding. An
automaton over the vocabulary reports all tokens that end at a position, and the
one that may follow the last token before it is the one to store. Two tokens may
stand side by side if no merge ever joins what lies left and right of the seam between them, which
their edges tell. Going back from the end, token by token, gives the same ids
as merging pair after pair, in time that grows with the length alone.

Missing texts encode like empty ones, to no tokens, and texts of any length are
encoded whole. Tokens added to the vocabulary, such as an end-of-text mark, are
found first, as ordinary parts of a text. Decoding gives back the exact text;
NULL token lists decode to an empty one. Extra columns pass through, and a new
column's name must be free.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tierflow.llm.batches import slices

# How texts are split before they are encoded.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_BYTES = 60_000_000  # a worker remembers the ids of parts of texts up to this size, then starts afresh
ENTRY_BYTES = 200  # what an entry takes beside its text and ids
PAIR_BITS = 21  # room for pairs of tokens, as a power of two
LONG_PIECE = 200  # bytes; longer pieces are encoded one by one
_NEVER = 2**40
_WIDE_GAP = re.compile(r"\s\s").search


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a tokenizer file: printable ones for themselves, all others from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, split = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or split["type"] != "ByteLevel" or split["add_prefix_space"] or spec["normalizer"] or model.get("ignore_merges"):
            raise ValueError("not a plain byte-level BPE tokenizer")
        letters, ids = _byte_letters(), model["vocab"]
        self.text = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}
        self.byte_ids = {token[0]: i for i, token in self.text.items() if len(token) == 1}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that take in their surroundings are not supported")
        self.text |= {i: token.encode() for token, i in self.added.items()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = {}  # when a token comes into being: the rank of its merge
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if whole in self.made or any(len(self.text[p]) > 1 and p not in self.made for p in pair):
                raise ValueError("every merge must make a new token from earlier ones")
            self.rank[pair], self.parts[whole], self.made[whole] = rank, pair, rank

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token (0 left, 1 right) while it is merged, from its byte on, and until when."""
        out = [(token, _NEVER)]
        while token in self.parts:
            until, token = self.made[token], self.parts[token][side]
            out.append((token, until))
        return out[::-1]


class NumberMap:
    """Looks up many whole numbers from 0 on at once, in an open-addressing hash table."""

    def __init__(self, entries: dict[int, int]):
        self.bits = max(4, (2 * len(entries)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, -1, np.int64)
        keys, values = np.fromiter(entries, np.int64, len(entries)), np.fromiter(entries.values(), np.int64, len(entries))
        slot = spread(keys, self.bits)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            at, first = np.unique(slot[free], return_index=True)
            self.keys[at], self.values[at] = keys[free[first]], values[free[first]]
            left = np.ones(len(keys), bool)
            left[free[first]] = False
            keys, values, slot = keys[left], values[left], (slot[left] + 1) & (len(self.keys) - 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys, -1 where there is none."""
        slot = spread(keys, self.bits)
        out, held = self.values[slot], self.keys[slot]
        off = np.flatnonzero(held != keys)
        out[off] = -1
        off = off[held[off] != -1]
        while len(off):
            slot[off] = (slot[off] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[off]]
            hit = held == keys[off]
            out[off[hit]] = self.values[slot[off[hit]]]
            off = off[~hit & (held != -1)]
        return out


def spread(keys: np.ndarray, bits: int) -> np.ndarray:
    """Places of keys in a table of 2**bits entries."""
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(np.int64)


class SuffixAutomaton:
    """Reads texts byte by byte and tells which tokens end there, the longest first.

    A state is the longest end of what was read that begins a token. Where no token
    goes on with the next byte, `back` leads to the next shorter such end.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.steps: dict[int, int] = {}
        at_state = [-1]
        for token, text in tokens.items():
            state = 0
            for byte in text:
                key = state << 8 | byte
                if key not in self.steps:
                    self.steps[key] = len(at_state)
                    at_state.append(-1)
                state = self.steps[key]
            at_state[state] = token
        self.back, self.longest = [0] * len(at_state), at_state
        self.shorter = [-1] * (max(tokens) + 1)
        below: list[list[tuple[int, int]]] = [[] for _ in at_state]
        for key, state in self.steps.items():
            below[key >> 8].append((key & 255, state))
        level = [0]
        while level:
            for state in level:
                for byte, child in below[state]:
                    back = self.step(self.back[state], byte) if state else 0
                    self.back[child] = back
                    if at_state[child] >= 0:
                        self.shorter[at_state[child]] = self.longest[back]
                    else:
                        self.longest[child] = self.longest[back]
            level = [child for state in level for _, child in below[state]]
        self.step_map = NumberMap(self.steps)
        self.back_of, self.longest_at, self.shorter_than = map(np.array, (self.back, self.longest, self.shorter))

    def step(self, state: int, byte: int) -> int:
        while (after := self.steps.get(state << 8 | byte)) is None:
            state = self.back[state]
        return after

    def step_all(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        after = self.step_map.get(state << 8 | byte)
        stuck = np.flatnonzero(after < 0)
        while len(stuck):
            state[stuck] = self.back_of[state[stuck]]
            after[stuck] = self.step_map.get(state[stuck] << 8 | byte[stuck])
            stuck = stuck[after[stuck] < 0]
        return after


class Encoder:
    """Encodes texts to token ids, packed as little-endian 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None
        self.edges: tuple[dict[int, list], dict[int, list]] = {}, {}
        # Whether tokens may stand side by side, for as many pairs as the table has room for.
        self.pairs, self.fits = np.full(1 << PAIR_BITS, -1, np.int64), np.zeros(1 << PAIR_BITS, bool)
        own = dict.fromkeys(vocabulary.byte_ids.values())
        for token, (left, right) in vocabulary.parts.items():
            # Some tokens are never the encoding of their own text; nothing may match them.
            if left in own and right in own and self.crossed(left, right) == vocabulary.made[token]:
                own[token] = None
        self.automaton = SuffixAutomaton({token: vocabulary.text[token] for token in own})
        self.length = np.array([len(vocabulary.text.get(i, b"")) for i in range(max(vocabulary.text) + 1)])
        self._forget()

    def _forget(self) -> None:
        self.known = {"\t" + mark: token.to_bytes(4, "little") for mark, token in self.vocabulary.added.items()}
        self.size = 0

    def crossed(self, left: int, right: int) -> int:
        """Rank of the first merge across the seam between two tokens."""
        for side, token in ((1, left), (0, right)):
            if token not in self.edges[side]:
                self.edges[side][token] = self.vocabulary.edge(token, side)
        a, b, rank = self.edges[1][left], self.edges[0][right], self.vocabulary.rank
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            merge = rank.get((x, y), _NEVER)
            # Of equal merges the leftmost comes first.
            if merge < x_until and merge <= y_until or x_until == y_until == _NEVER:
                return merge
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def side_by_side(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether no merge ever joins what lies left and right of each seam."""
        pair = left << 32 | right
        slot = spread(pair, PAIR_BITS)
        out = self.fits[slot]
        new = np.flatnonzero(self.pairs[slot] != pair)
        if len(new):
            pairs, first, each = np.unique(pair[new], return_index=True, return_inverse=True)
            found = np.array([self.crossed(p >> 32, p & 0xFFFFFFFF) == _NEVER for p in pairs.tolist()], bool)
            out[new] = found[each]
            # Pairs that share a place in the table leave it to the first of them.
            place, kept = np.unique(slot[new][first], return_index=True)
            self.pairs[place], self.fits[place] = pairs[kept], found[kept]
        return out

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces one after another, and how many each has."""
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        begin = np.cumsum(size) - size
        order = np.argsort(-size, kind="stable")
        start, state = begin[order], np.zeros(len(pieces), np.int64)
        reach = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")

        # The last token of every prefix, a byte further in all pieces at a time.
        last = np.zeros(len(data) + 1, np.int64)
        for i, n in enumerate(reach.tolist()):
            state = self.automaton.step_all(state[:n], data[start[:n] + i].astype(np.int64))
            end, own, token = start[:n] + i + 1, start[:n], self.automaton.longest_at[state]
            while len(end):
                before = end - self.length[token]
                fits = before == own
                inner = np.flatnonzero(~fits)
                fits[inner] = self.side_by_side(last[before[inner]], token[inner])
                last[end[fits]] = token[fits]
                rest = ~fits
                end, own, token = end[rest], own[rest], self.automaton.shorter_than[token[rest]]

        # Back from the end of every piece, token by token.
        used = np.zeros(len(data) + 1, bool)
        place, left = begin + size, begin
        while len(place):
            go = place > left
            place, left = place[go], left[go]
            used[place] = True
            place = place - self.length[last[place]]
        ends = np.flatnonzero(used)
        return last[ends], np.diff(np.searchsorted(ends, np.append(begin, len(data)), "right"))

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same for one very long piece."""
        last, size, fits = [0] * (len(piece) + 1), self.length.tolist(), {}
        state = 0
        for end, byte in enumerate(piece, 1):
            state = self.automaton.step(state, byte)
            token = self.automaton.longest[state]
            while before := end - size[token]:
                pair = last[before], token
                if pair not in fits:
                    fits[pair] = self.crossed(*pair) == _NEVER
                if fits[pair]:
                    break
                token = self.automaton.shorter[token]
            last[end] = token
        out, end = [], len(piece)
        while end:
            out.append(last[end])
            end -= size[last[end]]
        return np.array(out[::-1], np.int64)

    def _parts(self, text: str) -> list[str]:
        """Keys of the parts of a text without added tokens.

        No piece reaches across a single blank between two words, so texts are cut at
        blanks, and a part stands for itself and the blank before it. A part
        without one is kept under a line feed.
        """
        if _WIDE_GAP(text):
            return ["\n" + piece for piece in self.split(text)]
        parts = text.split(" ")
        parts[0] = "\n" + parts[0]
        return parts

    def _learn(self, parts: list[str]) -> None:
        """Encode parts of texts not met before."""
        cut = [self.split(p[1:] if p[:1] == "\n" else " " + p) for p in parts]
        pieces = {p: p.encode("utf-8") for p in chain.from_iterable(cut)}
        coded = {p: self.merge_long(data).astype("<u4").tobytes() for p, data in pieces.items() if len(data) > LONG_PIECE}
        short = [p for p in pieces if p not in coded] if coded else list(pieces)
        ids, count = self.merge([pieces[p] for p in short])
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(count)).tolist()
        coded |= {p: packed[a:b] for p, a, b in zip(short, [0, *ends], ends, strict=False)}
        made = [coded[own[0]] if len(own) == 1 else b"".join(map(coded.__getitem__, own)) for own in cut]
        self.known.update(zip(parts, made, strict=True))
        self.size += ENTRY_BYTES * len(parts) + sum(map(len, parts)) + sum(map(len, made))

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.size > REMEMBERED_BYTES:
            self._forget()
        cut = []
        for text in texts:
            between = self.marks.split(text) if self.marks else [text]
            cut.append([key for i, t in enumerate(between) if t for key in (["\t" + t] if i % 2 else self._parts(t))])
        new = dict.fromkeys(chain.from_iterable(cut)).keys() - self.known.keys()
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, keys)) for keys in cut]

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.vocabulary.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _with_columns(df: DataFrame, tokenizer: str, column: str, fields: dict, step: Callable[[Encoder, list], list[list]]) -> DataFrame:
    """`df` with new columns that `step` makes from the values of one column."""
    if taken := set(fields) & set(df.columns):
        raise ValueError(f"the table already has a column {', '.join(sorted(taken))}")
    with open(tokenizer, encoding="utf-8") as file:
        source = df.sparkSession.sparkContext.broadcast(file.read())
    at = df.columns.index(column)
    schema = StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in fields.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for whole in batches:
            encoder = encoder or Encoder(Vocabulary(source.value))
            for batch in slices(whole, at):
                made = step(encoder, batch.column(at).to_pylist())
                kinds = [pa.string() if isinstance(k, StringType) else pa.binary() for k in fields.values()]
                arrays = [pa.array(v, k) for v, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *fields])

    return df.mapInArrow(run, schema)


def encode(df: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """`df` with the token ids of its text column, packed as little-endian 32-bit numbers."""
    return _with_columns(df, tokenizer, text, {into: BinaryType()}, lambda e, texts: [e.encode([t or "" for t in texts])])


def decode(df: DataFrame, tokenizer: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """`df` with the text that its packed token ids stand for."""
    return _with_columns(df, tokenizer, ids, {into: StringType()}, lambda e, packed: [[e.decode(p or b"") for p in packed]])


def round_trip(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """`df` with its texts' packed token ids and the texts decoded from them, in one pass."""
    def step(encoder: Encoder, texts: list) -> list[list]:
        packed = encoder.encode([t or "" for t in texts])
        return [packed, [encoder.decode(p) for p in packed]]
    return _with_columns(df, tokenizer, text, {ids: BinaryType(), decoded: StringType()}, step)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer file in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, tokenizer_file(tokenizer_dir)).select(
        "doc_id",
        F.expr("octet_length(token_ids) DIV 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

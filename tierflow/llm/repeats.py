"""Substring dedup: cutting passages that occurred before, found by level-wise doubling.

A window is `WINDOW` consecutive words of one document. A word goes if any
window that covers it starts earlier elsewhere (in a smaller document id,
or earlier in the same document), judged on the input.

Windows are found by doubling. First come windows of half the length: each
full window is represented by the half window with the least hash inside it, so
equal full windows have equal representatives, and only about one half window in six is
looked at. Where such a half window occurs once, no full window around it repeats. The
others are extended to the full length. All full windows around one half window
are compared together first, by one hash of their whole span, which settles
copied passages; only the first copy of each distinct span compares its full windows one by
one. Longer windows would cover no further words, so the doubling ends there.

Repeats inside an Arrow batch are settled before anything is shuffled, so a passage
that fills a third of all documents sends one row per batch. NULL texts have no
words. Rows that share an id and a text count as one document; rows without an id come last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm import wordhash
from tierflow.sources.tables import checkpointed

WINDOW = 20

_NO_ID = np.iinfo(np.int64).max
# An occurrence of one or more neighbouring windows. `group` and `span` are hashes; `doc`, `text` and
# `start` give its place in the order of the corpus, `windows` how many windows it stands for.
_FIELDS = {"group": np.uint64, "span": np.uint64, "doc": np.int64, "text": np.int64, "start": np.int32, "windows": np.int32}
_ROW_BYTES = sum(np.dtype(t).itemsize for t in _FIELDS.values())
_REPEATED, _OPEN = 0, 1

Occurrences = dict[str, np.ndarray]


def _join(parts: list[Occurrences]) -> Occurrences:
    return {f: np.concatenate([p[f] for p in parts] or [np.empty(0, t)]).astype(t, copy=False) for f, t in _FIELDS.items()}


def _pick(rows: Occurrences, at: np.ndarray) -> Occurrences:
    return {f: v[at] for f, v in rows.items()}


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first least value among values[i : i + width], for every i, by doubling."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        right = at[step:]
        left = at[: len(right)]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def _half_windows(words: wordhash.Words, hashes: np.ndarray, size: int) -> Occurrences | None:
    """The representatives of all full windows, with the span of the windows each stands for."""
    half = size // 2
    at, found = words.windows(hashes, half)
    full = words.windows_at(size)
    if not len(full):
        return None
    value = np.full(len(hashes), np.iinfo(np.uint64).max)
    value[at] = found
    chosen = _least_in_windows(value, size - half + 1)[full]
    new = np.ones(len(full), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (full[1:] != full[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(full)))
    start = full[first]
    return {"group": value[chosen[first]], "span": wordhash.run_hashes(hashes, start, start + count + size - 1), "start": start, "windows": count}


def _first_of_each(rows: Occurrences) -> tuple[Occurrences, np.ndarray, np.ndarray]:
    """Occurrences ordered by group, span and place; whether each is its span's first (or shares its place); where groups begin."""
    order = np.lexsort((rows["start"], rows["text"], rows["doc"], rows["span"], rows["group"]))
    rows = _pick(rows, order)
    group = np.ones(len(order), bool)
    group[1:] = rows["group"][1:] != rows["group"][:-1]
    span = group.copy()
    span[1:] |= rows["span"][1:] != rows["span"][:-1]
    begin = np.flatnonzero(span)[np.cumsum(span) - 1] if len(order) else order
    first = (rows["doc"] == rows["doc"][begin]) & (rows["text"] == rows["text"][begin]) & (rows["start"] == rows["start"][begin])
    return rows, first, group


def _dealt(rows: Occurrences, tasks: int) -> Iterator[pa.RecordBatch]:
    """Occurrences packed into one row per task; those repeated within the batch are marked by a group of 0."""
    rows, first, _ = _first_of_each(rows)
    rows["group"] = np.where(first, rows["group"] | np.uint64(1), np.uint64(0))
    task = np.where(first, wordhash.mixed(rows["group"]), wordhash.mixed(rows["text"].view(np.uint64))) % np.uint64(tasks)
    order = np.lexsort((rows["start"], rows["text"], rows["doc"], task))
    rows, task = _pick(rows, order), task[order]
    cuts = np.searchsorted(task, np.arange(tasks + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(cuts))
    packed = [b"".join(rows[f][cuts[t]: cuts[t + 1]].tobytes() for f in _FIELDS) for t in used]
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(packed, pa.binary())], names=["task", "packed"])


def _unpacked(packed: bytes) -> Occurrences:
    n, at, out = len(packed) // _ROW_BYTES, 0, {}
    for f, kind in _FIELDS.items():
        out[f] = np.frombuffer(packed, kind, n, at)
        at += out[f].nbytes
    return out


def _settled(table: pa.Table) -> pa.Table:
    """Which occurrences are repeated, and which must still compare their full windows; one row per document."""
    rows = _join([_unpacked(p) for p in table["packed"].to_pylist()])
    known = rows["group"] == 0
    repeated = _pick(rows, known)
    rows, first, group = _first_of_each(_pick(rows, ~known))
    begin = np.flatnonzero(group)
    several = np.zeros(len(begin), bool)
    if len(begin):
        last = np.append(begin[1:], len(group)) - 1
        several = rows["span"][begin] != rows["span"][last]
    open_ = first & several[np.cumsum(group) - 1]
    parts = [(repeated, _REPEATED), (_pick(rows, ~first), _REPEATED), (_pick(rows, open_), _OPEN)]
    every = _join([p for p, _ in parts])
    state = np.repeat([s for _, s in parts], [len(p["doc"]) for p, _ in parts])
    order = np.lexsort((every["start"], every["text"], every["doc"]))
    every, state = _pick(every, order), state[order]
    new = np.ones(len(order), bool)
    new[1:] = (every["doc"][1:] != every["doc"][:-1]) | (every["text"][1:] != every["text"][:-1])
    at = np.flatnonzero(new)
    runs = every["start"].astype(np.int64) << 24 | every["windows"].astype(np.int64) << 1 | state
    return pa.table({"_doc": every["doc"][at], "_text": every["text"][at],
                     "runs": pa.ListArray.from_arrays(pa.array(np.append(at, len(order)), pa.int32()), pa.array(runs, pa.int64()))})


def _runs(column: pa.Array, state: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First window and number of windows of every run in the given state, row by row."""
    for runs in column:
        runs = np.array(runs.as_py() or [], np.int64)
        runs = runs[(runs & 1) == state]
        yield runs >> 24, (runs >> 1) & 0x7FFFFF


def _spread(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every run."""
    ends = np.cumsum(count)
    return np.repeat(start - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)


def _text_key() -> tuple[Column, Column]:
    return F.coalesce("doc_id", F.lit(int(_NO_ID))), F.xxhash64(F.coalesce("text", F.lit("")))


def repeated_windows(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Runs of windows that start earlier elsewhere: columns _doc, _text (the document) and runs.

    `docs` has _doc, _text and text.
    """
    tasks = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "_doc long, _text long, runs array<long>"

    def settled(found: Callable, rows: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc, text = (batch.column(c).to_numpy() for c in ("_doc", "_text"))
                parts = []
                for lo, _, words in wordhash.blocks(batch.column("text")):
                    part = found(words, batch, lo)
                    if part:
                        row = words.row[part["start"]]
                        parts.append(part | {"doc": doc[lo + row], "text": text[lo + row], "start": part["start"] - words.first[row]})
                yield from _dealt(_join(parts), tasks)
        return rows.mapInArrow(run, "task long, packed binary").groupBy("task").applyInArrow(_settled, kind)

    def full_windows(words: wordhash.Words, batch: pa.RecordBatch, lo: int) -> Occurrences | None:
        runs = _runs(batch.column("runs").slice(lo, len(words.count)), _OPEN)
        at = np.concatenate([_spread(start + words.first[i], count) for i, (start, count) in enumerate(runs)])
        found = wordhash.run_hashes(words.hashes(), at, at + size)
        return {"group": found, "span": np.zeros(len(at), np.uint64), "start": at, "windows": np.ones(len(at), np.int32)} if len(at) else None

    first = checkpointed(settled(lambda words, *_: _half_windows(words, words.hashes(), size), docs))
    open_ = first.where("exists(runs, r -> (r & 1) = 1)").groupBy("_doc", "_text").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    second = settled(full_windows, docs.join(open_, ["_doc", "_text"]).select("_doc", "_text", "text", "runs"))
    return first.union(second).select("_doc", "_text", F.filter("runs", lambda r: r.bitwiseAND(1) == _REPEATED).alias("runs")).where("size(runs) > 0")


def _kept_texts(words: wordhash.Words, keep: np.ndarray) -> list[bytes]:
    """The kept words of every text, joined by one blank."""
    rows = words.row[keep]
    start, end = words.start[keep], words.end[keep]
    follows = np.zeros(len(rows), bool)
    follows[:-1] = rows[1:] == rows[:-1]
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[start] += 1
    edge[end] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[end[follows]] = 32
    inside[end[follows]] = True
    text = data[inside].tobytes()
    size = np.bincount(rows, (end - start + follows), len(words.count)).astype(np.int64)
    cuts = np.concatenate([[0], np.cumsum(size)]).tolist()
    return [text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every row of `docs` (doc_id, text) without its repeated words.

    Columns: doc_id, text (the kept words joined by one blank), kept_sha256, n_words, n_removed.
    """
    doc, text = _text_key()
    # Both joins with the texts read the same columns, so that the texts are shuffled once.
    keyed = docs.select(doc.alias("_doc"), text.alias("_text"), "text")
    gone = repeated_windows(keyed, size).groupBy("_doc", "_text").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, count = [], [], []
            for lo, hi, words in wordhash.blocks(batch.column("text")):
                edge = np.zeros(len(words.row) + 1, np.int64)
                for i, (start, windows) in enumerate(_runs(batch.column("runs").slice(lo, hi - lo), _REPEATED)):
                    np.add.at(edge, start + words.first[i], 1)
                    np.add.at(edge, start + words.first[i] + windows + size - 1, -1)
                keep = np.cumsum(edge[:-1]) == 0
                texts += _kept_texts(words, keep)
                count.append(words.count)
                removed.append(words.count - np.bincount(words.row[keep], minlength=hi - lo))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                 *(pa.array(np.concatenate(n) if n else [], pa.int64()) for n in (count, removed))],
                names=["doc_id", "text", "kept_sha256", "n_words", "n_removed"])

    return keyed.join(gone, ["_doc", "_text"], "left").select(
        F.nullif("_doc", F.lit(int(_NO_ID))).alias("doc_id"), "text", "runs").mapInArrow(
        cut, "doc_id long, text string, kept_sha256 string, n_words long, n_removed long")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier passage of 20 words, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")

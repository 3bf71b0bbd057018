"""Shape landed columns: pick and rename, normalize headers, convert types in place.

Each operator emits a single projection, so long cast lists stay one step of
generated code and column pruning reaches the scan.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Converter = Callable[[Column], Column]


def project(df: DataFrame, spec: Sequence[tuple[str, str | Column]]) -> DataFrame:
    """Select columns in the given order under new names: (output name, source column)."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in spec]
    return df.select(*cols)


def identifier(header: str) -> str:
    """A header as an identifier: runs of non-alphanumerics become '_', ends trimmed.

    Words written together are parted too: 'ADEmail' becomes 'AD_Email'.
    """
    parted = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", header)
    return re.sub(r"[^0-9A-Za-z]+", "_", parted).strip("_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename headers such as 'Work-Life Balance Score' to 'Work_Life_Balance_Score'.

    Two headers that normalize to the same name (case ignored) are an error.
    """
    names = [identifier(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, name in zip(df.columns, names):
        key = name.lower()
        if not name or key in seen:
            raise ValueError(f"header {raw!r} collides with {seen.get(key)!r} as {name!r}")
        seen[key] = raw
    return df.toDF(*names)


def conform_types(df: DataFrame, converters: Mapping[str, Converter]) -> DataFrame:
    """Convert the listed columns in place; other columns and the order are kept."""
    unknown = [c for c in converters if c not in df.columns]
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    return df.select(*[converters[c](F.col(c)).alias(c) if c in converters else F.col(c) for c in df.columns])


def with_lineage(df: DataFrame, source_file: Column, clock: Column | None = None) -> DataFrame:
    """Put `processing_time` (the load time, one value per query) and `source_file` first."""
    stamp = clock if clock is not None else F.current_timestamp()
    return df.select(stamp.alias("processing_time"), source_file.alias("source_file"), "*")

"""Arrow batches cut by size, so that long texts don't add up in a worker's memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2_000_000


def slices(batch: pa.RecordBatch, column: int, limit: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in parts of bounded size in one column; a larger value comes alone, and an empty batch comes as it is."""
    values = batch.column(column)
    lists = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if lists else pc.binary_length(values)
    ends = np.cumsum(sizes.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) * (4 if lists else 1))
    lo = done = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(ends, done + (limit or BATCH_BYTES), "right")))
        yield batch.slice(lo, hi - lo)
        lo, done = hi, int(ends[hi - 1])
    if not batch.num_rows:
        yield batch

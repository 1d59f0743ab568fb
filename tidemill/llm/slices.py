"""Arrow batches of texts in slices of bounded size, so that a task's memory does not follow the length of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4_000_000
MOST_ROWS = 65_536


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 0, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``size`` bytes of text, or with one text that is longer."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            most = size + (ends[start - 1] if start else 0)
            stop = min(max(start + 1, int(np.searchsorted(ends, most, side="right"))), start + MOST_ROWS)
            # a copy, as Arrow's text kernels misread the offsets of a slice
            yield batch.take(pa.array(np.arange(start, stop)))
            start = stop

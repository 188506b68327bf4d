"""Cutting Arrow batches so that a Python worker holds little text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that operators work on at once.
TEXT_BYTES = 8 << 20
#: The same where texts are split into words, which take many times their size.
SPLIT_BYTES = 1 << 20


def by_text_size(batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``limit`` bytes in column number ``text``.

    A longer text gets a slice of its own; empty batches are left out.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last

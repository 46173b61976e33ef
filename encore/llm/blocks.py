"""Cutting Arrow batches of rows into blocks whose texts stay small together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def text_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, whose last column holds texts, in blocks of up to ``size`` bytes of text.

    A longer text is a block of its own.
    """
    for batch in batches:
        ends = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(batch.num_columns - 1)])
        at = 0
        while at < len(ends):
            upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")))
            yield batch.slice(at, upto - at)
            at = upto

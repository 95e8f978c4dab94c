"""Columns of bytes in Arrow batches as single numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on together, unless one text alone is longer.
GROUP_BYTES = 1 << 22


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and the bounds of its rows in them.

    Row ``k`` lies between ``bounds[k]`` and ``bounds[k + 1]``.  Nulls count as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or bounds[0] == bounds[-1]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def column(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The column of type ``kind`` (string or binary) that :func:`flat` takes apart."""
    return pa.Array.from_buffers(kind, len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The texts of a batch as bytes, from its column ``text`` or that field of its struct ``row``.

    They are made a few at a time, so that a batch is not held twice.
    """
    column = batch.column("text") if "text" in batch.schema.names else batch.column("row").field("text")
    for at in range(0, len(column), 64):
        yield from column.slice(at, 64).cast(pa.binary()).fill_null(b"").to_pylist()


def groups(batches: Iterable[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the column ``name`` holds about GROUP_BYTES in each."""
    for batch in batches:
        sizes = np.diff(flat(batch.column(name))[1])
        number = (np.cumsum(sizes) - sizes) // GROUP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)

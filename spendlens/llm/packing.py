"""Packing tokenized documents into as few training sequences as possible.

Best fit, largest first: a document goes to the open sequence with the smallest
gap that holds it.  Documents of one length are interchangeable, and so are
sequences with one gap, so both are kept as sorted ranges of equal values: a
sweep matches the whole range of documents of a length to the ranges of gaps
above it, ranks inside the ranges settle which document gets which gap, the
gaps shrink, and the next length follows.  The ranges are as many as there are
lengths, whatever the number of documents; Spark counts the lengths, ranks the
documents and places each one.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .encoders import DEFAULT_TOKENIZER, encoder
from .ranks import rank_within

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def tokenize_pieces(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, size: int = SEQUENCE_TOKENS,
                    keep_ids: bool = False) -> DataFrame:
    """Each document's ids and the closing id, cut into pieces of at most ``size``.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers if
    ``keep_ids``.  A null or empty text is its closing id alone.
    """
    end = np.asarray([END_OF_DOCUMENT], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())]
                       + [("ids", pa.binary())] * keep_ids)

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            rows = []
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(texts)):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    row = (doc_id, k, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append(row + (part,) if keep_ids else row)
            columns = list(zip(*rows)) or [[] for _ in schema]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(pieces, PIECE_SCHEMA + ", ids binary" * keep_ids)


def best_fit_ranges(lengths: dict[int, int], size: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where documents of each length go, as ranges of their ranks.

    ``lengths`` counts documents by length.  A row ``(length, rank, sequence,
    each, offset)`` says: from that rank on, documents of the length fill the
    sequences from ``sequence`` on, ``each`` in a sequence, starting at
    ``offset`` there.
    """
    placed, opened = [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # ranges (first sequence, how many) by gap
    sizes: list[int] = []  # the gaps there are, ascending

    def add(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, count))

    for length in sorted(lengths, reverse=True):
        rank, left = 0, lengths[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    sizes.pop(at)
            else:
                gap, first, count = size, opened, -(-left // (size // length))
                opened += count
            each = min(gap // length, left)
            full = min(count, left // each)
            placed.append((length, rank, first, each, size - gap))
            add(gap - each * length, first, full)
            add(gap, first + full, count - full)
            rank, left = rank + full * each, left - full * each
    return np.array(placed, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with their ``sequence_id`` and the ``offset`` at which they lie there.

    Needs a ``length`` from 1 to ``size``; other columns are kept.  Sequences
    have no gaps before their end.  Repeated rows are packed one by one.
    """
    pieces = pieces.persist()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranges = best_fit_ranges(counts, size)
    ranges = ranges[np.lexsort((ranges[:, 1], ranges[:, 0]))]
    longest = 1 << 48
    starts = ranges[:, 0] * longest + ranges[:, 1]
    ranked = rank_within(pieces, F.col("length"), F.struct(*[c for c in pieces.columns if c != "ids"]))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in (1, 2))
            _, first_rank, first, each, offset = ranges[
                np.searchsorted(starts, length * longest + rank, "right") - 1].T
            nth = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(first + nth // each), pa.array(offset + nth % each * length)],
                names=["row", "sequence_id", "offset"])

    row = ranked.schema["row"].dataType.simpleString()
    placed = ranked.mapInArrow(place, f"row {row}, sequence_id bigint, offset bigint")
    return placed.select("row.*", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``): one row per piece with its place."""
    return pack(tokenize_pieces(docs, tokenizer, size), size)

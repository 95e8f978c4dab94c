"""Token ids in binary record files, with an index for reading them in any order.

A record is its length in bytes (unsigned 64-bit), that length's masked
CRC-32C, the ids and their masked CRC-32C, all little-endian: the framing that
common training frameworks read.  Ids are unsigned integers of 16 bits where the
vocabulary allows it, else of 32; the index tells which.  Every task writes one file
and hands Spark the index rows for it.  Only the rows of successful tasks get
into the index, so a repeated task leaves a file that nothing refers to.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import arrays
from .crc32c import masked_crc32c
from .encoders import DEFAULT_TOKENIZER, encoder, vocabulary_size

# Units of two bytes around the ids of a record: length and its checksum before, checksum after.
BEFORE, AFTER = 6, 2
# Neighbouring records that are fetched in one request, in bytes.
READ_BYTES = 1 << 22
INDEX = "doc_id bigint, file string, part int, at bigint, tokens_before bigint, n_tokens bigint, id_bytes int"


class DamagedRecord(ValueError):
    """A record whose bytes don't fit its checksums or its index row."""


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path``, a URI or an absolute path, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def frame(units: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records as one array of 16-bit units, and where each begins; ``inner`` are the bounds of their ids in ``units``."""
    sizes = np.diff(inner)
    outer = _starts(sizes + BEFORE + AFTER)
    lengths = (2 * sizes).astype("<u8").view("<u2")
    out = np.empty(outer[-1], "<u2")
    out[outer[:-1, None] + np.arange(4)] = lengths.reshape(-1, 4)
    out[outer[:-1, None] + np.arange(4, 6)] = _halves(masked_crc32c(lengths, 4 * np.arange(len(inner)), 8))
    for at, a, b in zip((outer[:-1] + BEFORE).tolist(), inner[:-1].tolist(), inner[1:].tolist()):
        out[at:at + b - a] = units[a:b]
    out[outer[1:, None] + np.arange(-2, 0)] = _halves(masked_crc32c(units, inner))
    return out, outer


def _halves(sums: np.ndarray) -> np.ndarray:
    return sums.astype("<u4").view("<u2").reshape(-1, 2)


def _write(batches: Iterable[pa.RecordBatch], folder: str, tokenizer: str, end: bytes,
           id_bytes: int) -> Iterator[pa.RecordBatch]:
    encode, part = encoder(tokenizer), TaskContext.get().partitionId()
    system, inside = _file_system(folder)
    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.records"
    at = before = 0
    system.create_dir(inside, recursive=True)
    with system.open_output_stream(posixpath.join(inside, name)) as file:
        for batch in arrays.groups(batches, "text"):
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            ids = [found + end for found in encode(texts)]
            n = np.array([len(i) // 4 for i in ids], np.int64)
            units = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").view("<u2")
            data, starts = frame(units, _starts(n * (id_bytes // 2)))
            file.write(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([name] * len(n)), pa.array([part] * len(n), pa.int32()),
                 pa.array(at + 2 * starts[:-1]), pa.array(before + np.cumsum(n) - n), pa.array(n),
                 pa.array([id_bytes] * len(n), pa.int32())],
                names=["doc_id", "file", "part", "at", "tokens_before", "n_tokens", "id_bytes"])
            at, before = at + 2 * int(starts[-1]), before + int(n.sum())


def write_records(docs: DataFrame, folder: str, end_id: int, tokenizer: str = DEFAULT_TOKENIZER) -> None:
    """Write the ids of ``docs`` (``doc_id``, ``text``) and ``end_id`` after each to a new ``folder``.

    Record files go to ``data``, one row per record to the Parquet table
    ``index``.  Records ascend by ``doc_id`` within a file and from file to
    file, a null id first; rows with equal ids are all written, in the order of
    a digest of their texts.  A null or empty text is its closing id alone.
    """
    end = np.array([end_id], "<u4").tobytes()
    id_bytes = 2 if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else 4
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = rows.mapInArrow(lambda batches: _write(batches, f"{folder}/data", tokenizer, end, id_bytes), INDEX)
    written.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens``, ``id_bytes``, ``file`` and ``at`` of every record.

    ``start`` counts the ids of all records before it.
    """
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    # One row per file: few, whatever the number of records.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return index.join(files, "part").select(
        "doc_id", (F.col("base") + F.col("tokens_before")).alias("start"), "n_tokens", "id_bytes", "file", "at")


def _read(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, inside = _file_system(folder)
    opened, file = None, None
    for batch in batches:
        names = batch.column("file").to_pylist()
        at = batch.column("at").to_numpy()
        sizes = batch.column("n_tokens").to_numpy() * (batch.column("id_bytes").to_numpy() // 2)
        ends = at + 2 * (sizes + BEFORE + AFTER)
        first = 0
        while first < len(names):
            last = first + 1
            while (last < len(names) and names[last] == names[first] and at[last] == ends[last - 1]
                   and ends[last] - at[first] <= READ_BYTES):
                last += 1
            if names[first] != opened:
                if file:
                    file.close()
                opened, file = names[first], system.open_input_file(posixpath.join(inside, names[first]))
            data = file.read_at(int(ends[last - 1] - at[first]), int(at[first]))
            yield _unframe(batch.slice(first, last - first), data, sizes[first:last])
            first = last
    if file:
        file.close()


def _unframe(rows: pa.RecordBatch, data: bytes, sizes: np.ndarray) -> pa.RecordBatch:
    """``rows`` with the ids of their records, which follow each other in ``data``; ``sizes`` are in units."""
    outer, inner = _starts(sizes + BEFORE + AFTER), _starts(sizes)
    if len(data) != 2 * outer[-1]:
        raise DamagedRecord("a record file ends too early")
    found = np.frombuffer(data, "<u2")
    units = np.concatenate([found[a + BEFORE:b - AFTER] for a, b in zip(outer[:-1].tolist(), outer[1:].tolist())])
    if not np.array_equal(frame(units, inner)[0], found):
        raise DamagedRecord("a record doesn't fit its length or checksum")
    id_bytes = rows.column("id_bytes")[0].as_py()
    ids = units.view(f"<u{id_bytes}").astype("<u4")
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), rows.column("start"),
         arrays.column(ids.view(np.uint8), inner * 2 // id_bytes * 4, pa.binary())],
        names=["doc_id", "start", "ids"])


def read_records(spark: SparkSession, folder: str, wanted: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of the records in ``folder``, read from its files.

    ``wanted`` are rows of :func:`read_index`, such as a shuffled sample; their
    order decides the order of reading.  All records are read without it.  Every
    record is checked against its length and checksums.  ``ids`` are little-endian
    unsigned 32-bit integers, however they are stored.
    """
    rows = (read_index(spark, folder) if wanted is None else wanted).select("doc_id", "start", "n_tokens", "id_bytes", "file", "at")
    return rows.mapInArrow(lambda batches: _read(batches, f"{folder}/data"), "doc_id bigint, start bigint, ids binary")

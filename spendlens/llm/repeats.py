"""Removing byte strings that occur more than once in a corpus.

Two equal strings of the minimum length choose the same anchor: the smallest
hash among the short strings inside them.  So a document is cut into stretches
of starting positions with one anchor, and only stretches that share an anchor
can hold a repeated string.  Those are brought together, a Burrows-Wheeler
transform is made of them, and breadth-first backward extension derives their
common prefixes by increasing length, up to the minimum.

An anchor with more different surroundings than one transform can take, such as
a phrase in a third of all documents, is split instead: each string around it
is counted on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .words import utf8

MIN_BYTES = 200
ANCHOR_BYTES = 64  # a power of two
# Text that one transform covers, so that it fits a processor's cache; a single anchor's stretches may need more.
TRANSFORM_BYTES = 1 << 16
# Different stretches of one anchor that a transform takes.
CROWDED = 10_000
END = 0xFF  # a byte that UTF-8 never uses


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, the first most significant."""
    value = text.astype(np.uint64)
    for width in (1, 2, 4):
        value = value[:-width] << np.uint64(8 * width) | value[width:]
    return value


def stretches(text: bytes, length: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First position, number of positions and anchor of each stretch of a text's ``length``-byte strings."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    every = _eights(np.frombuffer(text, np.uint8))
    for half in (2 ** k for k in range(3, ANCHOR_BYTES.bit_length() - 1)):
        every = every[:-half] * np.uint64(0x9E3779B97F4A7C15) ^ every[half:] * np.uint64(0xC2B2AE3D27D4EB4F)
        every = (every ^ every >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    low = every
    width, reach = length - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    left = every[:len(low) - 1] == low[:-1]  # the first anchor is behind the next position, even if an equal one is not
    first = np.flatnonzero(np.concatenate([[True], left | (low[1:] != low[:-1])]))
    return first, np.diff(first, append=len(low)), low[first].view(np.int64)


def _rotations(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of the ``depth`` bytes, at least, from each one on, round the text.

    Also tells which in that order differ from the one before in their first eight bytes.
    """
    n = len(text)
    value = _eights(np.resize(text, n + 7))
    order = np.argsort(value)
    value = value[order]
    new = new_eight = np.concatenate([[True], value[1:] != value[:-1]])
    known = 8
    rank = np.empty(n, np.int64)
    slots = np.arange(n)
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    while known < depth:
        alone = new & np.append(new[1:], True)
        slots, at = slots[~alone], order[slots[~alone]]
        if not len(slots):
            break
        key = rank[at] * n + rank[(at + known) % n]
        steps = 3 if n < 1 << 21 else 2  # as many ranks as fit into a number
        if steps == 3:
            key = key * n + rank[(at + 2 * known) % n]
        by_key = np.argsort(key)
        at, key = at[by_key], key[by_key]
        order[slots] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        known *= steps
    return order, new_eight


def repeated_starts(text: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """True for each position whose ``length`` bytes also start elsewhere in ``text``.

    ``text`` is made of parts that end with END; strings do not reach over it.
    Sorting tells which rotations part within eight bytes, so the extension
    begins with strings of eight, and ``length`` is eight or more.
    """
    n = len(text)
    order, new = _rotations(text, length)
    last = text[order - 1]  # the transform: the byte before each rotation
    by_byte = np.argsort(last, kind="stable")
    step = np.empty(n, np.int64)  # where a rotation goes when it is extended by the byte before it
    step[by_byte] = np.arange(n)
    same = last[by_byte][1:] == last[by_byte][:-1]
    after, before = np.full(n, n), np.full(n, -1)
    after[by_byte[:-1][same]], before[by_byte[1:][same]] = by_byte[1:][same], by_byte[:-1][same]
    parted = np.append(new, True)  # neighbours in order whose common prefix is known, being shorter
    low = np.flatnonzero(new)
    high = np.append(low[1:], n)
    for _ in range(8, length):  # strings of this length, as ranges of the rotations that start with them
        size = high - low
        members = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        ends = after[members] >= np.repeat(high, size)
        starts = before[members] < np.repeat(low, size)
        high, low = np.sort(step[members[ends]]) + 1, np.sort(step[members[starts]])
        fresh = ~parted[high]
        high, low = high[fresh], low[fresh]
        parted[high] = True
        if not len(high):
            break
    found = np.zeros(n, bool)
    found[order] = ~(parted[:-1] & parted[1:])
    end = np.append(np.flatnonzero(text == END), n)
    return found & (end[np.searchsorted(end, np.arange(n))] - np.arange(n) >= length)


def _runs(flags: np.ndarray) -> tuple[list[int], list[int]]:
    """Beginnings and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2].tolist(), edges[1::2].tolist()


def _places(docs: DataFrame, length: int) -> DataFrame:
    """Every stretch of every document: where it is, its anchor and a hash of its bytes as ``content``."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, count, anchor = stretches(text, length)
                content = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(
                    first.tolist(), (first + count + length - 1).tolist())]
                found.append((np.full(len(first), doc), first, count, anchor,
                              np.array(content, np.uint64).view(np.int64)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["doc", "first", "count", "anchor", "content"])

    return docs.select("doc", "text").mapInArrow(
        cut, "doc bigint, first bigint, count bigint, anchor bigint, content bigint")


def _shared_anchors(docs: DataFrame, length: int, crowded: int) -> DataFrame:
    """Anchors of more than one stretch, and whether they have ``many``."""

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(text, length)[2] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*found, np.zeros(0, np.int64)]))],
                                             names=["anchor"])

    return docs.select("text").mapInArrow(list_anchors, "anchor bigint").groupBy("anchor").count().where(
        "count > 1").select("anchor", (F.col("count") > crowded).alias("many"))


def _count_strings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the ``wanted`` stretches, found by counting each string.

    Returns ``content``, ``a`` and ``b`` like the search by transforms.  No task
    sees a whole anchor: Spark adds up the counts.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(xxhash.xxh3_128_digest(text[w["first"] + k:w["first"] + k + length]), w["content"], k, 1 + w["twice"])
                        for w in wanted for k in range(w["count"])]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))], names=["string", "content", "a", "n"])

    strings = docs.join(wanted, "doc").select("text", "wanted").mapInArrow(
        cut, "string binary, content bigint, a bigint, n bigint")
    repeated = strings.groupBy("string").agg(F.sum("n").alias("times")).where("times > 1")
    return strings.join(repeated, "string").select("content", "a", (F.col("a") + length).alias("b"))


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, crowded: int = CROWDED) -> DataFrame:
    """``doc`` and its ``spans`` of repeated bytes, as structs of ``first`` and ``end``, which may overlap.

    ``docs`` has ``doc_id``, ``doc``, a key, and ``text``, UTF-8 bytes.  Equal
    stretches are settled together: one stands for all, a second one tells that
    it has copies, and what is found is joined back to every place.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    # Joined from a table, not from the count itself, so that Spark can divide an anchor that fills a partition.
    _shared_anchors(docs, length, crowded).write.parquet(f"{folder}/anchors")
    shared = spark.read.parquet(f"{folder}/anchors").hint("merge")
    _places(docs, length).join(shared, "anchor").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    (places.where("many").select("anchor", "content").distinct().groupBy("anchor").count()
     .where(F.col("count") > crowded).select("anchor").write.parquet(f"{folder}/split"))
    split = spark.read.parquet(f"{folder}/split")
    contents = places.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "first", "count")).alias("at"))

    def by_document(contents: DataFrame) -> DataFrame:
        return contents.groupBy("at.doc").agg(F.collect_list(F.struct(
            "at.first", "at.count", "anchor", "content", (F.col("copies") > 1).alias("twice"))).alias("wanted"))

    any_split = not split.isEmpty()
    wanted = by_document(contents.join(split, "anchor", "left_anti") if any_split else contents)

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(w["anchor"], w["content"], w["twice"], text[w["first"]:w["first"] + w["count"] + length - 1])
                    for text, wanted in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()) for w in wanted]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.bool_(), pa.binary()))],
                    names=["anchor", "content", "twice", "text"])

    # The same columns as in the join that removes the spans, so that Spark moves the texts once for both.
    texts = docs.join(wanted, "doc").select("doc_id", "text", "wanted").mapInArrow(
        fetch, "anchor bigint, content bigint, twice boolean, text binary")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, anchor = [], 0, None

        def settle() -> pa.RecordBatch:
            text = b"".join(t + b"\xff" + (t + b"\xff") * twice for _, t, twice in held)
            found = repeated_starts(np.frombuffer(text, np.uint8), length)
            at, rows = 0, []
            for content, t, twice in held:
                rows += [(content, a, b + length - 1) for a, b in zip(*_runs(found[at:at + len(t)]))]
                at += (len(t) + 1) * (1 + twice)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 3],
                                              names=["content", "a", "b"])

        for batch in batches:
            for key, content, twice, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != anchor and size > TRANSFORM_BYTES:
                    yield settle()
                    held, size = [], 0
                anchor = key
                held.append((content, text, twice))
                size += (len(text) + 1) * (1 + twice)
        if held:
            yield settle()

    found = texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "content bigint, a bigint, b bigint").distinct()
    if any_split:
        found = found.union(_count_strings(docs, by_document(contents.join(split, "anchor", "left_semi")), length))
    return places.join(found, "content").groupBy("doc").agg(F.collect_set(F.struct(
        (F.col("first") + F.col("a")).alias("first"), (F.col("first") + F.col("b")).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = MIN_BYTES, crowded: int = CROWDED) -> DataFrame:
    """Each document's bytes without those that a repeated string of ``length`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept``, the bytes left.  All copies of a string go, the first
    too.  A null text is empty; shorter texts are left alone.  Rows equal in
    ``doc_id`` and text are copies of each other.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("doc"), utf8(F.col("text")).alias("text"))
    spans = repeated_spans(keyed, length, crowded)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                change = np.zeros(len(text) + 1, np.int64)
                if spans:
                    np.add.at(change, [s["first"] for s in spans], 1)
                    np.add.at(change, [s["end"] for s in spans], -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(text), int(gone.sum()), len(_runs(gone)[0]), kept))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return keyed.join(spans, "doc", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")

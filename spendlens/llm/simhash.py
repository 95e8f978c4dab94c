"""Near-duplicate documents by SimHash, found through deletion variants.

A fingerprint is cut into so few segments that two fingerprints within the
distance must have one segment that differs by at most one bit.  A segment is
indexed once for each of its bits with that bit struck out; segments that
differ by at most one bit then share an entry, an equality that Spark can
shuffle on.  Fingerprints that meet are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import run_dir
from . import arrays
from .components import connected_components
from .words import utf8

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
ENTRY_SCHEMA = "entry bigint, fingerprint bigint"


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64 bits, each the majority of that bit over the hashes of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - k + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b - 1], SEED) for a, b in zip(starts, ends[k - 1:].tolist())], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of each document; 0 where it has no word."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), utf8(F.col("text")).alias("text")).mapInArrow(
        sign, "doc_id bigint, fingerprint bigint")


def _entries(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of fingerprints: hashes of (segment, struck bit, the other bits)."""
    segments = distance // 2 + 1  # two differing bits in every segment would make more than the distance
    edges = np.linspace(0, 64, segments + 1).astype(int)
    entries = []
    for low, high in zip(edges, edges[1:]):
        mask = np.uint64(((1 << int(high)) - 1) ^ ((1 << int(low)) - 1))
        for bit in range(low, high):
            struck = prints & mask & ~np.uint64(1 << bit)
            entries.append((struck ^ np.uint64((bit + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
                           * np.uint64(0xD6E8FEB86659FD93))
    return np.concatenate(entries), np.tile(prints, len(entries))


def forest(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join the same of the distinct ``prints`` as all pairs within ``distance`` do.

    Breadth first from each fingerprint not yet reached, so that a group of
    any size gives fewer links than members.
    """
    left, links = prints.view(np.uint64), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                links += [(int(at.view(np.int64)), int(x)) for x in left[near].view(np.int64)]
                reached += list(left[near])
                left = left[~near]
    return links


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values within ``distance`` bits.

    Fingerprints that are connected through any chain of such pairs are
    connected by the links too; pairs inside a group are not all listed.
    """

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(found), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in _entries(found[at:at + 20_000], distance)],
                    names=["entry", "fingerprint"])

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry = prints = np.zeros(0, np.int64)
        links: set[tuple[int, int]] = set()

        def settle(entry: np.ndarray, prints: np.ndarray) -> None:
            cuts = np.flatnonzero(np.diff(entry)) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(entry)]])
            pairs = starts[ends - starts == 2]
            near = pairs[np.bitwise_count((prints[pairs] ^ prints[pairs + 1]).view(np.uint64)) <= distance]
            links.update(zip(prints[near].tolist(), prints[near + 1].tolist()))
            for k in np.flatnonzero(ends - starts > 2):
                links.update(forest(prints[starts[k]:ends[k]], distance))

        for batch in batches:
            entry = np.concatenate([entry, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy()])
            if len(entry):
                last = np.searchsorted(entry, entry[-1])  # the last entry may go on in the next batch
                if last:
                    settle(entry[:last], prints[:last])
                entry, prints = entry[last:], prints[last:]
        if len(entry):
            settle(entry, prints)
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    entries = prints.select("fingerprint").distinct().mapInArrow(index, ENTRY_SCHEMA)
    sorted_entries = entries.repartition("entry").sortWithinPartitions("entry", "fingerprint")
    return sorted_entries.mapInArrow(meet, "a bigint, b bigint").distinct()


def _rooted(prints: DataFrame, distance: int) -> DataFrame:
    """``fingerprint``, its smallest ``doc_id`` as ``first``, and the ``root`` fingerprint of its group, never null."""
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(link_fingerprints(classes, distance))
    return classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Exactly one row of ``docs`` for each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without an id come last; among equal ids, the smallest in the other
    columns stays.  Groups are those of ``near_duplicates``.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "signed")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in arrays.texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             names=["row", "fingerprint"])

    # Written rather than cached: whole texts would fill the executors' memory until the session ends.
    rows.mapInArrow(sign, StructType([rows.schema["row"], StructField("fingerprint", LongType())])).write.parquet(folder)
    signed = spark.read.parquet(folder)
    rooted = _rooted(signed.select("row.doc_id", "fingerprint"), distance).select("fingerprint", "root")
    first = F.min(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id"), "row"))
    return signed.join(rooted, "fingerprint").groupBy("root").agg(first.alias("first")).select("first.row.*")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of its near-duplicate group.

    Documents belong together if a chain of fingerprints, each within
    ``distance`` bits of the next, joins them.  Texts without words all have
    fingerprint 0.  Rows with equal fingerprints are settled as one, so a group
    of copies costs no more than a single text.  A group without any ``doc_id``
    has a null ``component_id``.
    """
    prints = fingerprints(docs, shingle).persist()
    rooted = _rooted(prints, distance)
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")

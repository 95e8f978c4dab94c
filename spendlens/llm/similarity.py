"""Similarity digests of documents from their least probable byte windows.

Every window of 64 bytes is ranked by its entropy: text windows crowd around a
high value, so a low one is rare.  A window that ranks first in enough of the
runs of 64 windows it lies in is a feature.  Features are inserted into a chain
of Bloom filters, a new one starting when the last is full, and two digests
compare by the bits their filters share beyond what chance would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import groups
from .words import utf8

WINDOW = 64
POPULAR = 16  # runs of 64 windows in which a feature must rank first
FILTER_BITS, FILTER_FEATURES, HASHES = 2048, 128, 5
# Documents in a slice, which is sorted on its own; with more slices than the limit, they get longer.
SLICE_ROWS, MOST_SLICES = 4_000, 10_000
# Bytes of texts that are counted together, unless one text alone is longer; few enough for a processor's cache.
COUNTED_BYTES = 1 << 17

_COUNT = np.arange(WINDOW + 1)
_TERM = _COUNT * np.log2(np.maximum(_COUNT, 1))
_STEP = np.diff(_TERM, prepend=0.0)  # change of the sum as a byte's count reaches this value


def window_moves(texts: np.ndarray) -> np.ndarray:
    """How the sum of a window's terms changes as it moves on by one byte, for each place where it can start.

    Several texts can stand one after another: no move inside a text depends on bytes outside it.
    """
    # How often each byte occurs in the window that it opens, and in the one that it closes.
    ahead, behind = np.ones(len(texts), np.uint8), np.ones(len(texts), np.uint8)
    for apart in range(1, WINDOW):
        same = (texts[apart:] == texts[:-apart]).view(np.uint8)
        ahead[:-apart] += same
        behind[apart:] += same
    return _STEP[behind[WINDOW:]] - _STEP[ahead[:-WINDOW]]


def window_entropies(text: np.ndarray, moves: np.ndarray | None = None) -> np.ndarray:
    """Entropy in bits of the bytes in each window of 64; ``moves`` are the text's :func:`window_moves`, if at hand."""
    moves = window_moves(text) if moves is None else moves
    start = _TERM[np.bincount(text[:WINDOW])].sum()
    sums = start + np.concatenate([[0.0], np.cumsum(moves)])
    return np.log2(WINDOW) - sums / WINDOW


def features(data: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """64-bit hashes of the features of a text that fills a window at least."""
    n = len(data) - WINDOW + 1
    rank = np.round(window_entropies(data, moves) * 1000).astype(np.int64)
    first = rank << 32 | np.arange(n)
    for step in (1, 2, 4, 8, 16, 32):
        first = np.minimum(first[:-step], first[step:]) if len(first) > step else first.min(keepdims=True)
    popularity = np.bincount(first & 0xFFFFFFFF, minlength=n)
    at = np.flatnonzero(popularity >= min(POPULAR, popularity.max()))
    parts = data[at[:, None] + np.arange(WINDOW)].view("<u8")
    mixed = np.zeros(len(at), np.uint64)
    for part in parts.T:
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    _, firsts = np.unique(mixed, return_index=True)
    return mixed[np.sort(firsts)]


def digests(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The digest of each text; a text shorter than a window is one feature, an empty one has none.

    Texts are short, so the bytes of many are counted together.
    """
    filled = [text.ljust(WINDOW, b"\0") if text else b"" for text in texts]
    group = np.cumsum([len(text) for text in filled]) // COUNTED_BYTES
    for _, some in groupby(zip(group, filled), key=itemgetter(0)):
        some = [text for _, text in some]
        data = np.frombuffer(b"".join(some), np.uint8)
        moves, end = window_moves(data) if len(data) else data, 0
        for text in some:
            start, end = end, end + len(text)
            yield digest(features(data[start:end], moves[start:end - WINDOW]) if text else np.zeros(0, np.uint64))


def digest(found: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters with these features, a row of packed bits for each."""
    bits = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(found)) // FILTER_FEATURES
    for k in range(HASHES):
        bits[row, (found >> np.uint64(11 * k + 9)) & np.uint64(FILTER_BITS - 1)] = True
    return np.packbits(bits, axis=1)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 (no more bits in common than by chance) to 1 (equal digests).

    Every filter of the one with fewer set bits per chain takes its best match
    in the other; filters count by their set bits.  Two empty texts are alike.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if one.shape == other.shape and (one == other).all():
        return 1.0
    set_one, set_other = np.bitwise_count(one).sum(1, int), np.bitwise_count(other).sum(1, int)
    if (len(one), set_one.sum()) > (len(other), set_other.sum()):
        one, other, set_one, set_other = other, one, set_other, set_one
    common = np.bitwise_count(one[:, None] & other[None]).sum(2, int)
    chance = set_one[:, None] * set_other / FILTER_BITS
    most = np.minimum(set_one[:, None], set_other)
    share = np.clip((common - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(1)
    return float((share * set_one).sum() / set_one.sum())


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode("ascii")


def edited(text: str, after: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``after``."""
    third = len(text) // 3
    return text[:len(text) - third] + after[:third]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike neighbours are.

    The next document is the one with the next smaller ``doc_id``; the largest
    follows the smallest.  Null texts are empty, a null ``doc_id`` counts as
    the smallest, and of rows with equal ids the one with the smaller text
    comes first.

    Documents are dealt into slices of neighbouring ids.  The head of each
    slice is also sent to the slice before it, so every text moves once.
    """
    spark = docs.sparkSession
    keyed = docs.select("doc_id", utf8(F.col("text")).alias("text"),
                        F.coalesce("doc_id", F.lit(-2 ** 63)).cast("long").alias("place"))
    slices = min(MOST_SLICES, max(1, keyed.count() // SLICE_ROWS))
    edges = keyed.agg(F.percentile_approx("place", [k / slices for k in range(1, slices)], 100 * slices)
                      ).first()[0] if slices > 1 else []
    splits = [-float("inf"), *sorted(set(map(float, edges or [0]))), float("inf")]
    keyed = Bucketizer(splits=splits, inputCol="at", outputCol="slice").transform(
        keyed.withColumn("at", F.col("place").cast("double"))).withColumn("part", F.col("slice").cast("int")).drop(
        "at", "slice")
    heads = {r["part"]: r["head"] for r in keyed.groupBy("part").agg(F.max("place").alias("head")).collect()}
    parts = sorted(heads)
    before = [(heads[part], parts[(k + 1) % len(parts)]) for k, part in enumerate(parts)]
    guests = spark.createDataFrame(before, "place bigint, part int")
    own = keyed.withColumn("guest", F.lit(False))
    visits = keyed.drop("part").join(F.broadcast(guests), "place").select(
        "doc_id", "text", "place", "part", F.lit(True).alias("guest"))
    dealt = (own.union(visits).repartition(max(1, len(parts)), "part")
             .sortWithinPartitions("part", "guest", F.desc("place"), "text"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for group in groups(batches, "text"):
            docs, pairs = [], []
            for doc_id, raw, part, guest in zip(*(c.to_pylist() for c in group.columns)):
                if guest and (last is None or last["part"] != part):
                    continue  # a further row with the id of the head
                doc = {"doc_id": doc_id, "raw": raw, "text": raw.decode("utf-8"), "part": part}
                docs.append(doc)
                if last and last["part"] == part:
                    pairs.append((last, doc, edited(last["text"], doc["text"]).encode("utf-8")))
                last = None if guest else doc
            for doc, filters in zip(docs, digests([doc["raw"] for doc in docs])):
                doc["filters"] = filters
            rows = [(doc["doc_id"], len(doc["text"]), hashlib.sha256(other).hexdigest(), as_text(doc["filters"]),
                     as_text(changed), likeness(doc["filters"], changed), likeness(doc["filters"], after["filters"]))
                    for (doc, after, other), changed in zip(pairs, digests([other for *_, other in pairs]))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return dealt.select(F.col("doc_id").cast("long"), "text", "part", "guest").mapInArrow(
        compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")

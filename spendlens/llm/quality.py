"""Quality scores learned from preferences between pairs of documents.

A Bradley-Terry model: a document's strength is a weighted sum of its features,
and the chance that one is preferred to another is the logistic function of
the difference.  Every pair of a good and a poor document is a preference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from . import arrays

# Labelled documents that the weights are fitted on, taken by a hash of their id.
LEARNING_ROWS = 20_000
PAIRS, STEPS = 40_000, 400

_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b" \t\r", b"\n", b"0123456789", b"abcdefghijklmnopqrstuvwxyz",
                                b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:'\"-?()", b"!", b"|", b"<>{}[]=/\\_",
                                b"#$%&*+@^~`", bytes(range(128, 256))), 1):
    _KINDS[list(_bytes)] = _kind


def text_features(text: bytes) -> np.ndarray:
    """Shares of kinds of bytes, of pairs of kinds, and of repeated words and lines, all from 0 to 1."""
    kinds = _KINDS[np.frombuffer(text, np.uint8)]
    share = np.bincount(kinds, minlength=12) / max(1, len(text))
    pairs = np.bincount(kinds[:-1] * 12 + kinds[1:], minlength=144) / max(1, len(text) - 1)
    words, lines = text.split(), [line for line in text.split(b"\n") if line.strip()]
    n = max(1, len(words))
    following = set(zip(words, words[1:]))
    shape = [len(set(words)) / n ** 0.9, len(following) / n, min(len(text) / n / 20, 1.0), min(np.log1p(n) / 12, 1.0),
             len(set(lines)) / max(1, len(lines)), min(n / max(1, len(lines)) / 200, 1.0), float(not words)]
    return np.sqrt(np.concatenate([share, pairs, np.clip(shape, 0, 1)])).astype(np.float32)


def fit_preferences(features: np.ndarray, good: np.ndarray, seed: int = 5) -> np.ndarray:
    """Weights that minimise the logistic loss on differences of good and poor documents' features."""
    weights = np.zeros(features.shape[1])
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return weights
    pick = np.random.default_rng(seed)
    n = min(PAIRS, len(better) * len(worse))
    apart = features[pick.choice(better, n)].astype(float) - features[pick.choice(worse, n)]
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):  # Adam over all pairs
        slope = -(apart.T @ (1 / (1 + np.exp(apart @ weights)))) / n + 1e-4 * weights
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope ** 2
        weights -= 0.1 * speed / (1 - 0.9 ** step) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-9)
    return weights


def _strengths(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id``, ``good`` and the strength as ``found``, or the features where there are no weights yet.

    A struct ``row`` with the text goes along, if it is there in place of ``text``.
    """
    given = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    kind = ArrayType(DoubleType()) if weights is None else DoubleType()
    rest = [field for field in given.schema[2:] if field.name == "row"]
    schema = StructType([*given.schema[:2], StructField("found", kind), *rest])

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = map(text_features, arrays.texts(batch))
            found = pa.array([r.tolist() for r in rows], pa.list_(pa.float64())) if weights is None else pa.array(
                [float(r @ weights) for r in rows], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], found, *batch.columns[2:2 + len(rest)]], names=schema.names)

    return given.mapInArrow(judge, schema)


def nth_smallest(strengths: DataFrame, n: int, few: int = LEARNING_ROWS) -> float:
    """The exact ``n``-th smallest ``found``, from 1; counts by bins narrow the rows down until ``few`` are left."""
    while True:
        low, high, rows = strengths.agg(F.min("found"), F.max("found"), F.count("*")).first()
        if low == high:
            return low
        if rows <= few:
            return sorted(r["found"] for r in strengths.select("found").collect())[n - 1]
        place = F.floor((F.col("found") - low) / (high - low) * 1000)
        for at, count in strengths.groupBy(place.alias("at")).count().orderBy("at").collect():
            if n <= count:
                break
            n -= count
        strengths = strengths.where(place == at)


def score_quality(docs: DataFrame, labels: DataFrame, cut: float = 0.7,
                  learning_rows: int = LEARNING_ROWS, whole: bool = False) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` on) for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` for the rows to learn from; null
    labels are left out.  The weights are fitted on at most ``learning_rows``
    of them.  The score passes ``cut`` at the quantile of all labelled rows'
    strengths that is their share of poor documents.  Null and empty texts are scored like any
    other; with no label of either kind, every document scores ``cut``.  With
    ``whole``, each result also has its row of ``docs`` as the struct ``row``.
    """
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("good")))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(learning_rows)
    learned = _strengths(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select(
        "doc_id", "good", "text"), None).toArrow()
    good = learned["good"].to_numpy().astype(bool)
    features = np.array([text_features(b""), *learned["found"].to_pylist()], float)[1:]
    weights = fit_preferences(features, good)
    middle, scale = 0.0, 1.0
    if weights.any():
        # Strengths meet their labels after the texts are judged, so that no text is shuffled.
        judged = _strengths(docs.select("doc_id", F.lit(None).cast("int").alias("good"), "text"), weights)
        strengths = judged.select("doc_id", "found").join(known, "doc_id").select("good", "found").persist()
        poor, spread = strengths.agg(F.count_if(F.col("good") == 0), F.stddev_pop("found")).first()
        middle = (nth_smallest(strengths, poor) + nth_smallest(strengths, poor + 1)) / 2
        scale = spread / 4 or 1.0
        strengths.unpersist()
    score = 1 / (1 + F.exp(-((F.col("found") - middle) / scale + float(np.log(cut / (1 - cut))))))
    text = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row") if whole else F.col("text")
    return _strengths(docs.select("doc_id", F.lit(None).cast("int").alias("good"), text), weights).select(
        "doc_id", score.alias("score"), (F.col("found") >= middle).cast("int").alias("predicted"),
        *["row"] * whole)

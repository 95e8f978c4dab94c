"""Toxicity scores from class-conditional Kneser-Ney models.

One model is learned from toxic documents and one from ordinary ones, over
expressions of six bytes.  Both fall back on the same distribution, which tells
after how many different bytes an expression occurs in either class, so an
expression too rare to judge speaks for neither.  A document is judged by the
passage in which the toxic model's log-likelihood, divided by the passage's
length, is furthest above the ordinary model's.  A long text has more passages,
so its best one is higher by chance; what ordinary texts of a length usually
gain by that is taken off.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .words import utf8

EXPRESSION_BYTES = 6
PASSAGE = 10  # expressions, each starting one byte after the last
DISCOUNT = 0.75
RANGE_EXPRESSIONS = 1 << 20  # expressions of the model that a task holds at a time, about
HELD_EXPRESSIONS = 1 << 21  # expressions of texts that a task looks up together, about
CALIBRATION = 5  # one in so many learning rows sets the threshold and isn't counted
BINS, WIDEST = 4000, 20.0
# Letters in lower case; all else in ASCII ends words.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def expressions(text: bytes) -> np.ndarray:
    """Every run of six bytes in the text's lower-case words, as an integer."""
    words = b" " + b" ".join(text.translate(_LETTERS).split()).ljust(EXPRESSION_BYTES) + b" "
    data = np.frombuffer(words, np.uint8).astype(np.int64)
    n = len(data) - EXPRESSION_BYTES + 1
    found = np.zeros(n, np.int64)
    for k in range(EXPRESSION_BYTES):
        found = found << 8 | data[k:k + n]
    return found


def count_expressions(docs: DataFrame) -> DataFrame:
    """How often each ``expression`` occurs in toxic and in ordinary texts (``text``, ``toxic``)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def settle() -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(key >> 1), pa.array(n * (key & 1)), pa.array(n * (~key & 1))],
                                              names=["expression", "toxic", "ordinary"])

        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append(expressions(text) << 1 | int(toxic))
                if sum(map(len, held[-1:])) and len(held) % 256 == 0 and sum(map(len, held)) > 6_000_000:
                    yield settle()
                    held = []
        if held:
            yield settle()

    counted = docs.select(utf8(F.col("text")).alias("text"), F.col("toxic").cast("int")).mapInArrow(
        count, "expression bigint, toxic bigint, ordinary bigint")
    return counted.groupBy("expression").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``evidence`` of each expression: the toxic model's log-probability less the ordinary model's."""
    counts = counts.persist()
    tail = F.col("expression").bitwiseAND((1 << 8 * (EXPRESSION_BYTES - 1)) - 1)
    spread = counts.groupBy(tail.alias("tail")).agg(F.count("*").alias("spread"))
    sums = counts.agg(*[f(c).cast("double").alias(f"{c}_{n}") for c in ("toxic", "ordinary")
                        for n, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))],
                      F.count("*").alias("n")).first()
    # An expression's share of the fall-back; the shares of one tail are the same for each of its expressions.
    total = spread.agg(F.sum(F.col("spread") * F.col("spread")).alias("n")).first()["n"] or 1
    shared = F.col("spread") / float(total)

    def log_probability(c: str) -> Column:
        if not sums[f"{c}_all"]:
            return F.log(shared)
        seen = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / sums[f"{c}_all"]
        return F.log(seen + DISCOUNT * sums[f"{c}_kinds"] / sums[f"{c}_all"] * shared)

    return counts.join(spread, tail == F.col("tail")).select(
        "expression", (log_probability("toxic") - log_probability("ordinary")).alias("evidence"))


def model_ranges(evidence: DataFrame, size: int = RANGE_EXPRESSIONS) -> list[Broadcast]:
    """The evidence of every expression, as sorted expressions and their values in ranges of about ``size``.

    The number of ranges grows with the expressions; the driver and each task hold one range at a time.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array([c.to_numpy().tobytes()]) for c in batch.columns],
                                                 names=["expressions", "values"])

    context, ranges, held = evidence.sparkSession.sparkContext, [], []

    def send() -> None:
        keys, values = (b"".join(part) for part in zip(*held))
        ranges.append(context.broadcast((np.frombuffer(keys, np.int64), np.frombuffer(values, np.float64))))
        held.clear()

    packed = evidence.select("expression", "evidence").orderBy("expression").mapInArrow(
        pack, "expressions binary, values binary")
    for row in packed.toLocalIterator():
        held.append((row["expressions"], row["values"]))
        if sum(len(keys) for keys, _ in held) >= 8 * size:
            send()
    if held:
        send()
    return ranges


def look_up(found: np.ndarray, ranges: list[Broadcast]) -> np.ndarray:
    """The evidence of each expression in ``found``; 0 where the model doesn't have it."""
    distinct, at = np.unique(found, return_inverse=True)
    evidence = np.zeros(len(distinct))
    for part in ranges:
        keys, values = part.value
        if len(ranges) > 1:
            vars(part).pop("_value", None)  # else the worker would keep every range it has read
        low, high = np.searchsorted(distinct, keys[0]), np.searchsorted(distinct, keys[-1], "right")
        place = np.searchsorted(keys, distinct[low:high])
        evidence[low:high] = np.where(keys[place] == distinct[low:high], values[place], 0.0)
    return evidence[at]


def strongest_passage(evidence: np.ndarray) -> float:
    """Highest mean evidence of a passage of a text, given the evidence of its expressions in order."""
    running = np.concatenate([[0.0], np.cumsum(evidence)])
    width = min(PASSAGE, len(evidence))
    return float((running[width:] - running[:-width]).max() / PASSAGE)


def _evidence(docs: DataFrame, ranges: list[Broadcast]) -> DataFrame:
    """``doc_id``, ``label``, the ``evidence`` of the strongest passage and how many ``passages`` there are."""

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, held, size = [], [], [], 0

        def settle() -> pa.RecordBatch:
            ends = np.cumsum([len(found) for found in held])
            passages = np.split(look_up(np.concatenate(held), ranges), ends[:-1])
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(labels, pa.int32()),
                 pa.array([strongest_passage(p) for p in passages], pa.float64()),
                 pa.array([max(len(p) - PASSAGE + 1, 1) for p in passages], pa.int64())],
                names=["doc_id", "label", "evidence", "passages"])

        for batch in batches:
            for doc_id, label, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                labels.append(label)
                held.append(expressions(text))
                size += len(held[-1])
                if size >= HELD_EXPRESSIONS:
                    yield settle()
                    ids, labels, held, size = [], [], [], 0
        if held:
            yield settle()

    return docs.select(F.col("doc_id").cast("long"), "label", utf8(F.col("text")).alias("text")).mapInArrow(
        judge, "doc_id bigint, label int, evidence double, passages bigint")


def _threshold(bins: list[tuple[int, int, int]]) -> float:
    """The evidence that best parts toxic rows from ordinary ones, midway between the nearest of both.

    ``bins`` holds (bin, toxic rows, ordinary rows) in order.
    """
    if not bins:
        return WIDEST
    at, toxic, ordinary = np.array(bins).T
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(ordinary[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([at[:1] - 1, (at[:-1] + at[1:]) / 2, at[-1:] + 1])
    return float(edges[best].mean() / BINS * WIDEST)


def length_gain(judged: DataFrame) -> float:
    """By how much the evidence of ordinary texts rises with the logarithm of their number of passages."""
    slope = judged.where("label = 0").agg(F.regr_slope("evidence", F.log("passages"))).first()[0]
    return max(slope or 0.0, 0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, cut: float = 0.7) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` on) for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` for the rows to learn from; rows
    with a null label are left out.  All of them are used: most are counted,
    the rest set where the score passes ``cut``.  A text without letters, null
    or empty, scores low, as does everything when there is nothing to learn
    from.  Rows that repeat are scored alike.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    learning = docs.select("doc_id", "text").join(known.hint("shuffle_hash"), "doc_id")
    counted = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) > 0
    model = model_ranges(kneser_ney(count_expressions(
        learning.where(counted).select("text", F.col("label").alias("toxic")))))
    judged = materialize(_evidence(learning.where(~counted), model))
    excess = F.col("evidence") - length_gain(judged) * F.log("passages")
    binned = F.round(F.least(excess, F.lit(WIDEST)) * (BINS / WIDEST)).cast("int")
    bins = (judged.groupBy(binned.alias("bin"))
            .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") != 1).alias("ordinary"))
            .orderBy("bin").collect())
    middle = _threshold([tuple(b) for b in bins])
    logit = float(np.log(cut / (1 - cut)))
    score = 1 / (1 + F.exp(-(2 * (excess - middle) + logit)))
    return _evidence(docs.select("doc_id", "text", F.lit(None).cast("int").alias("label")), model).select(
        "doc_id", score.alias("score"), (score >= cut).cast("int").alias("predicted"))

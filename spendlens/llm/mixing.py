"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ranks import rank_within

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per ``source`` with its ``source_size``.  Sources in
    code-point order, null last, weigh ``weights``, repeating, and split
    ``share`` times all words by weight.  None gets over ``most`` times its own
    size; what it leaves is split among the others the same way.  The windows
    run over the table of sources, not over documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights)))
    # Sources reach their limit in order of limit by weight.  Each one asks what a unit of weight
    # would get if all before it had stopped; the highest answer is the one that holds.
    sources = sources.withColumn("cap", most * F.col("source_size"))
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    unit = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return sources.withColumn("unit", unit).select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.max("unit").over(everything)).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with the ``copies`` that the mix takes of it.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words, which is never
    null.  All documents of a source are expected the same number of times,
    its target over its size; the running sum of expected copies, moved by one
    random offset per source, gives a document a copy for each whole number it
    passes.  Documents are summed in order of size, so that long and short ones
    are taken alike and a source's words come close to its target.
    ``source_size`` and ``target`` tell the words of the source.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    stratum = F.floor(8 * F.log2(F.col("size") + 1))
    # Rows without an id are spread by their values, or one task would sort them all.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    ranked = rank_within(docs, F.col("source"), key, stratum)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    passed = F.floor((F.col("rank") + 1) * each + offset) - F.floor(F.col("rank") * each + offset)
    return ranked.join(targets, F.col("group").eqNullSafe(F.col("source"))).select(
        "row", "source_size", "target", passed.cast("int").alias("copies"))

"""Ranking quality: NDCG at k against held-out graded ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .reshape import top_k_per_group


def _discount(rank: F.Column) -> F.Column:
    return F.log2(rank.cast("double") + F.lit(1.0))


def ndcg_by_source(recs: DataFrame, held_out: DataFrame, k: int = 5) -> DataFrame:
    """Per source with a positive ideal DCG: dcg, ideal_dcg, ndcg, n_held_out.

    ``recs`` has ``(s_mbti, o_mbti, rank)``; ``held_out`` has
    ``(source, target, rate)``.  A recommended target gains its held-out rate
    (0 when not held out); the ideal ranks the best ``k`` held-out rates.
    """
    truth = held_out.select("source", "target", "rate")
    gains = (recs.where(F.col("rank") <= k)
             .select(F.col("s_mbti").alias("source"), F.col("o_mbti").alias("target"), "rank")
             .join(truth, ["source", "target"], "left")
             .groupBy("source")
             .agg(F.sum(F.coalesce(F.col("rate"), F.lit(0.0)) / _discount(F.col("rank"))).alias("dcg")))
    ideal = (top_k_per_group(truth, ["source"], [F.col("rate").desc(), F.col("target").asc()], k, "pos")
             .groupBy("source").agg(F.sum(F.col("rate") / _discount(F.col("pos"))).alias("ideal_dcg")))
    counts = truth.groupBy("source").agg(F.count("*").alias("n_held_out"))
    return (ideal.where(F.col("ideal_dcg") > 0).join(counts, "source")
            .join(gains, "source", "left")
            .select("source", F.coalesce(F.col("dcg"), F.lit(0.0)).alias("dcg"), "ideal_dcg",
                    (F.coalesce(F.col("dcg"), F.lit(0.0)) / F.col("ideal_dcg")).alias("ndcg"),
                    "n_held_out"))


def mean_ndcg(per_source: DataFrame) -> DataFrame:
    """One row: the mean NDCG and the number of sources averaged."""
    return per_source.agg(F.avg("ndcg").alias("ndcg"), F.count("*").alias("n_sources"))

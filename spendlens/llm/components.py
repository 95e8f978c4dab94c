"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches, ``root``, for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``.  Rounds of two steps: every node
    links its larger neighbours to the smallest node it sees, then its smaller
    ones.  Links only get fewer and shorter until each node points to its root.
    Every round is written to the shared folder, so a lost executor repeats one
    round at most.  A node with very many neighbours costs rows, never one
    gathered list.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    now = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct(), "0")
    before, turn = None, 0
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct())
        before, turn = state, turn + 1
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        now = kept(small, str(turn))

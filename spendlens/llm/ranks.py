"""Ranks of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts together, on average.
SHARD_ROWS = 10_000


def rank_within(rows: DataFrame, group: Column, key: Column, stratum: Column | None = None) -> DataFrame:
    """``rows`` as the struct ``row``, with ``group`` and the row's 0-based ``rank`` within it.

    A group is cut into shards by a hash of ``key``, so that no task sorts a
    whole group; a shard's ranks start where the shard before it ends.  Rows of
    a smaller ``stratum`` come first.  The order depends on the rows' values
    alone, so a repeated or retried run gives the same ranks; rows equal in all
    columns share out their ranks in any order.
    """
    shards = max(1, rows.count() // SHARD_ROWS)
    keyed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), group.alias("group"),
        (stratum if stratum is not None else F.lit(0)).cast("int").alias("stratum"),
        F.xxhash64(key).alias("spread"),
    ).withColumn("shard", F.pmod("spread", F.lit(shards)).cast("int"))
    cell = ["group", "stratum", "shard"]
    sizes = keyed.groupBy(*cell).count()
    before = Window.partitionBy("group").orderBy("stratum", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*[F.col(c).alias(f"{c}_") for c in cell],
                          F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(*cell).orderBy("spread", "row")
    ranked = keyed.withColumn("place", F.row_number().over(within))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in cell]
    return ranked.join(starts, same[0] & same[1] & same[2]).select(
        "row", "group", (F.col("start") + F.col("place") - 1).alias("rank"))


def number_in_order(rows: DataFrame, key: str, folder: str) -> DataFrame:
    """``rows`` with the ``rank`` of each by the distinct values of ``key``, from 0.

    Rows are cut into ranges, which are kept in ``folder`` so that their bounds
    stay the same; only the ranges' sizes are added up in one place.
    """
    spark = rows.sparkSession
    rows.repartitionByRange(key).withColumn("part", F.spark_partition_id()).write.parquet(folder)
    kept = spark.read.parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (kept.groupBy("part").count()
              .select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    place = F.row_number().over(Window.partitionBy("part").orderBy(key)) - 1
    return kept.withColumn("place", place).join(starts, "part").withColumn(
        "rank", F.col("start") + F.col("place")).drop("part", "place", "start")

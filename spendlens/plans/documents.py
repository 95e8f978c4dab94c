"""Legacy single-document model exports.

Older consumers read each model as one JSON document.  Both models are
bounded (type pairs; labels x categories), so the document is assembled by
one final aggregate from rows that were grouped in parallel first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ratings
from ..operators.bayes import NBCounts


def cf_model_document(pairs: DataFrame) -> DataFrame:
    """One row, ``document``: ratings by source, by target, and the ranking."""
    by_source = pairs.groupBy(F.col("source").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("target").alias("itemId"),
                                             F.col("rate").alias("feature")))).alias("user_items"))
    by_target = pairs.groupBy(F.col("target").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("source").alias("userId"),
                                             F.col("rate").alias("feature")))).alias("item_users"))
    pop = ratings.popularity(pairs)
    ui_t, iu_t = by_source.schema["user_items"].dataType, by_target.schema["item_users"].dataType
    rank_t = "struct<rank:int,itemId:string,play:double>"
    parts = (by_source.select(F.lit("user").alias("part"), "key", "user_items",
                              F.lit(None).cast(iu_t).alias("item_users"),
                              F.lit(None).cast(rank_t).alias("entry"))
             .unionByName(by_target.select(F.lit("item").alias("part"), "key",
                                           F.lit(None).cast(ui_t).alias("user_items"), "item_users",
                                           F.lit(None).cast(rank_t).alias("entry")))
             .unionByName(pop.select(F.lit("rank").alias("part"), F.lit(None).cast("string").alias("key"),
                                     F.lit(None).cast(ui_t).alias("user_items"),
                                     F.lit(None).cast(iu_t).alias("item_users"),
                                     F.struct(F.col("rank").cast("int").alias("rank"),
                                              F.col("target").alias("itemId"), "play").alias("entry"))))
    doc = parts.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("part") == "user",
                                                 F.struct("key", "user_items")))).alias("userBase"),
        F.map_from_entries(F.collect_list(F.when(F.col("part") == "item",
                                                 F.struct("key", "item_users")))).alias("itemBase"),
        F.transform(F.sort_array(F.collect_list("entry")),
                    lambda e: F.struct(e["itemId"].alias("itemId"), e["play"].alias("play"))).alias("ranking"))
    return doc.select(F.to_json(F.struct("userBase", "itemBase", "ranking")).alias("document"))


def nb_model_document(counts: NBCounts) -> DataFrame:
    """One row, ``document``: feature -> label -> weight, and label counts."""
    per_feature = counts.weights.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "weight"))).alias("labels"))
    lab_t = per_feature.schema["labels"].dataType
    parts = (per_feature.select(F.lit("dic").alias("part"), F.col("feature").alias("key"), "labels",
                                F.lit(None).cast("bigint").alias("n"))
             .unionByName(counts.labels.select(F.lit("label").alias("part"), F.col("label").alias("key"),
                                               F.lit(None).cast(lab_t).alias("labels"),
                                               F.col("n_examples").alias("n"))))
    doc = parts.agg(
        F.map_from_entries(F.collect_list(F.when(F.col("part") == "dic", F.struct("key", "labels"))))
        .alias("dic"),
        F.map_from_entries(F.collect_list(F.when(F.col("part") == "label", F.struct("key", "n"))))
        .alias("label"))
    return doc.select(F.to_json(F.struct("dic", "label")).alias("document"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write the one-row document as a single text file."""
    doc.coalesce(1).write.mode("overwrite").text(path)

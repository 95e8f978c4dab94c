"""Saving and loading models as tables, and reading legacy documents back.

A model is a set of named DataFrames; saving writes each as Parquet under
one folder (replacing it), loading reads them back once.  The legacy JSON
documents written by :mod:`spendlens.plans.documents` can be parsed back
into the same tables, so an export followed by an import is an exact round
trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bayes import NBCounts

CF_DOCUMENT_SCHEMA = ("struct<userBase:map<string,array<struct<itemId:string,feature:double>>>,"
                      "itemBase:map<string,array<struct<userId:string,feature:double>>>,"
                      "ranking:array<struct<itemId:string,play:double>>>")
NB_DOCUMENT_SCHEMA = "struct<dic:map<string,map<string,double>>,label:map<string,bigint>>"


def save_model(tables: dict[str, DataFrame], path: str) -> None:
    """Write each model table to ``path/<name>``, replacing earlier versions."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def load_model(spark: SparkSession, path: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{path.rstrip('/')}/{n}") for n in names}


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One ``document`` row per line of a text folder."""
    return spark.read.text(path).withColumnRenamed("value", "document")


def nb_counts_from_document(docs: DataFrame) -> NBCounts:
    """The Bayes counts held in a legacy document (``dic`` and ``label``)."""
    parsed = docs.select(F.from_json("document", NB_DOCUMENT_SCHEMA).alias("d"))
    weights = (parsed.select(F.explode("d.dic").alias("feature", "labels"))
               .select(F.explode("labels").alias("label", "weight"), "feature")
               .select("label", "feature", "weight"))
    labels = parsed.select(F.explode("d.label").alias("label", "n_examples"))
    return NBCounts(weights, labels)


def cf_pairs_from_document(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(pairs, ranking)`` from a legacy CF document.

    Pairs come from the by-source lists; the ranking keeps its order as
    ``rank``.
    """
    parsed = docs.select(F.from_json("document", CF_DOCUMENT_SCHEMA).alias("d"))
    pairs = (parsed.select(F.explode("d.userBase").alias("source", "items"))
             .select("source", F.inline("items"))
             .select("source", F.col("itemId").alias("target"), F.col("feature").alias("rate")))
    ranking = (parsed.select(F.posexplode("d.ranking").alias("pos", "r"))
               .select(F.col("r.itemId").alias("target"), F.col("r.play").alias("play"),
                       (F.col("pos") + 1).cast("int").alias("rank")))
    return pairs, ranking

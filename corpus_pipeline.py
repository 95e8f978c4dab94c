"""From raw documents to packed training sequences, in five stages.

Poor documents go, then passages of lines that an earlier document has, then
all but one of each group of near-duplicates; what is left is mixed by source
and packed.  A stage takes a session, the documents its predecessor kept and
the table folder, and returns the documents for the next one.  Every row is judged by itself, also
one without a ``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.linededup import remove_repeated_lines
from spendlens.llm.mixing import mix_sources
from spendlens.llm.packing import pack_documents
from spendlens.llm.quality import score_quality
from spendlens.llm.simhash import one_of_each_group
from spendlens.llm.words import word_count
from spendlens.session import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scores = score_quality(docs.select(COLUMNS), spark.read.parquet(f"{sf_dir}/labels.parquet"), whole=True)
    return scores.where("predicted = 1").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of three lines that an earlier one has."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id."""
    return one_of_each_group(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    taken = mix_sources(docs.select(*COLUMNS, word_count(F.col("text")).alias("size"))).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in as few sequences as possible."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next reads it."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

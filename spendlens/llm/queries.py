"""The corpus jobs over whole tables: a session and a table folder in, a DataFrame out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from .fillmiddle import fill_in_middle, restore
from .folds import fold
from .linededup import remove_repeated_lines
from .mixing import mix_sources
from .packing import pack_documents
from .quality import score_quality
from .records import read_records, write_records
from .repeats import remove_repeats
from .similarity import compare_with_next
from .simhash import near_duplicates
from .tokencounts import count_tokens
from .topk import top_k
from .toxicity import score_toxicity
from .words import word_count


# Closes each document in record files.
RECORD_END = 2


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out third."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scores = score_toxicity(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity digests of every document, its edited text and the next document."""
    return compare_with_next(_read(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, placed in as few training sequences as possible."""
    return pack_documents(_read(spark, folder, "documents"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of three lines that an earlier one has."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(_read(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of each fiftieth vector with all others."""
    return top_k(_read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out quarter."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scores = score_quality(docs, labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select(
        "row.doc_id", "row.size", "source_size", "target", (F.col("copies") * F.col("row.size")).alias("taken"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    found = remove_repeats(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with a table of counts that starts empty."""
    return count_tokens(_read(spark, folder, "documents"), run_dir(spark, "token-counts"))


def middles_rearranged(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digest of every document rearranged for filling in the middle, and of what is restored from it."""
    rows = restore(fill_in_middle(_read(spark, folder, "documents")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from the record files written for them."""
    records = run_dir(spark, "token-records")
    write_records(_read(spark, folder, "documents"), records, RECORD_END)
    return read_records(spark, records).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

"""Token counts of documents, kept in a table by digest of their content."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .encoders import DEFAULT_TOKENIZER, encoder, tokenizer_path
from .words import utf8

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def tokenizer_version(tokenizer: str) -> str:
    """Digest of the tokenizer file, so that another version never meets old counts."""
    with open(tokenizer_path(tokenizer), "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def content_digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; a null text is normalised to an empty one.

    Any other change to a text could change its count under some tokenizer.
    """
    return F.unhex(F.sha2(utf8(text), 256))


def _count(batches: Iterable[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer)
    for batch in batches:
        counts = [len(ids) // 4 for ids in encode(batch.column(1).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                         names=["digest", "n_tokens"])


def count_tokens(docs: DataFrame, cache: str, tokenizer: str = DEFAULT_TOKENIZER, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each row of ``docs``.

    ``cache`` is the path of the table of counts, made at the first call.  Only
    contents that it lacks for this tokenizer are encoded, each once, and their
    counts are appended before the result is returned.  Appending twice after a
    failure does no harm: equal digests have equal counts.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    keyed = docs.select("doc_id", F.octet_length(utf8(F.col("text"))).cast("long").alias("n_bytes"),
                        content_digest(F.col("text")).alias("digest"))

    def stored() -> DataFrame:
        try:
            table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            table = spark.createDataFrame([], CACHE_SCHEMA)
        return table.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for each content that has no count yet.  Its text is fetched by a join that
    # moves every text once and keeps none of them in memory: the short side is hashed.
    misses = (keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .join(stored(), "digest", "left_anti"))
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    chosen = (texts.join(misses.hint("shuffle_hash"), texts["doc_id"].eqNullSafe(misses["doc_id"]))
              .where(content_digest(F.col("text")) == F.col("digest")).select("digest", "text"))
    (chosen.mapInArrow(lambda batches: _count(batches, tokenizer), "digest binary, n_tokens bigint")
     .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache))
    return keyed.join(stored(), "digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))

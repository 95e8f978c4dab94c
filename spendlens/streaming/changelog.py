"""Append-only change tables written by micro-batches.

Each micro-batch writes only the rows it changed, into its own folder
``<path>/batch_id=<n>``.  Writing a batch replaces that folder, so a batch
replayed after a failure overwrites its first attempt instead of adding to
it.  Readers resolve the current table by keeping, per key, the row with
the largest version (the batch id, or a column such as a timestamp).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..operators.reshape import latest_per_key


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write (or rewrite) the rows of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All batch rows with their ``batch_id``; empty when nothing was written.

    When a compacted snapshot exists, its rows stand for every batch up to
    it (with that batch id) and only later batch folders are read.
    """
    full = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    snapshot = latest_complete_version(spark, f"{path.rstrip('/')}_compacted", prefix="upto=")
    if not _exists(spark, path):
        return spark.createDataFrame([], full)
    batches = spark.read.schema(full).parquet(path)
    if snapshot is None:
        return batches
    upto = int(snapshot.rstrip("/").rsplit("=", 1)[1])
    base = (spark.read.schema(schema).parquet(snapshot)
            .withColumn("batch_id", F.lit(upto).cast("long")))
    return base.unionByName(batches.where(F.col("batch_id") > upto))


def read_current(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 version: list[str] | None = None) -> DataFrame:
    """The current table: per key, the row with the largest version."""
    rows = read_batches(spark, path, schema)
    order = version or ["batch_id"]
    return latest_per_key(rows, keys, order).select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, path: str, schema: StructType, keys: list[str],
            version: list[str] | None = None) -> str | None:
    """Write the current table as a snapshot standing for all batches so far.

    The snapshot goes to ``<path>_compacted/upto=<last batch>`` and is marked
    complete last, so readers switch to it only once it is whole.  Batch
    folders are left in place; readers skip the ones it covers.
    """
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    order = version or ["batch_id"]
    current = latest_per_key(rows, keys, order).select(*[f.name for f in schema.fields])
    out = f"{path.rstrip('/')}_compacted/upto={last}"
    if complete(spark, out):  # a replayed batch: the snapshot may be all that is left of its input
        return out
    current.write.mode("overwrite").parquet(out)
    mark_complete(spark, out)
    return out


def compact_sums(spark: SparkSession, path: str, schema: StructType, keys: list[str],
                 values: list[str]) -> str | None:
    """Snapshot of an additive delta table: ``values`` summed per key.

    Written to ``<path>_compacted/upto=<last batch>`` and marked complete
    last, like :func:`compact`.
    """
    rows = read_batches(spark, path, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    summed = rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    out = f"{path.rstrip('/')}_compacted/upto={last}"
    if complete(spark, out):  # a replayed batch: the snapshot may be all that is left of its input
        return out
    summed.select(*[f.name for f in schema.fields]).write.mode("overwrite").parquet(out)
    mark_complete(spark, out)
    return out


def due(batch_id: int, every: int) -> bool:
    """Whether a batch should compact: every ``every`` batches, never the first."""
    return bool(every) and batch_id > 0 and batch_id % every == 0


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the ``_COMPLETE`` marker."""
    return _exists(spark, f"{path.rstrip('/')}/_COMPLETE")


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write an empty ``_COMPLETE`` marker into a finished folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_COMPLETE")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def list_folders(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Names of the sub-folders that start with ``prefix``; none where ``folder`` doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return [name for name in names if name.startswith(prefix)]


def latest_complete_version(spark: SparkSession, folder: str, prefix: str = "v=", below: int | None = None) -> str | None:
    """Path of the newest ``<prefix><n>`` sub-folder holding a ``_COMPLETE`` marker, with ``n < below`` if given."""
    numbers = [int(name[len(prefix):]) for name in list_folders(spark, folder, prefix)]
    for n in sorted(numbers, reverse=True):
        if (below is None or n < below) and complete(spark, f"{folder}/{prefix}{n}"):
            return f"{folder}/{prefix}{n}"
    return None


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and re-raise its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


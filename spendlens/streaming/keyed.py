"""Tables with one row per key that micro-batches update and anybody can read meanwhile.

Rows lie in buckets of neighbouring keys.  A batch reads and rewrites only the
buckets it has keys in, under ``<path>/data/batch=<n>``, and then publishes a
version that says which batch holds each bucket.  The version is marked
complete last, so readers see the whole table as it was after some batch.  A
batch that is repeated after a failure starts from the version before it; once
published, its version stays as it is.  Buckets that no version names any more are left to a
retention job, as somebody may still read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .changelog import complete, latest_complete_version, list_folders, mark_complete

# Keys of a bucket.  Ids are handed out in sequence, so a bucket fills up and new ids open further ones.
BUCKET_KEYS = 1_000_000


@dataclass
class KeyedTable:
    """The table under ``path``; ``key`` is a column of whole numbers that decides on a row's bucket."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    bucket_keys: int = BUCKET_KEYS

    def _buckets(self, before: int | None) -> dict[int, int]:
        """The batch that holds each bucket in the newest version, or the newest before a batch."""
        version = latest_complete_version(self.spark, f"{self.path}/versions", below=before)
        return dict(map(tuple, self.spark.read.parquet(version).collect())) if version else {}

    def _read(self, buckets: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/data/batch={batch}/bucket={bucket}" for bucket, batch in buckets.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def exists(self) -> bool:
        return latest_complete_version(self.spark, f"{self.path}/versions") is not None

    def read(self) -> DataFrame:
        """The newest published version; empty if there is none."""
        return self._read(self._buckets(None))

    def near(self, changes: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        """The rows of all buckets that ``changes`` have keys in, as before the batch, and these buckets."""
        touched = [r[0] for r in changes.select(self._bucket()).distinct().collect()]
        held = self._buckets(batch_id)
        return self._read({b: held[b] for b in touched if b in held}), touched

    def publish(self, rows: DataFrame, touched: list[int], batch_id: int) -> None:
        """Put ``rows`` in place of everything in the ``touched`` buckets."""
        data, version = f"{self.path}/data/batch={batch_id}", f"{self.path}/versions/v={batch_id}"
        if complete(self.spark, version):
            return
        (rows.select(*self.schema.names, self._bucket()).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(data))
        held = {b: n for b, n in self._buckets(batch_id).items() if b not in touched}
        held |= {int(name.split("=")[1]): batch_id for name in list_folders(self.spark, data, "bucket=")}
        self.spark.createDataFrame(sorted(held.items()), "bucket bigint, batch bigint").coalesce(1).write.mode(
            "overwrite").parquet(version)
        mark_complete(self.spark, version)

    def _bucket(self):
        return F.floor(F.col(self.key) / self.bucket_keys).alias("bucket")

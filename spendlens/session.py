"""Session construction and the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC calendar arithmetic, adaptive execution
# (coalescing small shuffles, splitting skewed join partitions), a disk-backed
# state store for streams that remember every seen record id, and no web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(app_name: str = "spendlens", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from the context's checkpoint folder, or from ``spark.checkpoint.dir``
    (registered with the context if it was not yet).  Where neither is set, a
    folder inside the session's warehouse is registered, which every executor
    can reach too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or f"{warehouse}/_work")
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of a job.

    Spark's writers create the folder, on whatever file system it lies.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small intermediate tables that later stages read several times
    (the type-level rating tables, published affinities, updated profiles),
    so they are neither recomputed per use nor lost with an executor.  A
    reliable checkpoint was measured faster than writing and rereading a
    Parquet table for these small tables.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

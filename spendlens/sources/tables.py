"""Reading and writing tables.

A *table folder* holds one Parquet dataset per table, ``<base>/<name>.parquet``
(a file or a folder of part files).  Reads always apply the explicit schema,
so a file whose column types disagree fails instead of being coerced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES

BATCH_BYTES_SETTING = "spendlens.stream.maxBytes"
STREAM_BATCH_BYTES = 256 << 20


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``base`` with its schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_source(spark: SparkSession, source: str, name: str, options: dict[str, str] | None = None) -> DataFrame:
    """Read a table from a folder, a metastore table (``table:db.name``) or JDBC.

    ``options`` go to Spark's JDBC source: connection properties such as
    ``user`` and ``driver``, and ``partitionColumn``, ``lowerBound``,
    ``upperBound`` and ``numPartitions``, without which one task reads the
    whole table.
    """
    if source.startswith("table:"):
        return spark.table(source[len("table:"):])
    if source.startswith("jdbc:"):
        return spark.read.format("jdbc").option("url", source).option("dbtable", name).options(**(options or {})).load()
    return read_table(spark, source, name)


def stream_table(spark: SparkSession, base: str, name: str, max_bytes: int | None = None):
    """Read table ``name`` as a file stream, oldest file first.

    A micro-batch takes as many waiting files as fit into ``max_bytes``, and at
    least one.  Each batch costs the same few dozen tasks however little it
    holds, so a backlog of small files is worked off together.  The default is
    the session's ``spendlens.stream.maxBytes``, or else ``STREAM_BATCH_BYTES``.

    A single-file table is addressed through a one-file glob, since the file
    stream source expects a folder or a pattern.
    """
    path = table_path(base, name)
    pattern = path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(TABLES[name])
            .option("maxBytesPerTrigger", max_bytes or spark.conf.get(BATCH_BYTES_SETTING, str(STREAM_BATCH_BYTES)))
            .option("latestFirst", "false")
            .parquet(pattern))

"""Read the project's tables with their declared schemas.

Tables live as Parquet under one folder, one ``<name>.parquet`` each.  The
schema is always passed, so a reader never samples files to infer types, and
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import TABLES

# Bytes of files that one micro-batch takes, at least one file: a backlog is
# worked off in steps that are each committed.
TRIGGER_BYTES = 64 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``data_dir``."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_bytes: int | None = TRIGGER_BYTES) -> DataFrame:
    """Streaming read of table ``name``, one file or a folder of part files:
    every file is delivered once, also those added between two runs.  A
    micro-batch takes ``max_bytes`` of files (None: all there are)."""
    reader = spark.readStream.format("parquet").schema(TABLES[name])
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    # As a pattern, the path may be a file; a plain path has to be a folder.
    return reader.load(table_path(data_dir, name)[:-1] + "[t]")


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame that arrives in fewer partitions than the session has
    task slots (a small file is one partition) before CPU-heavy per-row work
    such as JSON parsing.  Large inputs already have enough partitions and
    pass through without a shuffle."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_rows")

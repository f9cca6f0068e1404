"""Generated order tables for load and join tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import ORDER_FIELDS, ORDER_ROW


def range_orders(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """``n`` order rows with ``money`` = 0 .. n-1 and every other field
    NULL, generated on the executors."""
    base = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    cols = []
    for name in ORDER_FIELDS:
        dtype = ORDER_ROW[name].dataType
        cols.append((F.col("id").cast(dtype) if name == "money" else F.lit(None).cast(dtype)).alias(name))
    return base.select(*cols)

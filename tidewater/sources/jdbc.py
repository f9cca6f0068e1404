"""Relational sources: JDBC tables and queries, and SQL over registered
views, with results named and typed by position.

A JDBC table scan is split into ``num_partitions`` ranges of a numeric
column (the order table's ``row_id``) that hold equal numbers of rows, so each
task reads one range in parallel.  The database works out where to cut.

A query scan lets the database (or Spark SQL, for registered views) run the
query; the result columns are then renamed and cast to a declared schema by
position, as a record type with a column list would bind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.splits import range_conditions


def declare(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and cast ``df``'s columns to ``schema`` by position."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"query returns {len(df.columns)} columns, schema declares {len(schema.fields)}")
    return df.select([F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                      for src, field in zip(df.columns, schema.fields)])


def read_jdbc_table(spark: SparkSession, url: str, table: str, schema: T.StructType,
                    split_column: str, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a whole table once, split on ranges of ``split_column`` with equal
    row counts; every row is read exactly once, also those without a value."""
    props = {k: str(v) for k, v in (properties or {}).items()}
    tiles = (f"SELECT MAX(id) AS cut FROM (SELECT {split_column} AS id, NTILE({num_partitions}) OVER "
             f"(ORDER BY {split_column}) AS tile FROM {table} WHERE {split_column} IS NOT NULL) t GROUP BY tile")
    ends = spark.read.format("jdbc").options(url=url, **props).option("query", tiles).load().collect()
    # The last range is open.
    cuts = sorted({int(r[0]) for r in ends})[:-1]
    df = spark.read.jdbc(url, table, predicates=range_conditions(split_column, cuts), properties=props)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_jdbc_query(spark: SparkSession, url: str, query: str, schema: T.StructType,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Run ``query`` at the database and declare its result by position.

    Limits and offsets belong inside ``query`` with an ``ORDER BY``; the
    reader then returns exactly the rows the database chose.
    """
    df = (spark.read.format("jdbc").options(url=url, **(properties or {}))
          .option("query", query).option("pushDownLimit", "false")
          .option("pushDownOffset", "false").load())
    return declare(df, schema)


def run_view_query(spark: SparkSession, views: dict[str, DataFrame], query: str,
                   schema: T.StructType) -> DataFrame:
    """Run ``query`` with Spark SQL over ``views`` (referenced in the text
    as ``{name}``, bound without registering session-wide temp views) and
    declare the result by position."""
    return declare(spark.sql(query, **views), schema)

"""Rows of a table by their position in order of an id, without a search.

Each file of the table is noted once, with its row counts per range of ids.
The notes are kept in a folder and extended when files have been added, so
finding the N-th row reads the notes, not the table.  A file that was replaced
or deleted no longer counts.
"""

from __future__ import annotations

import uuid
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.numbering import kth_place, number_rows
from tidewater.session import checkpoint_root, cut_lineage
from tidewater.sources.tables import table_path

# Ids of one range share these upper bits: 16,384 ids, the most rows that are
# sorted to find one position.
RANGE_BITS = 14

_FILE = ["file", "modified", "bytes"]
_NOTES = "file string, modified timestamp, bytes long, ranges array<struct<at: long, rows: long>>"


def _with_file(df: DataFrame, *columns) -> DataFrame:
    """``columns`` of ``df`` with the name, time and size of each row's file."""
    return df.select(*columns, F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_modification_time").alias("modified"),
                     F.col("_metadata.file_size").alias("bytes"))


class RowPositions:
    """Positions of the rows of the Parquet table at ``path`` in order of the
    unique integer ``column``.  Rows without an id have no position.

    ``folder`` keeps the notes and belongs to this table and column.  Sessions
    may extend it at the same time: what both have noted counts once.
    """

    def __init__(self, spark: SparkSession, path: str, column: str, folder: str):
        self.column = column
        # Lists the files; their contents are not read.
        files = _with_file(spark.read.format("binaryFile").load(path), "path")
        # A folder without notes cannot be read.
        spark.createDataFrame([], _NOTES).write.mode("ignore").parquet(f"{folder}/added=0")
        added = files.join(spark.read.schema(_NOTES).parquet(folder), _FILE, "left_anti")
        paths = [r["path"] for r in added.select("path").collect()]
        if paths:
            ids = _with_file(spark.read.parquet(*paths), F.shiftright(column, RANGE_BITS).cast("long").alias("at"))
            ranges = (ids.where("at IS NOT NULL").groupBy(*_FILE, "at").agg(F.count(F.lit(1)).alias("rows"))
                      .groupBy(*_FILE).agg(F.collect_list(F.struct("at", "rows")).alias("ranges")))
            added.join(ranges, _FILE, "left").select(*_FILE, "ranges").write.parquet(f"{folder}/added={uuid.uuid4().hex}")
        notes = spark.read.schema(_NOTES).parquet(folder).dropDuplicates(_FILE)
        self.ranges = cut_lineage(notes.join(files, _FILE, "left_semi").select(F.inline("ranges"))
                                  .groupBy("at").agg(F.sum("rows").alias("rows")))

    def between(self, table: DataFrame, skip: int, take: int) -> DataFrame:
        """The rows of ``table`` (any of the table's columns, with the id) at
        the positions ``skip + 1 .. skip + take``, as filters that reach the
        scan.  Only ranges in which the slice starts or ends are sorted."""
        ends = [kth_place(self.ranges, k) for k in (skip, skip + take) if k > 0] if take > 0 else []
        if not ends or None in ends:
            return table.limit(0)
        row_id = F.col(self.column)
        first, last = ends[0][0], ends[-1][0]
        inside = row_id < last << RANGE_BITS
        if skip > 0:
            inside &= row_id >= (first + 1) << RANGE_BITS
        cut = reduce(lambda a, b: a | b, [row_id.between(at << RANGE_BITS, ((at + 1) << RANGE_BITS) - 1) for at, _ in ends])
        at = F.shiftright(self.column, RANGE_BITS)
        place = F.row_number().over(Window.partitionBy(at).orderBy(self.column))
        before = F.coalesce(*[F.when(at == end, F.lit(rows)) for end, rows in ends])
        edges = table.where(cut).withColumn("_place", before + place).where(
            F.col("_place").between(skip + 1, skip + take)).drop("_place")
        return table.where(inside).union(edges)

    def page(self, table: DataFrame, skip: int, take: int, pos: str = "pos") -> DataFrame:
        """As :meth:`between`, with each row's position as ``pos``.  Only the
        rows of the page are sorted."""
        return number_rows(self.between(table, skip, take), self.column, pos).withColumn(pos, F.col(pos) + skip)


def table_positions(spark: SparkSession, data_dir: str, name: str, column: str = "row_id") -> RowPositions:
    """Positions of table ``name``, with notes under the checkpoint folder that
    later sessions find again."""
    path = table_path(data_dir, name)
    own = sha256(f"{path}\n{column}".encode()).hexdigest()[:32]
    return RowPositions(spark, path, column, f"{checkpoint_root(spark)}/tidewater/positions/{own}")

"""Number rows in a total order, and keep running values, without funnelling
the table through one task.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task, and one
partitioned by a key gathers a hot key there.  The operators here sort rows
into range partitions ("chunks"), number or sum inside each chunk in parallel,
and add what earlier chunks hold, taken from a table with one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import cut_lineage

# Equal-width id ranges counted in one pass when looking for the k-th row.
SEARCH_CELLS = 1024

# monotonically_increasing_id() puts the partition above this bit and the
# row's place in the partition below it.
_PLACE_BITS = 33

# How a running value adds up inside a chunk, and with that of earlier chunks.
RUNNING = {"sum": (F.sum, lambda a, b: a + b), "max": (F.max, F.greatest)}


def kth_place(counts: DataFrame, k: int) -> tuple[int, int] | None:
    """Where the ``k``-th row lies, given ``rows`` for integers ``at``: its
    ``at``, and how many rows lie before that one.  If there are no more than
    ``k`` rows, the place behind all of them; None without rows.

    Each pass adds up the rows per range and continues in the range that holds
    the k-th row, so the result is exact and no pass returns more than
    :data:`SEARCH_CELLS` sums."""
    lo, hi, rows = counts.agg(F.min("at"), F.max("at"), F.sum("rows")).first()
    if rows is None or rows <= k:
        return None if rows is None else (hi + 1, rows)
    before = 0
    while lo < hi:
        width = -(-(hi - lo + 1) // SEARCH_CELLS)
        cells = (counts.where(F.col("at").between(lo, hi)).groupBy(F.expr(f"(at - {lo}L) div {width}L").alias("cell"))
                 .agg(F.sum("rows")).orderBy("cell").collect())
        for cell, count in cells:
            if before + count >= k:
                break
            before += count
        lo, hi = lo + cell * width, min(hi, lo + (cell + 1) * width - 1)
    return lo, before


def first_rows(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """The ``k`` rows with the smallest ``order_col`` (all, if fewer), as a
    filter that reaches the scan."""
    ids = df.select(F.col(order_col).alias("at"), F.lit(1).alias("rows")).where("at IS NOT NULL")
    last = kth_place(ids, k) if k > 0 else None
    return df.limit(0) if last is None else df.where(F.col(order_col) <= last[0])


def in_chunks(df: DataFrame, order: list[str], chunks: int | None = None) -> DataFrame:
    """``df`` sorted by ``order`` over range partitions (``chunks`` of them, or
    as many as the session shuffles into), with ``_seq`` rising in that order.

    The rows are written to the checkpoint folder: range bounds come from a
    sample, and everything computed from the chunks must see the same ones."""
    ranged = df.repartitionByRange(chunks, *order) if chunks else df.repartitionByRange(*order)
    return cut_lineage(ranged.sortWithinPartitions(*order).withColumn("_seq", F.monotonically_increasing_id())
                       ).withColumn("_chunk", F.shiftright("_seq", _PLACE_BITS))


def _merge(kind: str, here: Column, earlier: Column) -> Column:
    return F.when(earlier.isNull(), here).when(here.isNull(), earlier).otherwise(RUNNING[kind][1](here, earlier))


def number_rows(df: DataFrame, order_col: str, pos: str = "pos", sums: dict[str, str] | None = None,
                chunks: int | None = None) -> DataFrame:
    """Add ``pos`` = 1, 2, ... in ascending ``order_col`` (a unique column).

    ``sums`` maps an output name to a numeric column; for each, the running
    sum (as double, NULL while no value has been seen) over rows up to and
    including this one is added under that name.
    """
    sums = sums or {}
    rows = in_chunks(df, [order_col], chunks)
    per_chunk = rows.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_rows"), *[
        F.sum(F.col(source).cast("double")).alias(f"_{name}") for name, source in sums.items()])
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_chunk.select("_chunk", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                             *[F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums])
    inside = Window.partitionBy("_chunk").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    place = F.col("_seq").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)) + 1
    # One row per shuffle partition, so it can always be broadcast.
    return rows.join(F.broadcast(bases), "_chunk").select(
        *df.columns, (F.col("_before") + place).alias(pos),
        *[_merge("sum", F.sum(F.col(source).cast("double")).over(inside), F.col(f"_{name}")).alias(name)
          for name, source in sums.items()])


def running_per_key(df: DataFrame, key: str, order: list[str], values: dict[str, tuple[str, str]],
                    chunks: int | None = None) -> DataFrame:
    """Running values per ``key`` in ascending ``order``, over rows up to and
    including each one.  ``values`` maps an output name to a kind of
    :data:`RUNNING` and a column; NULLs are skipped, and the result is NULL
    until a value is seen.

    Rows are sorted by key first, so only the first key of a chunk can have
    rows in earlier ones: at most one row per chunk is carried over, however
    many keys there are, and a hot key spreads over as many chunks as it fills.
    """
    rows = in_chunks(df, [key, *order], chunks)
    per_chunk = rows.groupBy(key, "_chunk").agg(*[
        RUNNING[kind][0](column).alias(f"_{out}") for out, (kind, column) in values.items()])
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        F.col(key).alias("_key"), F.col("_chunk").alias("_into"), F.count(F.lit(1)).over(earlier).alias("_chunks"),
        *[RUNNING[kind][0](f"_{out}").over(earlier).alias(f"_{out}") for out, (kind, _) in values.items()]
    ).where("_chunks > 0")
    inside = Window.partitionBy(key, "_chunk").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_chunk") == F.col("_into"))
    return rows.join(F.broadcast(carried), same, "left").select(*df.columns, *[
        _merge(kind, RUNNING[kind][0](column).over(inside), F.col(f"_{out}")).alias(out)
        for out, (kind, column) in values.items()])

"""Per-request slices of the order table and what is summed over them.

Each accepted request asks for a slice of the order table in ``row_id``
order: positions ``off + 1 .. off + N``.  A correlated ``LIMIT`` cannot be
planned as a join, so slices are expressed as data:

* the order table is numbered once, and only up to about the furthest
  position that a request reaches;
* positions are grouped into blocks of :data:`BLOCK` rows.  A slice is joined
  on the blocks it touches, and the rows outside it are trimmed; totals take
  blocks that lie wholly inside a slice from sums per block;
* requests that ask for the same slice share one computation, so a count
  asked for by a million requests is summed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import numbering
from tidewater.session import cut_lineage
from tidewater.sources.positions import RowPositions

# Positions per block, and blocks listed at once when a slice is expanded.
BLOCK = 256
BLOCK_RUN = 4096
# Numbered rows that are sent to every task; more are joined by a shuffle.
SENT_ROWS = 1 << 17


class OrderTable:
    """The order table as slice jobs read it: ``row_id, order_no, money``,
    its row count (counted once), and its first rows numbered ``pos`` with
    ``cum_money``, the running money total.

    A streaming job answers every micro-batch from the same table.  The
    numbered rows are kept, and numbered again, at least twice as far, only
    when a request reaches beyond them.  Where they end is searched in the
    table, or read from its stored ``positions``.
    """

    def __init__(self, orders: DataFrame, positions: RowPositions | None = None):
        self.frame = orders.select("row_id", "order_no", "money")
        self.positions = positions
        self._rows: int | None = None
        self._head: DataFrame | None = None
        self._size = 0

    def rows(self) -> int:
        if self._rows is None:
            self._rows = self.frame.count()
        return self._rows

    def prefix(self, need: int) -> DataFrame:
        if self._head is None or need > self._size:
            self._size = min(self.rows(), 1 << max(need - 1, 0).bit_length())
            head = (self.positions.between(self.frame, 0, self._size) if self.positions
                    else numbering.first_rows(self.frame, "row_id", self._size))
            self._head = numbering.number_rows(head, "row_id", "pos", {"cum_money": "money"})
        return self._head.where(F.col("pos") <= need).withColumn("_block", _block("pos"))


def _block(position: str) -> Column:
    return F.expr(f"({position} - 1) div {BLOCK}")


def _bounded(requests: DataFrame, orders: DataFrame | OrderTable, n: str,
             off: str | None) -> tuple[DataFrame, DataFrame, str]:
    """Requests with the first and last position of their slice, ``_lo`` and
    ``_hi`` (cut at the end of the table), the order rows up to the furthest of
    them, and how to join these.  Few rows are sent to the requests, never the
    other way round: any number of requests may ask for them."""
    table = orders if isinstance(orders, OrderTable) else OrderTable(orders)
    start = F.col(off).cast("long") if off else F.lit(0).cast("long")
    end = F.least(start + F.col(n).cast("long"), F.lit(table.rows()).cast("long"))
    sliced = requests.withColumn("_lo", start + 1).withColumn("_hi", end)
    need = sliced.agg(F.max("_hi")).first()[0] or 0
    return sliced, table.prefix(need), "broadcast" if need <= SENT_ROWS else "merge"


def _blocks(slices: DataFrame) -> DataFrame:
    """One row per slice and block it touches.  Blocks are listed in runs, so
    a slice of two billion rows needs no long array."""
    first, last = _block("_lo"), _block("_hi")
    run = F.col("_run") * BLOCK_RUN
    runs = slices.where(F.col("_hi") >= F.col("_lo")).withColumn(
        "_run", F.explode(F.sequence(F.floor(first / BLOCK_RUN), F.floor(last / BLOCK_RUN))))
    return runs.withColumn("_block", F.explode(F.sequence(
        F.greatest(first, run), F.least(last, run + BLOCK_RUN - 1)))).drop("_run")


def _dealt(slices: DataFrame) -> DataFrame:
    """Slices spread over all partitions that the session shuffles into.  A
    slice is a short row that stands for many, so partitions sized by what they
    hold would be few, and their totals large."""
    parts = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # By the columns themselves, the merged partitions of distinct() would serve.
    return slices.repartition(parts, F.xxhash64("_lo", "_hi"))


def request_slices(requests: DataFrame, orders: DataFrame | OrderTable, n: str = "record_count",
                   off: str | None = None, columns: tuple[str, ...] = ("row_id", "order_no", "money")) -> DataFrame:
    """One row per request and order row of its slice, with ``pos``."""
    sliced, prefix, how = _bounded(requests, orders, n, off)
    return (_blocks(sliced).join(prefix.select("_block", "pos", *columns).hint(how), "_block")
            .where(F.col("pos").between(F.col("_lo"), F.col("_hi"))).drop("_block", "_lo", "_hi"))


def first_n_sums(requests: DataFrame, orders: DataFrame | OrderTable, n: str = "record_count",
                 total: str = "total") -> DataFrame:
    """Each request with ``total``: the money sum over the first N order rows
    (NULL when N is 0 or every amount is NULL)."""
    sliced, prefix, how = _bounded(requests, orders, n, None)
    sums = prefix.select(F.col("pos").alias("_hi"), F.col("cum_money").alias(total))
    per_count = sliced.select("_hi").distinct().join(sums.hint(how), "_hi")
    return sliced.join(per_count, "_hi", "left").drop("_lo", "_hi")


# Whether a block lies wholly inside the slice that it is listed for.
_WHOLE = f"_block * {BLOCK} + 1 >= _lo AND (_block + 1) * {BLOCK} <= _hi"


def _slice_totals(slices: DataFrame, prefix: DataFrame, how: str, on: tuple[str, ...] = ("_block",)) -> DataFrame:
    """Per distinct slice and ``order_no``: ``total`` and ``lines``.  With
    ``order_no`` in ``on``, slices name the one that they want."""
    rows = prefix.select("_block", "pos", "order_no", F.col("money").cast("double").alias("total"),
                         F.lit(1).cast("long").alias("lines"))
    sums = [F.sum("total").alias("total"), F.sum("lines").alias("lines")]
    per_block = rows.groupBy("_block", "order_no").agg(*sums)
    blocks = _blocks(_dealt(slices))
    inside = blocks.where(_WHOLE).join(per_block.hint(how), [*on])
    ends = (blocks.where(f"NOT ({_WHOLE})").join(rows.hint(how), [*on])
            .where(F.col("pos").between(F.col("_lo"), F.col("_hi"))))
    return inside.unionByName(ends.drop("pos")).groupBy("_lo", "_hi", "order_no").agg(*sums)


def _slice_maxima(slices: DataFrame, prefix: DataFrame, how: str) -> DataFrame:
    """The greatest ``order_no`` (binary order) of every slice that has any.
    Blocks wholly inside a slice count with their own maximum."""
    blocks = _blocks(_dealt(slices))
    per_block = prefix.groupBy("_block").agg(F.max("order_no").alias("order_no"))
    inside = blocks.where(_WHOLE).join(per_block.hint(how), "_block")
    ends = (blocks.where(f"NOT ({_WHOLE})").join(prefix.select("_block", "pos", "order_no").hint(how), "_block")
            .where(F.col("pos").between(F.col("_lo"), F.col("_hi"))).drop("pos"))
    return inside.unionByName(ends).groupBy("_lo", "_hi").agg(F.max("order_no").alias("order_no"))


def page_order_totals(requests: DataFrame, orders: DataFrame | OrderTable, n: str = "record_count",
                      off: str | None = "offset") -> DataFrame:
    """One row per request and distinct ``order_no`` in its page (positions
    ``off + 1 .. off + N``), with ``total`` (sum of money as double) and
    ``lines``."""
    sliced, prefix, how = _bounded(requests, orders, n, off)
    totals = _slice_totals(sliced.select("_lo", "_hi").distinct(), prefix, how)
    return sliced.join(totals, ["_lo", "_hi"]).drop("_lo", "_hi")


def first_n_order_totals(requests: DataFrame, orders: DataFrame | OrderTable,
                         n: str = "record_count") -> DataFrame:
    """As :func:`page_order_totals`, over the first N order rows."""
    return page_order_totals(requests, orders, n, None)


def page_last_group_totals(requests: DataFrame, orders: DataFrame | OrderTable, n: str = "record_count",
                           off: str = "offset", out: str = "total") -> DataFrame:
    """Each request whose page holds a non-NULL order number, with ``out``:
    the money total of the page's greatest order number (binary order).

    The group is found once per distinct page, from the maxima of row blocks;
    only rows of the order numbers found are then summed."""
    sliced, prefix, how = _bounded(requests, orders, n, off)
    named = prefix.where(F.col("order_no").isNotNull())
    last = cut_lineage(_slice_maxima(sliced.select("_lo", "_hi").distinct(), named, how))
    wanted = named.join(last.select("order_no").distinct(), "order_no", "left_semi")
    totals = _slice_totals(last, wanted, how, ("_block", "order_no")).select("_lo", "_hi", F.col("total").alias(out))
    return sliced.join(totals, ["_lo", "_hi"]).drop("_lo", "_hi")

"""Reads that are split on ranges of a row id, with equal row counts.

Equal widths of the id range would give one task most of the rows where ids are
clustered, so the cuts are quantiles of the ids themselves.  The conditions made
from them cover every row once, also rows without an id or beyond the last cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ranges of a table read, at most.  Each is read by as many tasks as it has file splits.
MOST_RANGES = 64


def id_cuts(ids: DataFrame, column: str, ranges: int) -> list[int]:
    """Ascending ids that cut the rows of ``ids`` into ``ranges`` ranges of
    about equal row counts (fewer, if there are too few ids)."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = ids.agg(F.percentile_approx(column, shares, 100 * ranges)).first()[0] if shares else None
    return sorted(set(cuts or []))


def range_conditions(column: str, cuts: list[int]) -> list[str]:
    """SQL conditions of the ranges between ``cuts``; a row meets exactly one."""
    if not cuts:
        return ["TRUE"]
    between = [f"{column} > {lo} AND {column} <= {hi}" for lo, hi in zip(cuts, cuts[1:])]
    return [f"{column} <= {cuts[0]} OR {column} IS NULL", *between, f"{column} > {cuts[-1]}"]


def read_split(table: DataFrame, column: str, ranges: int | None = None) -> DataFrame:
    """``table`` read in parallel, one scan for each range of ``column``.

    The conditions reach the scans, which skip row groups and pages of other
    ranges.  A table in one large file is thereby read by several tasks."""
    slots = table.sparkSession.sparkContext.defaultParallelism
    cuts = id_cuts(table, column, ranges or min(slots, MOST_RANGES))
    return reduce(DataFrame.union, [table.where(c) for c in range_conditions(column, cuts)])

"""Filters on expensive computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_where(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep the rows of ``df`` where ``condition`` holds, computing the
    columns it tests only once.

    The optimizer pushes a plain ``where`` on a computed column below the
    projection that computes it, substituting the expression; for a JSON
    parse that means parsing every payload twice.  Emitting each row as a
    zero- or one-element array and expanding it keeps the test inside the
    same projection.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    cols = list(df.columns)
    row_type = T.ArrayType(T.StructType([df.schema[c] for c in cols]))
    packed = F.when(cond, F.array(F.struct(*[F.col(f"`{c}`") for c in cols]))).otherwise(
        F.array().cast(row_type))
    return df.select(F.inline(packed))

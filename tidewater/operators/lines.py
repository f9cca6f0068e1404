"""Order lines carried as JSON arrays: feed response bodies and the data
lists of nested request messages.

A list counts when it is a non-empty JSON array whose elements are all
objects.  Anything else yields no lines and a reason, so callers can
quarantine the payload instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import json as J

# Reasons a list yields no lines.
MALFORMED = "malformed"
NOT_ARRAY = "not_array"
EMPTY = "empty"
NON_OBJECT = "non_object_element"

# Snake-case line fields of the order feed's bodies.
FEED_LINE_FIELDS = {
    "order_no": "order_no",
    "type": "type",
    "product_name": "product_name",
    "name": "name",
    "zone_Code": "zone_Code",
    "zone_name": "zone_name",
}

# Camel-case line fields of nested request data lists.
NESTED_LINE_FIELDS = {
    "orderNo": "order_no",
    "name": "name",
    "zoneCode": "zone_code",
    "zoneName": "zone_name",
}


def list_items(value: Column) -> Column:
    """A parsed JSON array as ``array<variant>``; NULL for anything else."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_object(item: Column) -> Column:
    return F.try_variant_get(item, "$", "map<string,variant>").isNotNull()


def list_reason(value: Column, items: Column) -> Column:
    """Why ``value`` (a parsed variant, NULL when unparsable) with elements
    ``items`` (from :func:`list_items`) yields no lines; NULL when it is a
    non-empty array of objects."""
    return (F.when(value.isNull(), F.lit(MALFORMED))
            .when(items.isNull(), F.lit(NOT_ARRAY))
            .when(F.size(items) == 0, F.lit(EMPTY))
            .when(~F.forall(items, is_object), F.lit(NON_OBJECT)))


def with_items(df: DataFrame, value: str, keep: list[str], items: str = "items",
               reason: str = "reason", when: Column | None = None) -> DataFrame:
    """Add ``items`` (the elements of ``value`` when it is a non-empty array
    of objects, else NULL) and ``reason`` (why not).  Each list is parsed
    into elements once.  With ``when``, rows where it is false get NULL for
    both."""
    gate = F.lit(True) if when is None else when
    staged = df.select(*keep, F.col(value).alias("_v"), list_items(F.col(value)).alias("_items"),
                       gate.alias("_gate"))
    why = list_reason(F.col("_v"), F.col("_items"))
    return staged.select(*keep, F.when(F.col("_gate") & why.isNull(), F.col("_items")).alias(items),
                         F.when(F.col("_gate"), why).alias(reason))


def line_fields(item: Column, fields: dict[str, str], money: str = "money") -> list[Column]:
    """Typed columns of one list element: text fields must be JSON strings;
    money may be a number or a numeric string and is read as float."""
    cols = [J.string_field(item, src).alias(dst) for src, dst in fields.items()]
    cols.append(J.number_field(item, money).cast("float").alias("money"))
    return cols


def typed_lines(items: Column, fields: dict[str, str], money: str = "money") -> Column:
    """``array<struct<pos, fields..., money>>`` of ``items`` (``pos``
    0-based).  Used on small per-key tables, such as one row per URL,
    before they are joined to many rows."""
    return F.transform(items, lambda x, i: F.struct(i.alias("pos"), *line_fields(x, fields, money)))

"""JSON payload jobs: decode, classify, extract, patch and export.

Each job maps a frame with a JSON text column to a frame with typed
columns.  Parsing uses Spark's JSON readers inside the JVM; see
:mod:`tidewater.functions.json` for what counts as strict JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import json as J
from tidewater.operators.filtering import keep_where
from tidewater.operators.requests import fail_on_error
from tidewater.schemas import ORDER_FIELDS

MALFORMED = "malformed"

# Camel-case order message fields and the names they decode to.
ORDER_MESSAGE_FIELDS = {
    "type": "type",
    "orderNo": "order_no",
    "productName": "product_name",
    "name": "name",
    "zoneCode": "zone_code",
    "zoneName": "zone_name",
}

# How decoded message columns bind to the order table's record type.
MESSAGE_TO_RECORD = {
    "type": "type",
    "order_no": "order_no",
    "product_name": "product_name",
    "money": "money",
    "name": "name",
    "zone_code": "zone_Code",
    "zone_name": "zone_name",
}

# The date pattern of order times, read as UTC.
DEFAULT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Default patch: properties set on every object and keys removed from it.
DEFAULT_SET = {"currency": "CNY", "source": "stream"}
DEFAULT_REMOVE = ("extra",)


def with_object(df: DataFrame, value: str = "msg_value", out: str = "_obj") -> DataFrame:
    """Add ``out``: the parsed value when it is one strict JSON object."""
    return df.withColumn(out, J.strict_object(value))


def decode_orders(df: DataFrame, value: str = "msg_value", on_error: str = "reject") -> DataFrame:
    """Decode camel-case order JSON into typed columns ``type, order_no,
    product_name, money (float), name, zone_code, zone_name`` and ``error``
    ('malformed' for anything but a strict JSON object).  Strings must be
    JSON strings; money may be a number or a numeric string."""
    parsed = with_object(df, value)
    obj = F.col("_obj")
    cols = [J.string_field(obj, src).alias(dst) for src, dst in ORDER_MESSAGE_FIELDS.items()]
    money = J.number_field(obj, "money").cast("float").alias("money")
    error = F.when(obj.isNull(), F.lit(MALFORMED)).alias("error")
    out = parsed.select("*", *cols, money, error).drop("_obj")
    order = [c for c in df.columns] + ["type", "order_no", "product_name", "money", "name",
                                       "zone_code", "zone_name", "error"]
    return fail_on_error(out.select(*order), on_error)


def conform_orders(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bind decoded order columns to the order table's record type by name,
    in the table's column order.  ``keep`` columns are carried in front."""
    keep = keep or []
    renamed = decoded.select(*keep, *[F.col(src).alias(dst) for src, dst in MESSAGE_TO_RECORD.items()])
    return renamed.select(*keep, *ORDER_FIELDS)


def utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern`` as a UTC wall-clock time; NULL unless
    the whole text matches."""
    ok = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    local = F.when(ok, F.to_timestamp_ntz(text, F.lit(pattern)))
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast("timestamp")


def decode_dated(df: DataFrame, value: str = "msg_value", field: str = "orderTime",
                 pattern: str = DEFAULT_TIME_PATTERN) -> DataFrame:
    """Strict JSON objects only: ``order_no`` and ``order_time`` parsed from
    ``field`` with ``pattern``."""
    parsed = keep_where(with_object(df, value), F.col("_obj").isNotNull())
    obj = F.col("_obj")
    return parsed.select(*df.columns, J.string_field(obj, "orderNo").alias("order_no"),
                         utc_timestamp(J.string_field(obj, field), pattern).alias("order_time"))


LENIENT_ORDER = T.StructType([
    T.StructField("orderNo", T.StringType()),
    T.StructField("money", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])


def decode_lenient(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Decode loosely written order objects (unquoted names, single quotes,
    ``/* */`` comments; text after the object ignored).  ``ok`` is false for
    anything else, with ``order_no`` and ``money`` NULL."""
    rec = F.from_json(F.col(value), LENIENT_ORDER, J.lenient_options())
    parsed = df.withColumn("_rec", rec)
    ok = ((J.lenient_leading_char(value) == "{") & F.col("_rec").isNotNull()
          & F.col("_rec._corrupt_record").isNull() & ~J.has_line_comment(F.col(value)))
    return parsed.select(*df.columns,
                         F.when(ok, F.col("_rec.orderNo")).alias("order_no"),
                         F.when(ok, J.text_number(F.col("_rec.money"))).alias("money"),
                         F.coalesce(ok, F.lit(False)).alias("ok"))


def typed_fields(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Strict JSON objects only: ``order_no`` (a JSON string) and money as
    double, int and bigint (truncated toward zero; NULL if out of range)."""
    parsed = keep_where(with_object(df, value), F.col("_obj").isNotNull())
    obj = F.col("_obj")
    money = J.number_field(obj, "money")
    return parsed.select(*df.columns, J.string_field(obj, "orderNo").alias("order_no"),
                         money.alias("money_double"),
                         money.try_cast("int").alias("money_int"),
                         money.try_cast("bigint").alias("money_long"))


def nested_values(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Strict JSON objects only: ``extra`` as a map of compact JSON texts
    and ``extra.tags`` as an array of compact JSON texts (NULL when missing
    or of the wrong shape)."""
    parsed = keep_where(with_object(df, value), F.col("_obj").isNotNull())
    obj = F.col("_obj")
    tags = F.try_variant_get(obj, "$.extra.tags", "variant")
    return parsed.select(*df.columns, J.object_map(J.field(obj, "extra")).alias("extra"),
                         J.array_texts(tags).alias("tags"))


def classify(df: DataFrame, value: str = "msg_value") -> DataFrame:
    return df.select(*[c for c in df.columns if c != value], J.shape_of(value).alias("shape"))


def patch(df: DataFrame, value: str = "msg_value", set_props: dict[str, str] | None = None,
          remove: tuple[str, ...] | list[str] = DEFAULT_REMOVE) -> DataFrame:
    """Patch strict JSON objects: drop ``remove`` keys, add or replace
    ``set_props``; ``patched`` is the resulting JSON text (NULL for values
    that are not objects)."""
    set_props = DEFAULT_SET if set_props is None else set_props
    obj = J.strict_object(value)
    fields = F.try_variant_get(obj, "$", "map<string,variant>")
    dropped = set(remove) | set(set_props)
    kept = F.map_filter(fields, lambda k, _v: ~k.isin(*dropped)) if dropped else fields
    if set_props:
        added = F.create_map(*[x for k, v in set_props.items()
                               for x in (F.lit(k), F.lit(v).cast("variant"))])
        kept = F.map_concat(kept, added)
    return df.select(*[c for c in df.columns if c != value],
                     F.when(obj.isNotNull(), F.to_json(kept)).alias("patched"))


def rows_to_json(fields: list[str], time_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Each row as one JSON object of ``fields``; NULL fields are left out,
    HTML and non-ASCII characters appear literally, times are UTC text."""
    return F.to_json(F.struct(*fields), {"timestampFormat": time_format, "timeZone": "UTC"})


def rows_to_variant(fields: list[str]) -> Column:
    """Each row as a semi-structured object holding its non-NULL fields
    under their names and types."""
    entries = F.create_map(*[x for f in fields for x in (F.lit(f), F.col(f).cast("variant"))])
    return F.to_variant_object(F.map_filter(entries, lambda _k, v: v.isNotNull()))

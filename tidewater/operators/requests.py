"""Decode and validate order requests.

A request message carries ``{"requestId": ..., "recordCount": ...}``: the
caller asks for that many order lines.  Validation reads the fields by name
(a comma inside the id is just text) and accepts a count that is a JSON
integer written in digits, or a string of an optional ``+`` and ASCII digits,
from 0 to 2,147,483,647.  Negative, padded, fractional and oversized counts
are rejected with a reason instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import json as J
from tidewater.operators.filtering import keep_where

INT_MAX = 2147483647

# Reasons a request message is rejected, in the order they are checked.
MALFORMED = "malformed"
MISSING_ID = "missing_id"
BAD_COUNT = "bad_count"

# Both fields as text: a JSON string's content, or a number as written.
REQUEST_TEXT = T.StructType([
    T.StructField("requestId", T.StringType()),
    T.StructField("recordCount", T.StringType()),
])

KEY = ["kafka_partition", "kafka_offset"]


def decode_requests(messages: DataFrame, value: str = "msg_value", on_error: str = "reject") -> DataFrame:
    """One row per message with ``request_id`` and ``record_count`` as text
    and ``error`` = 'malformed' when the value is not one JSON object.

    ``on_error='fail'`` stops the job at the first malformed value instead.
    Adds the helper column ``_obj`` (the parsed variant) for validation.
    """
    parsed = messages.withColumn("_obj", J.strict_object(value))
    obj = F.col("_obj")
    out = (parsed
           .withColumn("request_id", _field_text(obj, value, "requestId"))
           .withColumn("record_count", _field_text(obj, value, "recordCount"))
           .withColumn("error", F.when(obj.isNull(), F.lit(MALFORMED))))
    return fail_on_error(out, on_error)


def _field_text(obj: Column, value: str, key: str) -> Column:
    """A field of a parsed request as text: a JSON string's content, NULL
    when missing or null, and otherwise the value as written (read with
    ``from_json`` only for those rare rows, so most messages are parsed
    once)."""
    v = J.field(obj, key)
    kind = J.kind(v)
    as_written = J.number_as_written(F.from_json(F.col(value), REQUEST_TEXT)[key], F.col(value), key)
    return (F.when(obj.isNull() | v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(as_written))


def fail_on_error(df: DataFrame, on_error: str, error: str = "error") -> DataFrame:
    """With ``on_error='fail'``, raise on the first row whose ``error`` is
    set; with 'reject' (the default) keep such rows, flagged."""
    if on_error == "reject":
        return df
    if on_error != "fail":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    checked = F.when(F.col(error).isNotNull(),
                     F.raise_error(F.concat(F.lit("undecodable message: "), F.col(error))))
    return df.withColumn(error, F.coalesce(checked.cast("string"), F.col(error)))


def parse_count(text: Column, is_number: Column, is_string: Column) -> Column:
    """The record count as an int, or NULL when it is not acceptable."""
    digits = (is_number & text.rlike(r"\A[0-9]+\z")) | (is_string & text.rlike(r"\A\+?[0-9]+\z"))
    bare = F.regexp_replace(text, r"^\+", "")
    # Strip leading zeros so the length test bounds the value before casting.
    trimmed = F.regexp_replace(bare, r"^0+(?=[0-9])", "")
    small = F.length(trimmed) <= 10
    value = F.when(digits & small, trimmed.try_cast("bigint"))
    return F.when(value <= INT_MAX, value.cast("int"))


def validate_requests(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Mark each message accepted or rejected.

    Adds ``request_id`` (the JSON string, kept exactly), ``record_count``
    (int, NULL unless accepted), ``accepted`` and ``reason`` (NULL,
    'malformed', 'missing_id' or 'bad_count', the first that applies).
    """
    decoded = decode_requests(messages, value)
    obj = F.col("_obj")
    rid = J.field(obj, "requestId")
    cnt = J.field(obj, "recordCount")
    count = parse_count(F.col("record_count"), J.is_json_number(cnt), J.is_json_string(cnt))
    reason = (F.when(obj.isNull(), F.lit(MALFORMED))
              .when(~F.coalesce(J.is_json_string(rid), F.lit(False)), F.lit(MISSING_ID))
              .when(count.isNull(), F.lit(BAD_COUNT)))
    return (decoded
            .withColumn("request_id", F.when(obj.isNotNull(), J.string_value(rid)))
            .withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .withColumn("record_count", F.when(F.col("accepted"), count))
            .drop("_obj", "error"))


def accepted_requests(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Accepted messages only, with ``request_id`` and int ``record_count``."""
    return keep_where(validate_requests(messages, value), "accepted").drop("accepted", "reason")


def rejected_requests(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Rejected messages with their raw value and reason."""
    return keep_where(validate_requests(messages, value), "NOT accepted")

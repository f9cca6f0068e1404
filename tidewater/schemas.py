"""Declared record types.

Every source is read with an explicit schema; nothing is inferred from the
data.  Names follow the producers: the order table keeps ``zone_Code`` with
its capital C, and order messages use camel case.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# One order line as stored in the order table.
ORDER_ROW = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("type", S),
    T.StructField("order_no", S),
    T.StructField("product_name", S),
    T.StructField("money", T.FloatType()),
    T.StructField("name", S),
    T.StructField("zone_Code", S),
    T.StructField("zone_name", S),
    T.StructField("created_at", T.TimestampType()),
])

# The order fields in the order table's column order (the record type that
# decoded messages are conformed to).
ORDER_FIELDS = ["type", "order_no", "product_name", "money", "name", "zone_Code", "zone_name"]

# A message as a stream reader delivers it (Kafka's topic, partition,
# offset, key, value and timestamp under stable names).
MESSAGE = T.StructType([
    T.StructField("topic", S),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", S),
    T.StructField("msg_value", S),
    T.StructField("msg_ts", T.TimestampType()),
])

HEADER = T.StructType([T.StructField("name", S), T.StructField("value", S)])

# A recorded answer of the order feed web service.
FEED_RESPONSE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("url", S),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", S),
    T.StructField("error", S),
    T.StructField("headers", T.ArrayType(HEADER)),
    T.StructField("fetched_at", T.TimestampType()),
])

USER_ACCOUNT = T.StructType([
    T.StructField("usercode", S),
    T.StructField("username", S),
])

BROWSE_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("user_code", S),
    T.StructField("page", S),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("device", S),
    T.StructField("referrer", S),
])

CLICK_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("user_code", S),
    T.StructField("page", S),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("device", S),
    T.StructField("target", S),
])

# Order amounts as the amount query declares them, by position.
ORDER_AMOUNT = T.StructType([
    T.StructField("orderno", S),
    T.StructField("money", T.FloatType()),
])

TABLES = {
    "order_rows": ORDER_ROW,
    "request_msgs": MESSAGE,
    "order_msgs": MESSAGE,
    "nested_request_msgs": MESSAGE,
    "feed_responses": FEED_RESPONSE,
    "user_accounts": USER_ACCOUNT,
    "browse_log": BROWSE_LOG,
    "click_log": CLICK_LOG,
}

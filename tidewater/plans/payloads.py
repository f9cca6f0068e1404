"""Payload jobs over the order topic and the order table: decode, classify,
extract, patch, export and encode as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as TX
from tidewater.operators import payloads as pl
from tidewater.operators.filtering import keep_where
from tidewater.schemas import ORDER_FIELDS
from tidewater.session import prepare, work_dir
from tidewater.sources.messages import ORDER_TOPIC, publish
from tidewater.sources.tables import read_table, spread

ID = ["kafka_partition", "kafka_offset"]

# Fields of an exported order row, in the order table's order.
EXPORT_FIELDS = ORDER_FIELDS + ["created_at"]


def _topic(spark: SparkSession, data_dir: str, name: str = "order_msgs", cols=None) -> DataFrame:
    prepare(spark)
    df = read_table(spark, data_dir, name)
    if cols:
        df = df.select(*cols)
    return spread(df)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "order_rows")


def classify_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of every message value of the order and request topics."""
    cols = ["topic", *ID, "msg_value"]
    both = _topic(spark, data_dir, "order_msgs", cols).unionByName(
        _topic(spark, data_dir, "request_msgs", cols))
    return pl.classify(both)


CLASSIFY_PAYLOAD_SHAPES_SQL = """
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN msg_value IS NULL OR NOT json_valid(msg_value) THEN 'invalid'
            WHEN json_type(msg_value) = 'OBJECT' THEN 'object'
            WHEN json_type(msg_value) = 'ARRAY' THEN 'array'
            ELSE 'other' END AS shape
FROM (SELECT topic, kafka_partition, kafka_offset, msg_value FROM order_msgs
      UNION ALL
      SELECT topic, kafka_partition, kafka_offset, msg_value FROM request_msgs)
"""


def decode_order_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order messages decoded into typed columns with an error flag."""
    return pl.decode_orders(_topic(spark, data_dir, cols=[*ID, "msg_value"])).drop("msg_value")


def conform_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded order messages bound to the order table's record type."""
    decoded = pl.decode_orders(_topic(spark, data_dir, cols=[*ID, "msg_value"]))
    good = keep_where(decoded.drop("msg_value"), F.col("error").isNull())
    return pl.conform_orders(good, keep=ID)


def decode_dated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order objects with ``orderTime`` parsed by the date pattern."""
    return pl.decode_dated(_topic(spark, data_dir, cols=[*ID, "msg_value"])).drop("msg_value")


def decode_lenient_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosely written order objects decoded; others flagged not ok."""
    return pl.decode_lenient(_topic(spark, data_dir, cols=[*ID, "msg_value"])).drop("msg_value")


def extract_typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order number and money in fixed types from order objects."""
    return pl.typed_fields(_topic(spark, data_dir, cols=[*ID, "msg_value"])).drop("msg_value")


def extract_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested ``extra`` object and its ``tags`` array."""
    return pl.nested_values(_topic(spark, data_dir, cols=[*ID, "msg_value"])).drop("msg_value")


def patch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order objects with currency and source set and ``extra`` removed."""
    return pl.patch(_topic(spark, data_dir, cols=[*ID, "msg_value"]))


def export_orders_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row as JSON text without its NULL fields."""
    return _orders(spark, data_dir).select("row_id", pl.rows_to_json(EXPORT_FIELDS).alias("json"))


def to_semistructured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row as a semi-structured object of its non-NULL fields."""
    return _orders(spark, data_dir).select("row_id", pl.rows_to_variant(ORDER_FIELDS).alias("payload"))


def order_json_messages(spark: SparkSession, data_dir: str, bootstrap: str | None = None) -> DataFrame:
    """Every order row as a JSON message keyed by its order number."""
    messages = _orders(spark, data_dir).select(
        "row_id", F.col("order_no").alias("msg_key"), pl.rows_to_json(EXPORT_FIELDS).alias("msg_value"))
    return publish(messages, ORDER_TOPIC, f"{work_dir(spark, 'order_json_messages')}/topic", bootstrap)


def pair_json_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order number, amount) pairs as unkeyed JSON message values."""
    return _orders(spark, data_dir).select(
        "row_id", TX.json_pair(F.col("order_no"), F.col("money")).alias("msg_value"))


def reconcile_order_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and money per order number in the order table and in the decoded
    order topic, so that missing or surplus lines show.  Each side is summed
    before they meet; NULL order numbers are one group."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("order_no").agg(F.count("*").alias(f"{name}_lines"),
                                            F.sum(F.col("money").cast("double")).alias(f"{name}_total"))

    table = side(_orders(spark, data_dir), "table")
    topic = side(conform_order_records(spark, data_dir), "topic").withColumnRenamed("order_no", "topic_no")
    both = table.join(topic, F.col("order_no").eqNullSafe(F.col("topic_no")), "full")
    return both.select(F.coalesce("order_no", "topic_no").alias("order_no"),
                       F.coalesce("table_lines", F.lit(0)).alias("table_lines"),
                       F.coalesce("topic_lines", F.lit(0)).alias("topic_lines"), "table_total", "topic_total")

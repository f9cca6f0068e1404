"""Jobs that call web services or poll sources.

The order feed lives at :data:`tidewater.functions.text.FEED_URL`; these
jobs call it for real (through the transport given, ``urllib`` by default),
so where the service cannot be reached every row records the failure in
``error`` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.functions import text as TX
from tidewater.operators import http as H
from tidewater.operators import lines as LN
from tidewater.operators import orders as ops
from tidewater.operators import requests as rq
from tidewater.operators.payloads import rows_to_json
from tidewater.schemas import ORDER_FIELDS
from tidewater.session import prepare, work_dir
from tidewater.sources import polling
from tidewater.sources.tables import read_table, spread

ID = ["kafka_partition", "kafka_offset"]

# Where delivered order rows are posted.
ORDER_POST_URL = "http://feed.example.invalid/kafkaMsg/mysql/orders"

# Rounds run by the registered polling jobs, and rows read per round by
# the amount poll.
POLL_ROUNDS = 2
POLL_ROWS = 100


def _request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    msgs = spread(read_table(spark, data_dir, "request_msgs").select(*ID, "msg_value"))
    acc = rq.accepted_requests(msgs).select(*ID, "request_id", "record_count")
    return acc.withColumn("url", TX.feed_url(F.col("record_count")))


def fetch_get_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted request enriched with the body of a GET to its feed
    URL (each distinct URL fetched once)."""
    fetched = H.fetch_distinct(_request_urls(spark, data_dir), "url")
    return fetched.select(*ID, "request_id", "url", "status", "body", "error")


def fetch_bodies_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`fetch_get_bodies`, also keeping the response headers."""
    fetched = H.fetch_distinct(_request_urls(spark, data_dir), "url", keep_headers=True)
    return fetched.select(*ID, "request_id", "url", "status", "body", "error", "headers")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, data_dir, "order_rows"))


def post_form_rows(spark: SparkSession, data_dir: str, url: str = ORDER_POST_URL) -> DataFrame:
    """Deliver every order row as a form-encoded POST; keep each response."""
    rows = _orders(spark, data_dir).select(
        "row_id", F.lit(url).alias("url"), H.form_body(ORDER_FIELDS).alias("request_body"))
    sent = H.call_rows(rows, "url", "POST", "request_body",
                       {"Content-Type": "application/x-www-form-urlencoded"}, idempotency_key="row_id")
    return sent.select("row_id", "status", "body", "error")


def post_json_rows(spark: SparkSession, data_dir: str, url: str = ORDER_POST_URL) -> DataFrame:
    """Deliver every order row as a JSON POST; keep each response."""
    rows = _orders(spark, data_dir).select(
        "row_id", F.lit(url).alias("url"), rows_to_json(ORDER_FIELDS + ["created_at"]).alias("request_body"))
    sent = H.call_rows(rows, "url", "POST", "request_body", {"Content-Type": "application/json"},
                       idempotency_key="row_id")
    return sent.select("row_id", "status", "body", "error")


def polled_order_source(spark: SparkSession, data_dir: str, rounds: int = POLL_ROUNDS) -> DataFrame:
    """Each round re-reads the first 100 amounts by row id and emits those
    with a non-empty order number (missing amounts as zero)."""
    orders = read_table(spark, data_dir, "order_rows")

    def amount_query() -> DataFrame:
        head = ops.first_rows(ops.amounts(orders), POLL_ROWS)
        return ops.non_empty_keys(head, "orderno")

    root = work_dir(spark, "polled_order_source")
    polling.poll(spark, amount_query, f"{root}/rounds", f"{root}/checkpoint", rounds)
    return polling.read_rounds(spark, f"{root}/rounds").select(
        F.col("poll_id").cast("int"), "row_id", "orderno", "money")


def new_order_amounts(spark: SparkSession, find: Callable[[int], DataFrame], rounds: int,
                      interval_seconds: int = polling.POLL_INTERVAL_SECONDS) -> DataFrame:
    """Amounts of a growing order table, each with the polling round that first
    found it.  ``find`` gives the table as it stands in a round.  Rows without
    an order number are left out, and missing amounts read as zero."""
    prepare(spark)
    root = work_dir(spark, "new_order_amounts")
    polling.poll_new_rows(spark, lambda number: ops.amounts(find(number)), "row_id", f"{root}/rounds",
                          f"{root}/checkpoint", rounds, interval_seconds)
    return ops.non_empty_keys(polling.read_rounds(spark, f"{root}/rounds"), "orderno").select(
        F.col("poll_id").cast("int"), "row_id", "orderno", "money")


def poll_endpoint_rounds(spark: SparkSession, data_dir: str, rounds: int = POLL_ROUNDS) -> DataFrame:
    """Each round re-reads the whole order table and re-emits every row."""
    orders = read_table(spark, data_dir, "order_rows")
    root = work_dir(spark, "poll_endpoint_rounds")
    polling.poll(spark, lambda: orders.select("row_id", *ORDER_FIELDS), f"{root}/rounds",
                 f"{root}/checkpoint", rounds)
    return polling.read_rounds(spark, f"{root}/rounds").select(
        F.col("poll_id").cast("int"), "row_id", *ORDER_FIELDS)


def live_feed_lookup(spark: SparkSession, data_dir: str, transport: H.Transport | None = None) -> DataFrame:
    """The request lookup against the live order feed: each distinct URL is
    fetched once, its body parsed into order lines, and every accepted
    request gets its URL's lines (one row per line, or one row with ``pos``
    NULL when there are none)."""
    urls = _request_urls(spark, data_dir)
    fetched = H.fetch_distinct(urls.select("url").distinct(), "url", transport=transport)
    ok = F.col("status") == 200
    staged = fetched.withColumn("_body", F.when(ok, J.strict_array("body")))
    listed = LN.with_items(staged, "_body", ["url", "status", "error"], when=ok)
    answers = listed.select(F.col("url").alias("_url"), "status", "error",
                            LN.typed_lines(F.col("items"), LN.FEED_LINE_FIELDS).alias("lines"))
    joined = urls.join(answers, F.col("url") == F.col("_url"), "left")
    exploded = joined.select(*ID, "request_id", "url", "status", "error", F.explode_outer("lines").alias("line"))
    return exploded.select(*ID, "request_id", "url", "status", "error", F.col("line.pos").alias("pos"),
                           F.col("line.order_no").alias("order_no"), F.col("line.money").alias("money"))

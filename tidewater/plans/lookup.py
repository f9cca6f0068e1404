"""Request jobs: validate the request topic, then answer each accepted
request from the order table (slices, first-N sums, per-order totals, page
totals) and build the reply messages.

Requests are identified by (kafka_partition, kafka_offset), so a request
sent twice is answered twice and never has its totals merged with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as TX
from tidewater.operators import requests as rq
from tidewater.operators import slices
from tidewater.operators.joins import assign_windows
from tidewater.session import cut_lineage, prepare, work_dir
from tidewater.sources.messages import REPLY_TOPIC, publish
from tidewater.sources.positions import table_positions
from tidewater.sources.tables import read_table, spread

ID = ["kafka_partition", "kafka_offset"]


def _messages(spark: SparkSession, data_dir: str, name: str = "request_msgs") -> DataFrame:
    prepare(spark)
    return spread(read_table(spark, data_dir, name))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.accepted_requests(_messages(spark, data_dir)).select(*ID, "request_id", "record_count")


def _accepted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests written once to the checkpoint folder.  Slice jobs
    read them three times (to size the slices, to list the distinct slices
    and to answer each request); reading the written rows avoids parsing
    the topic three times."""
    return cut_lineage(_accepted(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> slices.OrderTable:
    return slices.OrderTable(read_table(spark, data_dir, "order_rows"), table_positions(spark, data_dir, "order_rows"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request message marked accepted or rejected with a reason."""
    return rq.validate_requests(_messages(spark, data_dir)).select(
        *ID, "request_id", "record_count", "accepted", "reason")


def quarantine_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected request messages with their raw value and reason."""
    return rq.rejected_requests(_messages(spark, data_dir)).select(*ID, "msg_value", "reason")


def decode_request_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request messages decoded to ``request_id`` and ``record_count`` text."""
    decoded = rq.decode_requests(_messages(spark, data_dir))
    return decoded.select(*ID, "request_id", "record_count", "msg_ts", "error")


def build_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed URL of every accepted request."""
    acc = _accepted(spark, data_dir)
    return acc.select(*ID, "request_id", TX.feed_url(F.col("record_count")).alias("url"))


def request_page_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable page offset in [0, 100) for every accepted request."""
    acc = _accepted(spark, data_dir)
    return acc.select(*ID, "request_id", TX.page_offset(F.col("request_id")).alias("offset"))


def tumbling_window_assign(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """The tumbling window of every request message by its time."""
    msgs = _messages(spark, data_dir).select(*ID, "msg_ts")
    return assign_windows(msgs, "msg_ts", size).select(*ID, "window_start", "window_end")


def request_table_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order rows of each accepted request's slice (first N rows)."""
    out = slices.request_slices(_accepted_once(spark, data_dir), _orders(spark, data_dir))
    return out.select(*ID, "request_id", "pos", "row_id", "order_no", "money")


def first_n_sum_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sum over the first N order rows, per accepted request."""
    out = slices.first_n_sums(_accepted_once(spark, data_dir), _orders(spark, data_dir))
    return out.select(*ID, "request_id", "total")


def request_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request, money total and line count per order number
    over the first N order rows."""
    out = slices.first_n_order_totals(_accepted_once(spark, data_dir), _orders(spark, data_dir))
    return out.select(*ID, "request_id", "order_no", "total", "lines")


def request_total_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply messages keyed by request id carrying the first-N money sum."""
    sums = first_n_sum_per_request(spark, data_dir)
    return sums.select(*ID, F.col("request_id").alias("msg_key"), F.col("request_id").alias("f0"),
                       F.col("total").alias("f1"),
                       TX.json_pair(F.col("request_id"), F.col("total")).alias("msg_value"))


def _with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return _accepted_once(spark, data_dir).withColumn("offset", TX.page_offset(F.col("request_id")))


def page_sums_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request, money totals per order number within its page
    (N rows after its stable offset)."""
    out = slices.page_order_totals(_with_offsets(spark, data_dir), _orders(spark, data_dir))
    return out.select(*ID, "request_id", "order_no", "total")


def page_sum_replies(spark: SparkSession, data_dir: str, bootstrap: str | None = None) -> DataFrame:
    """One reply per request whose page has an order group: the total of
    the group with the greatest order number."""
    last = slices.page_last_group_totals(_with_offsets(spark, data_dir), _orders(spark, data_dir), out="f1")
    messages = last.select(*ID, F.col("request_id").alias("msg_key"), F.col("request_id").alias("f0"),
                       "f1", TX.json_pair(F.col("request_id"), F.col("f1")).alias("msg_value"))
    return publish(messages, REPLY_TOPIC, f"{work_dir(spark, 'page_sum_replies')}/topic", bootstrap)


# Accepted requests as SQL, shared by the oracle queries below.  DuckDB's
# json_valid is strict and rejects trailing text; json_type names the kind.
ACCEPTED_REQUESTS_SQL = """
WITH m AS (
  SELECT kafka_partition, kafka_offset, msg_value,
         CASE WHEN json_valid(msg_value) AND json_type(msg_value) = 'OBJECT' THEN msg_value END AS v
  FROM request_msgs
), f AS (
  SELECT kafka_partition, kafka_offset, v,
         json_type(v, '$.requestId') AS id_type,
         json_type(v, '$.recordCount') AS cnt_type,
         json_extract_string(v, '$.requestId') AS request_id,
         CASE WHEN json_type(v, '$.recordCount') IN ('UBIGINT', 'BIGINT')
              THEN json_extract(v, '$.recordCount')::VARCHAR
              ELSE json_extract_string(v, '$.recordCount') END AS cnt_text
  FROM m
), c AS (
  SELECT *, CASE
      WHEN cnt_type IN ('UBIGINT', 'BIGINT') AND regexp_full_match(cnt_text, '[0-9]+') THEN cnt_text
      WHEN cnt_type = 'VARCHAR' AND regexp_full_match(cnt_text, '\\+?[0-9]+') THEN ltrim(cnt_text, '+')
    END AS digits
  FROM f
)
SELECT kafka_partition, kafka_offset, v, id_type, request_id,
       CASE WHEN digits IS NOT NULL AND length(ltrim(digits, '0')) <= 10
                 AND TRY_CAST(digits AS BIGINT) <= 2147483647
            THEN TRY_CAST(digits AS INTEGER) END AS n
FROM c
"""

VALIDATE_REQUESTS_SQL = f"""
WITH a AS ({ACCEPTED_REQUESTS_SQL})
SELECT kafka_partition, kafka_offset,
       CASE WHEN v IS NOT NULL AND id_type = 'VARCHAR' THEN request_id END AS request_id,
       CASE WHEN v IS NOT NULL AND id_type = 'VARCHAR' THEN n END AS record_count,
       coalesce(v IS NOT NULL AND id_type = 'VARCHAR' AND n IS NOT NULL, false) AS accepted,
       CASE WHEN v IS NULL THEN 'malformed'
            WHEN id_type IS DISTINCT FROM 'VARCHAR' THEN 'missing_id'
            WHEN n IS NULL THEN 'bad_count' END AS reason
FROM a
"""

_ACCEPTED = f"""(SELECT kafka_partition, kafka_offset, request_id, n
  FROM ({ACCEPTED_REQUESTS_SQL}) WHERE v IS NOT NULL AND id_type = 'VARCHAR' AND n IS NOT NULL)"""

_NUMBERED = """(SELECT row_number() OVER (ORDER BY row_id) AS pos, row_id, order_no, money FROM order_rows)"""

BUILD_REQUEST_URLS_SQL = f"""
SELECT kafka_partition, kafka_offset, request_id,
       'http://feed.example.invalid/kafkaMsg/mysql/getData?recordCount=' || n::VARCHAR AS url
FROM {_ACCEPTED}
"""

REQUEST_TABLE_SLICES_SQL = f"""
SELECT a.kafka_partition, a.kafka_offset, a.request_id, o.pos, o.row_id, o.order_no, o.money
FROM {_ACCEPTED} a JOIN {_NUMBERED} o ON o.pos <= a.n
"""

FIRST_N_SUM_PER_REQUEST_SQL = f"""
SELECT a.kafka_partition, a.kafka_offset, a.request_id, sum(CAST(o.money AS DOUBLE)) AS total
FROM {_ACCEPTED} a LEFT JOIN {_NUMBERED} o ON o.pos <= a.n
GROUP BY a.kafka_partition, a.kafka_offset, a.request_id
"""

REQUEST_ORDER_TOTALS_SQL = f"""
SELECT a.kafka_partition, a.kafka_offset, a.request_id, o.order_no,
       sum(CAST(o.money AS DOUBLE)) AS total, count(*) AS lines
FROM {_ACCEPTED} a JOIN {_NUMBERED} o ON o.pos <= a.n
GROUP BY a.kafka_partition, a.kafka_offset, a.request_id, o.order_no
"""

REQUEST_TOTAL_REPLIES_SQL = f"""
SELECT kafka_partition, kafka_offset, request_id AS msg_key, request_id AS f0, total AS f1,
       json_object('f0', request_id, 'f1', total) AS msg_value
FROM ({FIRST_N_SUM_PER_REQUEST_SQL})
"""

TUMBLING_WINDOW_ASSIGN_SQL = """
SELECT kafka_partition, kafka_offset,
       make_timestamp((epoch_us(msg_ts) // 10000000) * 10000000) AS window_start,
       make_timestamp((epoch_us(msg_ts) // 10000000) * 10000000 + 10000000) AS window_end
FROM request_msgs
"""

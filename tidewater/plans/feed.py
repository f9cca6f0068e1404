"""Order feed jobs: register the feed's order lines as a table, answer each
accepted request from the feed (one lookup per distinct URL), total the
returned lines per order and build the replies; flatten nested requests.

The recorded answers in ``feed_responses`` stand in for the live service:
a URL answers with its most recent recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import json as J
from tidewater.functions import text as TX
from tidewater.operators import http as H
from tidewater.operators import lines as LN
from tidewater.operators import requests as rq
from tidewater.operators.filtering import keep_where
from tidewater.operators.numbering import running_per_key
from tidewater.session import cut_lineage, prepare, work_dir
from tidewater.sources.messages import REPLY_TOPIC, publish
from tidewater.sources.tables import read_table, spread

ID = ["kafka_partition", "kafka_offset"]
NO_RESPONSE = "no response"
OK_STATUS = 200
LINE_COLUMNS = ["order_no", "type", "product_name", "money", "name", "zone_Code", "zone_name"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, name)


def parsed_bodies(responses: DataFrame) -> DataFrame:
    """Responses with ``items`` (the elements of a 200 body that is a
    non-empty array of objects, else NULL) and ``reason`` for 200 bodies
    that give no lines."""
    ok = F.col("status") == OK_STATUS
    with_body = responses.withColumn("_body", F.when(ok, J.strict_json("body")))
    return LN.with_items(with_body, "_body", responses.columns, when=ok)


def explode_lines(df: DataFrame, keep: list[str], items: str = "items", outer: bool = False) -> DataFrame:
    """One row per element of ``items`` with its 0-based ``pos`` and typed
    feed line fields (with ``outer``, rows without items stay once with
    NULL lines)."""
    # An outer generator, filtered afterwards when rows without items are
    # not wanted: a plain one lets the optimizer copy the item parsing into
    # an inferred filter below the projection, parsing every body twice.
    exploded = df.select(*keep, F.posexplode_outer(items).alias("pos", "_item"))
    if not outer:
        exploded = exploded.where(F.col("pos").isNotNull())
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           *LN.line_fields(F.col("_item"), LN.FEED_LINE_FIELDS))


def feed_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line of each successful recorded response."""
    responses = spread(_table(spark, data_dir, "feed_responses").select("response_id", "status", "body"))
    lines = explode_lines(parsed_bodies(responses), ["response_id"])
    return lines.select("response_id", "pos", *LINE_COLUMNS)


def rejected_feed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful responses whose body gives no lines, with the reason."""
    responses = spread(_table(spark, data_dir, "feed_responses").select("response_id", "status", "body"))
    return keep_where(parsed_bodies(responses), F.col("reason").isNotNull()).select(
        "response_id", "body", "reason")


def latest_answers(responses: DataFrame) -> DataFrame:
    """One row per URL: its most recent recording (ties: larger id) with
    parsed lines.  Chosen with an aggregate, so a URL recorded many times
    is combined on the map side instead of gathered into one task."""
    newest = F.max_by(F.struct("status", "error", "body", "response_id"),
                      F.struct("fetched_at", "response_id"))
    latest = responses.groupBy("url").agg(newest.alias("r")).select("url", "r.*")
    parsed = parsed_bodies(latest)
    # One row per URL: lines are typed here, once, before the join copies
    # them to every request for that URL.
    return parsed.select("url", "status", "error",
                         LN.typed_lines(F.col("items"), LN.FEED_LINE_FIELDS).alias("lines"))


def _accepted_with_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = spread(_table(spark, data_dir, "request_msgs").select(*ID, "msg_value"))
    acc = rq.accepted_requests(msgs).select(*ID, "request_id", "record_count")
    return acc.withColumn("url", TX.feed_url(F.col("record_count")))


def answer_urls(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests (with ``url``) joined to the feed's answer per URL:
    ``status``, ``error`` ('no response' when the URL was never answered)
    and the body's typed ``lines``."""
    joined = requests.join(answers.withColumnRenamed("url", "_url"), F.col("url") == F.col("_url"), "left")
    return joined.select(
        *ID, "request_id", "url", "status",
        F.when(F.col("_url").isNull(), F.lit(NO_RESPONSE)).otherwise(F.col("error")).alias("error"),
        "lines")


def lookup_lines(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """One row per request and line of its URL's answer (a request without
    lines appears once with ``pos`` NULL)."""
    answered = answer_urls(requests, answers)
    keep = [*ID, "request_id", "url", "status", "error"]
    exploded = answered.select(*keep, F.explode_outer("lines").alias("line"))
    return exploded.select(*keep, F.col("line.pos").alias("pos"), F.col("line.order_no").alias("order_no"),
                           F.col("line.money").alias("money"))


def request_feed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per accepted request and returned order line (a request
    without lines appears once with ``pos`` NULL)."""
    answers = latest_answers(_table(spark, data_dir, "feed_responses"))
    return lookup_lines(_accepted_with_urls(spark, data_dir), answers)


def url_totals(answers: DataFrame) -> DataFrame:
    """Per URL: map of order number to money total over its lines (NULL
    order numbers left out)."""
    lines = (answers.select("url", F.explode_outer("lines").alias("line"))
             .select("url", "line.order_no", "line.money").where(F.col("order_no").isNotNull()))
    per_order = lines.groupBy("url", "order_no").agg(F.sum(F.col("money").cast("double")).alias("total"))
    return per_order.groupBy("url").agg(
        F.map_from_entries(F.collect_list(F.struct("order_no", "total"))).alias("totals"))


def money_per_url(responses: DataFrame) -> DataFrame:
    """Per URL: ``total``, the money sum over the lines of its latest answer."""
    lines = latest_answers(responses).select("url", F.explode_outer("lines").alias("line"))
    return lines.groupBy("url").agg(F.sum(F.col("line.money").cast("double")).alias("total"))


def _line_count(responses: DataFrame) -> DataFrame:
    """Responses with ``lines``, the number of order lines in their body."""
    return parsed_bodies(responses).withColumn(
        "lines", F.coalesce(F.array_size("items"), F.lit(0)).cast("long")).drop("items", "reason", "body")


def recordings(responses: DataFrame) -> DataFrame:
    """Every recorded answer with its number of order lines."""
    return _line_count(responses.select("url", "fetched_at", "response_id", "status", "error", "body"))


def answers_at(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Each request with the newest recording of its URL that was made no later
    than the request.  Both run through one running maximum per URL in time
    order, which spreads a URL that many requests share."""
    made = recorded.select("url", F.col("fetched_at").alias("at"), F.lit(0).alias("asks"),
                           F.struct("fetched_at", "response_id", "status", "error", "lines").alias("answer"))
    asked = requests.select("url", F.col("msg_ts").alias("at"), F.lit(1).alias("asks"), *ID, "request_id")
    latest = running_per_key(made.unionByName(asked, allowMissingColumns=True), "url", ["at", "asks", *ID],
                             {"newest": ("max", "answer")}).where("asks = 1")
    return latest.select(*ID, "request_id", "url", "newest.response_id", "newest.status",
                         F.when(F.col("newest").isNull(), F.lit(NO_RESPONSE)).otherwise(F.col("newest.error")).alias("error"),
                         F.coalesce("newest.lines", F.lit(0).cast("long")).alias("lines"))


def answers_now(requests: DataFrame, service: H.Transport) -> DataFrame:
    """Each request with what ``service`` answers to its own call."""
    called = H.call_rows(requests.select(*ID, "request_id", "url"), "url", transport=service)
    return _line_count(called).withColumn("response_id", F.lit(None).cast("long")).select(
        *ID, "request_id", "url", "response_id", "status", "error", "lines")


def empty_totals():
    return F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))


def order_totals_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request, money totals per order number over the lines of
    its own response, as a map (empty when there are none)."""
    acc = _accepted_with_urls(spark, data_dir)
    answers = latest_answers(_table(spark, data_dir, "feed_responses"))
    totals = url_totals(answers).withColumnRenamed("url", "_url")
    joined = acc.join(totals, F.col("url") == F.col("_url"), "left")
    return joined.select(*ID, "request_id", F.coalesce(F.col("totals"), empty_totals()).alias("totals"))


def order_total_replies(spark: SparkSession, data_dir: str, bootstrap: str | None = None) -> DataFrame:
    """Reply messages keyed by request id carrying the totals as map text."""
    totals = order_totals_per_request(spark, data_dir)
    text = TX.map_text(F.col("totals"))
    messages = totals.select(*ID, F.col("request_id").alias("msg_key"), F.col("request_id").alias("f0"),
                         text.alias("f1"), TX.json_pair(F.col("request_id"), text).alias("msg_value"))
    return publish(messages, REPLY_TOPIC, f"{work_dir(spark, 'order_total_replies')}/topic", bootstrap)


def decode_nested(messages: DataFrame, *keep: str) -> DataFrame:
    """Nested request messages with their ``request_id`` (a JSON string, else
    NULL), the ``items`` of their data list, and the ``reason`` why a message
    gives none.  A NULL or missing list is no fault."""
    staged = messages.withColumn("_obj", J.strict_object("msg_value"))
    staged = staged.select(*ID, "msg_value", "_obj", *keep,
                           J.string_field(F.col("_obj"), "requestId").alias("request_id"),
                           J.field(F.col("_obj"), "dataList").alias("_data"))
    present = F.col("_data").isNotNull() & (J.kind(F.col("_data")) != "VOID")
    listed = LN.with_items(staged, "_data", [*ID, "msg_value", "_obj", "request_id", *keep], when=present)
    return listed.select(*ID, "msg_value", "request_id", *keep, "items",
                         F.when(F.col("_obj").isNull(), F.lit(LN.MALFORMED)).otherwise(F.col("reason")).alias("reason"))


def _nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_nested(spread(_table(spark, data_dir, "nested_request_msgs").select(*ID, "msg_value")))


def flatten_nested_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line of each nested request's data list."""
    nested = _nested(spark, data_dir)
    keep = [*ID, "request_id"]
    exploded = (nested.select(*keep, F.posexplode_outer("items").alias("pos", "_item"))
                .where(F.col("pos").isNotNull()))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"),
                           *LN.line_fields(F.col("_item"), LN.NESTED_LINE_FIELDS)).select(
        *keep, "pos", "order_no", "money", "name", "zone_code", "zone_name")


def rejected_nested_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested request messages that are malformed or whose list holds a
    non-object element, with the raw value and reason."""
    nested = _nested(spark, data_dir)
    bad = F.col("reason").isin(LN.MALFORMED, LN.NON_OBJECT, LN.NOT_ARRAY)
    return keep_where(nested, bad).select(*ID, "msg_value", "reason")


def nested_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nested request message and order number: money total and lines."""
    flat = flatten_nested_requests(spark, data_dir)
    return flat.groupBy(*ID, "request_id", "order_no").agg(
        F.sum(F.col("money").cast("double")).alias("total"), F.count(F.lit(1)).alias("lines"))


def list_totals(rows: DataFrame, row: str) -> DataFrame:
    """Money totals per order number over the ``items`` of each row (numbered
    by ``row``), as a map in binary order of the order numbers.  Lines without
    an order number are left out, and rows without lines have an empty map."""
    lines = rows.select(row, F.explode_outer("items").alias("_item")).select(
        row, *LN.line_fields(F.col("_item"), {"orderNo": "order_no"}))
    per_order = keep_where(lines, F.col("order_no").isNotNull()).groupBy(row, "order_no").agg(
        F.sum(F.col("money").cast("double")).alias("total"))
    maps = per_order.groupBy(F.col(row).alias("_row")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("order_no", "total")))).alias("totals"))
    return rows.join(maps, F.col(row) == F.col("_row"), "left").drop("_row").withColumn(
        "totals", F.coalesce("totals", empty_totals()))


def feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URL of the feed, the order lines that each usable answer has more or
    fewer times than the usable answer before it (``previous_id``).

    Answers are paired through a running maximum in time order, so a URL that
    is polled very often spreads over tasks; only their ids take part."""
    responses = _table(spark, data_dir, "feed_responses")
    lines = cut_lineage(feed_order_table(spark, data_dir).groupBy("response_id", *LINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("change")))
    usable = responses.select("response_id", "url", "fetched_at").join(
        lines.select("response_id").distinct(), "response_id")
    at = F.struct("fetched_at", "response_id")
    # An answer looks back first, and then counts for those after it.
    seen = usable.select("url", "fetched_at", "response_id", F.lit(0).alias("counts"), F.lit(None).cast(
        "struct<fetched_at:timestamp,response_id:bigint>").alias("answer")).unionByName(
        usable.select("url", "fetched_at", "response_id", F.lit(1).alias("counts"), at.alias("answer")))
    pairs = running_per_key(seen, "url", ["fetched_at", "response_id", "counts"], {"before": ("max", "answer")})
    pairs = cut_lineage(pairs.where("counts = 0").select("response_id", F.col("before.response_id").alias("previous_id"), "url"))
    gone = lines.withColumnRenamed("response_id", "previous_id").withColumn("change", -F.col("change")).join(
        pairs, "previous_id")
    changed = lines.join(pairs, "response_id").unionByName(gone).groupBy(
        "response_id", "previous_id", "url", *LINE_COLUMNS).agg(F.sum("change").alias("change"))
    return changed.where("change != 0")

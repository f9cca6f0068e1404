"""Streaming jobs run over the message tables.

The topics are read as file streams of their tables, so each job runs the
same streaming plan it would run against a live topic.  Outputs and
checkpoints go to a fresh folder under the session's checkpoint root
(``spark.checkpoint.dir``); each job runs twice against its checkpoint to
show that a restart neither loses nor repeats a message, then returns what
it landed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text as TX
from tidewater.operators import joins as JN
from tidewater.operators import lines as LN
from tidewater.operators import requests as rq
from tidewater.operators import slices
from tidewater.operators.filtering import keep_where
from tidewater.operators.http import Transport
from tidewater.operators.payloads import decode_orders
from tidewater.plans import feed as feed_plans
from tidewater.plans import windows as window_plans
from tidewater.session import cut_lineage, prepare, work_dir
from tidewater.sources.keyed import KeyedTable
from tidewater.sources.messages import REPLY_TOPIC, Sender, folder_sender, once, publish, read_topic
from tidewater.sources.positions import table_positions
from tidewater.sources.tables import TRIGGER_BYTES, read_table, spread, stream_table
from tidewater.streaming import jobs
from tidewater.streaming.runner import batch_folder, run_to_end, run_until_done

# Runs of each job against one checkpoint: a first run and one restart.
RUNS = 2


def _stream(spark: SparkSession, data_dir: str, name: str, max_bytes: int | None = TRIGGER_BYTES) -> DataFrame:
    prepare(spark)
    return stream_table(spark, data_dir, name, max_bytes)


def _slots(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _read(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(folder)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def resume_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the request topic on a one-second trigger, stop, continue from
    the checkpoint, and return the landed rows: each message exactly once."""
    root = work_dir(spark, "resume_request_stream")
    jobs.land_decoded_requests(_stream(spark, data_dir, "request_msgs"), f"{root}/out",
                               f"{root}/checkpoint", runs=RUNS, partitions=_slots(spark), live=True)
    return _read(spark, f"{root}/out").select(*jobs.ID, "request_id", "record_count", "msg_ts", "error")


def decode_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request topic read as a stream and decoded to ``request_id`` and
    ``record_count`` text."""
    root = work_dir(spark, "decode_request_stream")
    jobs.land_decoded_requests(_stream(spark, data_dir, "request_msgs"), f"{root}/out", f"{root}/checkpoint",
                               partitions=_slots(spark))
    return _read(spark, f"{root}/out")


def decode_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic read as a stream and decoded into typed columns with an
    error flag."""
    messages = jobs.spread_stream(_stream(spark, data_dir, "order_msgs"), _slots(spark)).select(*jobs.ID, "msg_value")
    root = work_dir(spark, "decode_order_stream")
    jobs.land(decode_orders(messages).drop("msg_value"), f"{root}/out", f"{root}/checkpoint")
    return _read(spark, f"{root}/out")


def _land_requests(spark: SparkSession, data_dir: str) -> str:
    root = work_dir(spark, "land_request_stream")
    jobs.land_requests(_stream(spark, data_dir, "request_msgs"), f"{root}/accepted",
                       f"{root}/rejected", f"{root}/checkpoint", runs=RUNS)
    return root


def land_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land accepted requests with integer counts (and the rejected ones
    with reasons); return the accepted folder."""
    root = _land_requests(spark, data_dir)
    return _read(spark, f"{root}/accepted").select(*jobs.ID, "request_id", "record_count", "msg_ts")


def quarantine_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the request topic and return the quarantine of rejected
    messages with their raw value and reason."""
    root = _land_requests(spark, data_dir)
    return _read(spark, f"{root}/rejected").select(*jobs.ID, "msg_value", "reason")


def land_order_stream_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the order topic as typed order rows (undecodable messages go to
    a quarantine); return the landed table."""
    root = work_dir(spark, "land_order_stream_table")
    jobs.land_orders(_stream(spark, data_dir, "order_msgs"), f"{root}/table", f"{root}/quarantine",
                     f"{root}/checkpoint", runs=RUNS)
    return _read(spark, f"{root}/table")


def order_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed running money totals per order number over the order topic,
    published as JSON pairs through an exactly-once sink.  Every micro-batch
    reads the totals so far, so one takes the whole backlog."""
    root = work_dir(spark, "order_running_totals")
    jobs.publish_running_totals(_stream(spark, data_dir, "order_msgs", max_bytes=None), f"{root}/out",
                                f"{root}/checkpoint", runs=RUNS)
    return _read(spark, f"{root}/out").select(*jobs.ID, "f0", "f1", "msg_value")


def latest_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest running money total and message count per order number."""
    root = work_dir(spark, "latest_order_totals")
    jobs.latest_totals(_stream(spark, data_dir, "order_msgs"), f"{root}/updates",
                       f"{root}/checkpoint", runs=RUNS, partitions=_slots(spark))
    updates = spark.read.parquet(f"{root}/updates")
    latest = updates.groupBy("f0").agg(F.max_by(F.struct("f1", "messages"), F.col("batch")).alias("v"))
    return latest.select("f0", "v.f1", "v.messages")


def _answer(spark: SparkSession, data_dir: str, job: str, answer, topic: str | None = None,
            bootstrap: str | None = None) -> DataFrame:
    root = work_dir(spark, job)
    jobs.answer_requests(_stream(spark, data_dir, "request_msgs"), answer, f"{root}/answers",
                         f"{root}/rejected", f"{root}/checkpoint", runs=RUNS, topic=topic, bootstrap=bootstrap)
    answers = _read(spark, f"{root}/answers")
    return read_topic(answers) if topic else answers


def _orders(spark: SparkSession, data_dir: str) -> slices.OrderTable:
    return slices.OrderTable(read_table(spark, data_dir, "order_rows"), table_positions(spark, data_dir, "order_rows"))


def request_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main lookup job on the request stream: per accepted message,
    money total and line count per order number over the first N order
    rows; rejected messages are quarantined with a reason, and a restart
    answers every message exactly once."""
    orders = _orders(spark, data_dir)

    def answer(accepted: DataFrame) -> DataFrame:
        return slices.first_n_order_totals(accepted, orders).select(
            *jobs.ID, "request_id", "order_no", "total", "lines")

    return _answer(spark, data_dir, "request_order_totals", answer)


def request_total_replies(spark: SparkSession, data_dir: str, bootstrap: str | None = None) -> DataFrame:
    """The reply job on the request stream: one message per accepted
    request, keyed by request id, carrying the first-N money sum, published
    to the reply topic."""
    orders = _orders(spark, data_dir)

    def answer(accepted: DataFrame) -> DataFrame:
        return _replies(slices.first_n_sums(accepted, orders), "total")

    return _answer(spark, data_dir, "request_total_replies", answer, REPLY_TOPIC, bootstrap)


def _replies(answered: DataFrame, total: str) -> DataFrame:
    """Reply messages keyed by request id carrying (request id, total)."""
    return answered.select(*jobs.ID, F.col("request_id").alias("msg_key"), F.col("request_id").alias("f0"),
                           F.col(total).alias("f1"),
                           TX.json_pair(F.col("request_id"), F.col(total)).alias("msg_value"))


def request_feed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live lookup job on the request stream: each accepted message
    gets the order lines of its feed URL (looked up once per distinct URL
    per batch)."""
    # The feed's answers are a static table: typed once, before the stream
    # starts, instead of once per micro-batch.
    answers = cut_lineage(feed_plans.latest_answers(read_table(spark, data_dir, "feed_responses")))

    def answer(accepted: DataFrame) -> DataFrame:
        urls = accepted.withColumn("url", TX.feed_url(F.col("record_count")))
        return feed_plans.lookup_lines(urls, answers)

    return _answer(spark, data_dir, "request_feed_lookup", answer)


def _feed_reply(spark: SparkSession, data_dir: str):
    """What answers accepted requests with the money sum of their feed lines."""
    answers = cut_lineage(feed_plans.money_per_url(read_table(spark, data_dir, "feed_responses")))

    def answer(accepted: DataFrame) -> DataFrame:
        asked = accepted.withColumn("url", TX.feed_url(F.col("record_count")))
        return _replies(asked.join(answers, "url", "left"), "total")

    return answer


def request_feed_replies(spark: SparkSession, data_dir: str, bootstrap: str | None = None) -> DataFrame:
    """The main lookup job in full: each accepted message is answered with the
    money sum of the order lines that the feed returns for it (NULL when no
    line has money or the call failed), published to the reply topic."""
    return _answer(spark, data_dir, "request_feed_replies", _feed_reply(spark, data_dir), REPLY_TOPIC, bootstrap)


def exactly_once_replies(spark: SparkSession, data_dir: str, through: Callable[[Sender], Sender] = lambda send: send,
                         attempts: int = 5) -> DataFrame:
    """The replies of :func:`request_feed_replies` as a reader of their topic
    ends up with them: each once, with the ``copies`` that the topic holds.

    A batch whose sending fails is sent again as a whole, which repeats what had
    arrived.  Replies name their request message, and the reader drops those it
    has seen.  ``through`` can wrap the sender, for example in one that fails."""
    root = work_dir(spark, "exactly_once_replies")
    topic, answer = f"{root}/topic", _feed_reply(spark, data_dir)
    send, requests = through(folder_sender(topic)), _stream(spark, data_dir, "request_msgs")
    run_until_done(lambda: jobs.answer_requests(requests, answer, f"{root}/answers", f"{root}/rejected", f"{root}/checkpoint",
                                                runs=RUNS, topic=REPLY_TOPIC, send=send), attempts)
    sent = spark.read.parquet(topic)
    jobs.land(once(spark.readStream.schema(sent.schema).parquet(topic)), f"{root}/read", f"{root}/reader", runs=RUNS)
    copies = sent.groupBy(*jobs.ID).agg(F.count(F.lit(1)).alias("copies"))
    return read_topic(_read(spark, f"{root}/read")).join(copies, jobs.ID).select(
        *jobs.ID, "msg_key", "f0", "f1", "msg_value", "copies")


def nested_request_replies(spark: SparkSession, data_dir: str, bootstrap: str | None = None) -> DataFrame:
    """Answer each bundled request on the stream with the money per order number
    of its own list, as a map and as text, published to the reply topic.

    ``f2`` is the time in milliseconds from the start of a reply's micro-batch
    until the reply was made.  Malformed messages, those without a text id and
    those whose list is no list of objects are kept with the reason."""
    root = work_dir(spark, "nested_request_replies")
    clock = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = feed_plans.decode_nested(spread(batch), "arrived").withColumn("row", F.monotonically_increasing_id())
        fault = F.when(F.col("reason") != LN.EMPTY, F.col("reason")).when(F.col("request_id").isNull(), rq.MISSING_ID)
        checked = cut_lineage(decoded.withColumn("reason", fault))
        totals = feed_plans.list_totals(keep_where(checked, F.col("reason").isNull()), "row")
        timed = totals.select(*jobs.ID, F.col("request_id").alias("msg_key"), F.col("request_id").alias("f0"), "totals",
                              TX.map_text(F.col("totals")).alias("f1"),
                              F.greatest(clock - F.unix_millis("arrived"), F.lit(0).cast("long")).alias("f2"))
        replies = timed.withColumn("msg_value", F.to_json(F.struct("f0", "f1", "f2")))
        publish(replies, REPLY_TOPIC, batch_folder(f"{root}/answers", batch_id), bootstrap)
        (keep_where(checked, F.col("reason").isNotNull()).select(*jobs.ID, "msg_value", "reason")
         .write.mode("overwrite").parquet(batch_folder(f"{root}/rejected", batch_id)))

    run_to_end(jobs.arrivals(_stream(spark, data_dir, "nested_request_msgs")), lambda w: w.foreachBatch(write),
               f"{root}/checkpoint", RUNS)
    return read_topic(_read(spark, f"{root}/answers"))


def live_request_lookup(spark: SparkSession, data_dir: str, service: Transport | None = None) -> DataFrame:
    """Call the order feed once for each accepted request as it arrives, and
    keep what it answered at that moment.

    ``service`` makes the calls, for example
    :func:`tidewater.operators.http.pooled_transport`.  Without one the
    recorded responses stand in for the feed as it was when the request was
    sent: the newest recording of the URL that is not younger than the request.
    """
    recorded = None if service else cut_lineage(
        feed_plans.recordings(read_table(spark, data_dir, "feed_responses")))

    def answer(accepted: DataFrame) -> DataFrame:
        asked = accepted.withColumn("url", TX.feed_url(F.col("record_count")))
        if recorded is not None:
            return feed_plans.answers_at(asked, recorded)
        return feed_plans.answers_now(asked.repartition(2 * _slots(spark), *jobs.ID), service)

    return _answer(spark, data_dir, "live_request_lookup", answer)


def order_stream_window_join(spark: SparkSession, data_dir: str, lateness: str = "3650 days") -> DataFrame:
    """Order messages paired with request messages of the same order number and
    10-second window of message time, both read as streams.

    A pair is found if its messages arrive within ``lateness`` of the latest
    message time seen; the default waits for any order of arrival."""
    orders = jobs.order_amounts(_stream(spark, data_dir, "order_msgs"), "msg_ts").drop("money")
    requests = window_plans.string_request_ids(_stream(spark, data_dir, "request_msgs"))
    pairs = jobs.window_join_streams(orders, requests, "f0", "request_id", "msg_ts", "msg_ts", delay=lateness)
    root = work_dir(spark, "order_stream_window_join")
    jobs.land(pairs.select(
        F.col("l_kafka_partition").alias("order_partition"), F.col("l_kafka_offset").alias("order_offset"),
        F.col("r_kafka_partition").alias("request_partition"), F.col("r_kafka_offset").alias("request_offset"),
        "window_start", "window_end", F.col("l_f0").alias("order_no"), F.col("r_request_id").alias("request_id"),
        window_plans.render_pair("l_f0", "r_request_id").alias("line")), f"{root}/out", f"{root}/checkpoint", runs=RUNS)
    return _read(spark, f"{root}/out")


def order_request_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window job: the request topic read as a stream, each micro-batch
    joined to the order rows of the windows it spans (per order number and
    10-second window); pairs are rendered and landed once per batch."""
    prepare(spark)
    orders = read_table(spark, data_dir, "order_rows").select("row_id", "order_no", "created_at")
    messages = jobs.spread_stream(_stream(spark, data_dir, "request_msgs"), _slots(spark))
    requests = window_plans.request_ids(messages)
    root = work_dir(spark, "order_request_window_join")
    jobs.window_join_table(requests, orders, lambda batch, rows: window_plans.render_window_pairs(rows, batch),
                           "msg_ts", "created_at", f"{root}/out", f"{root}/checkpoint", runs=RUNS)
    return _read(spark, f"{root}/out")


def stream_table_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request message on the stream joined to every order row of its
    order number, with no window.  The table is stored by order number before
    the stream starts, and a micro-batch reads only what its requests can match."""
    requests = window_plans.string_request_ids(_stream(spark, data_dir, "request_msgs")).drop("msg_ts")
    root = work_dir(spark, "stream_table_join")
    orders = KeyedTable.write(
        read_table(spark, data_dir, "order_rows").select("row_id", "order_no", "money"),
        "order_no", "row_id", f"{root}/orders")
    jobs.look_up(requests, orders, "request_id", f"{root}/out", f"{root}/checkpoint", runs=RUNS)
    return JN.pairs(_read(spark, f"{root}/out"), "asking", "found").select(*jobs.ID, "request_id", "row_id", "money")


def processing_time_window_join(spark: SparkSession, data_dir: str, size: str = "10 seconds") -> DataFrame:
    """Order rows paired with request messages of the same order number that
    arrive in the same 10-second window, both read as streams.  Rows of a key
    that arrive together are joined and stored as one list.

    What pairs depends on when rows arrive: recorded tables arrive at once."""
    orders = _stream(spark, data_dir, "order_rows").select("row_id", "order_no").where("order_no IS NOT NULL")
    requests = window_plans.string_request_ids(_stream(spark, data_dir, "request_msgs")).drop("msg_ts")
    matches = jobs.arrival_join_streams(JN.gather(orders, ["order_no"], "orders"), JN.gather(requests, ["request_id"], "requests"),
                                        "order_no", "request_id", size)
    root = work_dir(spark, "processing_time_window_join")
    jobs.land(matches.select(
        "l_orders", "r_requests", F.col("l_arrived").alias("order_arrived"), F.col("r_arrived").alias("request_arrived"),
        "window_start", "window_end", F.col("l_order_no").alias("order_no"), F.col("r_request_id").alias("request_id"),
        window_plans.render_pair("l_order_no", "r_request_id").alias("line")), f"{root}/out", f"{root}/checkpoint", runs=RUNS)
    return JN.pairs(_read(spark, f"{root}/out"), "l_orders", "r_requests").select(
        "row_id", *jobs.ID, "order_arrived", "request_arrived", "window_start", "window_end", "order_no", "request_id", "line")

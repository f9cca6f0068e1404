"""Message topics as frames.

All message operators take frames in one layout: ``topic, kafka_partition,
kafka_offset, msg_key, msg_value, msg_ts``.  :func:`from_kafka` maps Spark's
Kafka source onto it and :func:`to_kafka` maps a reply frame onto the Kafka
sink's ``topic, key, value`` columns, so the same jobs run on a live topic,
on files landed from one, and on recorded tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer settings for published replies: wait for every in-sync replica.
KAFKA_WRITE_OPTIONS = {"kafka.acks": "all"}

# Messages that one micro-batch takes from a topic.
TRIGGER_MESSAGES = 100_000_000

# Where jobs publish replies to requests, order rows, and amounts with users.
REPLY_TOPIC = "order.replies"
ORDER_TOPIC = "order.events"
AMOUNT_TOPIC = "order.amounts"


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename the columns of ``spark.readStream.format("kafka")`` output."""
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def read_kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                      starting_offsets: str = "earliest", max_messages: int | None = TRIGGER_MESSAGES,
                      **options: str) -> DataFrame:
    """Subscribe to ``topic``.  ``starting_offsets`` seeds the first run only;
    after that the query's checkpoint decides where to resume.  A micro-batch
    takes up to ``max_messages`` (None: all there are)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_messages:
        reader = reader.option("maxOffsetsPerTrigger", str(max_messages))
    for key, value in options.items():
        reader = reader.option(key, value)
    return from_kafka(reader.load())


def to_kafka(df: DataFrame, topic: str | Column, key: str | Column | None,
             value: str | Column) -> DataFrame:
    """Shape a frame for the Kafka sink: ``topic``, ``key`` (may be NULL) and
    ``value`` as text."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    key_col = (F.lit(None).cast("string") if key is None
               else (F.col(key) if isinstance(key, str) else key))
    value_col = F.col(value) if isinstance(value, str) else value
    return df.select(topic_col.alias("topic"), key_col.alias("key"), value_col.alias("value"))


def write_kafka(df: DataFrame, bootstrap: str, **options: str) -> None:
    """Publish a ``topic, key, value`` frame with all-replica acknowledgement."""
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap)
    for key, value in {**KAFKA_WRITE_OPTIONS, **options}.items():
        writer = writer.option(key, value)
    writer.save()


# Sends a frame of messages: ``topic, key, value`` and the columns that tell where they come from.
Sender = Callable[[DataFrame], None]

# What a reply names its request message by.
SOURCE = ["kafka_partition", "kafka_offset"]


def kafka_sender(bootstrap: str) -> Sender:
    """Sends messages to Kafka.  Headers name the message that each one
    answers, so a reader can tell a repeated reply from another one."""

    def send(messages: DataFrame) -> None:
        named = [F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                 for c in SOURCE if c in messages.columns]
        headers = [F.array(*named).alias("headers")] if named else []
        write_kafka(messages.select("topic", "key", "value", *headers), bootstrap, includeHeaders="true")

    return send


def folder_sender(folder: str) -> Sender:
    """Sends messages to a topic that is a folder of files."""
    return lambda messages: messages.write.mode("append").parquet(folder)


def once(messages: DataFrame) -> DataFrame:
    """A topic's stream without repeated messages.  What has been seen is kept
    in the query's checkpoint, so it also holds after a restart."""
    return messages.dropDuplicates(SOURCE)


def publish(df: DataFrame, topic: str, folder: str, bootstrap: str | None = None,
            send: Sender | None = None) -> DataFrame:
    """Publish the messages of ``df`` (``msg_key, msg_value`` and any columns
    that tell where they come from) to ``topic``, and return them as written.

    They are written to ``folder`` as ``topic, key, value`` and the other
    columns, replacing what an interrupted attempt left there.  With a broker
    (``bootstrap``) or another way to ``send`` them they are then sent from that
    folder, so a repeated attempt sends the same values."""
    named = df.withColumnsRenamed({"msg_key": "key", "msg_value": "value"}).withColumn("topic", F.lit(topic))
    named.write.mode("overwrite").parquet(folder)
    written = df.sparkSession.read.schema(named.schema).parquet(folder)
    send = send or (kafka_sender(bootstrap) if bootstrap else None)
    if send:
        send(written)
    return read_topic(written)


def read_topic(written: DataFrame) -> DataFrame:
    """Messages of a topic folder under their names in the message layout."""
    return written.withColumnsRenamed({"key": "msg_key", "value": "msg_value"}).drop("topic", "batch_id")

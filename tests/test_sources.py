"""Source and sink adapters: Kafka column mapping, declared query results,
range tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tidewater.sources import messages as M
from tidewater.sources.jdbc import declare, run_view_query
from tidewater.schemas import ORDER_AMOUNT
from tidewater.sources.tables import read_table, stream_table


def test_from_kafka_maps_columns(spark):
    # A frame shaped like Spark's Kafka source output, made up for the test.
    df = spark.createDataFrame(
        [("order.requests", 3, 17, b"SO1", b'{"requestId":"SO1"}', dt.datetime(2025, 6, 2))],
        "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    row = M.from_kafka(df).first()
    assert row.asDict() == {"topic": "order.requests", "kafka_partition": 3, "kafka_offset": 17,
                            "msg_key": "SO1", "msg_value": '{"requestId":"SO1"}',
                            "msg_ts": dt.datetime(2025, 6, 2)}


def test_to_kafka_shapes_replies(spark):
    df = spark.createDataFrame([("SO1", '{"f0":"SO1"}')], "k string, v string")
    keyed = M.to_kafka(df, "replies", "k", "v").first()
    unkeyed = M.to_kafka(df, "replies", None, "v").first()
    assert (keyed.topic, keyed.key, keyed.value) == ("replies", "SO1", '{"f0":"SO1"}')
    assert unkeyed.key is None
    assert M.KAFKA_WRITE_OPTIONS == {"kafka.acks": "all"}


def test_declare_binds_by_position(spark):
    df = spark.createDataFrame([("SO1", 1.5)], "a string, b double")
    out = declare(df, ORDER_AMOUNT)
    assert out.columns == ["orderno", "money"] and dict(out.dtypes)["money"] == "float"
    with pytest.raises(ValueError):
        declare(df.select("a"), ORDER_AMOUNT)


def test_view_query(spark):
    df = spark.createDataFrame([(2, "B", 4.0), (1, "A", 1.5)], "row_id long, order_no string, money double")
    got = run_view_query(spark, {"t": df}, "SELECT order_no, money FROM {t} ORDER BY row_id LIMIT 1", ORDER_AMOUNT)
    assert [tuple(r) for r in got.collect()] == [("A", 1.5)]


def test_streams_read_one_file_or_a_folder_of_parts(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "request_msgs")
    folder = tmp_path / "request_msgs.parquet"
    rows.repartition(3).write.parquet(str(folder))

    def run(data_dir):
        query = (stream_table(spark, data_dir, "request_msgs").writeStream.format("parquet")
                 .option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "state"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return spark.read.parquet(str(tmp_path / "out")).count()

    assert run(str(tmp_path)) == rows.count()
    rows.limit(7).coalesce(1).write.mode("append").parquet(str(folder))
    assert run(str(tmp_path)) == rows.count() + 7
    single = (stream_table(spark, sf001, "request_msgs").writeStream.format("memory").queryName("single_file")
              .trigger(availableNow=True).start())
    single.awaitTermination()
    assert spark.table("single_file").count() == rows.count()


def test_split_read_has_equal_ranges_of_clustered_ids(spark):
    import tempfile

    from pyspark.sql import functions as F

    from tidewater.sources.splits import read_split
    folder = f"{tempfile.mkdtemp()}/t"
    # Nine tenths of the ids lie close together; one row has none.
    ids = spark.range(10_000).select(F.when(F.col("id") < 9000, F.col("id")).when(
        F.col("id") > 9000, F.col("id") * 1_000_000).alias("row_id"), F.lit("x").alias("v"))
    ids.coalesce(1).write.parquet(folder)
    read = read_split(spark.read.parquet(folder), "row_id", 8)
    assert sorted(r.row_id or -1 for r in read.collect()) == sorted(r.row_id or -1 for r in ids.collect())
    tasks = read.groupBy(F.spark_partition_id()).agg(F.min("row_id").alias("lo"), F.max("row_id").alias("hi"),
                                                     F.count("*").alias("n")).orderBy("lo").collect()
    assert len(tasks) == 8 and all(a.hi < b.lo for a, b in zip(tasks, tasks[1:]))
    assert max(t.n for t in tasks) < 1300
    assert read_split(spark.read.parquet(folder).limit(0), "row_id", 8).count() == 0


def test_a_backlog_is_taken_in_steps(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "request_msgs")
    rows.repartition(3).write.parquet(str(tmp_path / "request_msgs.parquet"))
    for max_bytes, steps in ((1, 3), (None, 1)):
        sizes = []
        query = (stream_table(spark, str(tmp_path), "request_msgs", max_bytes).writeStream
                 .foreachBatch(lambda batch, _: sizes.append(batch.count()))
                 .option("checkpointLocation", str(tmp_path / f"state{steps}")).trigger(availableNow=True).start())
        query.awaitTermination()
        assert len(sizes) == steps and sum(sizes) == rows.count()

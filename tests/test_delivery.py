"""Replies and polled rows count once, whatever breaks off and runs again."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import messages
from tidewater.plans import feed, streams
from tidewater.sources import polling
from tidewater.sources.tables import read_table
from tidewater.streaming.runner import run_until_done


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_reply_counts_once_though_sending_breaks_off(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    sent = []

    def breaks_twice(send):
        def sender(batch):
            sent.append(batch.count())
            if len(sent) <= 2:
                send(batch.where(F.col("kafka_offset") % (len(sent) + 1) == 0))
                raise ConnectionError("broken off for the test")
            send(batch)
        return sender

    got = streams.exactly_once_replies(spark, data_dir, breaks_twice)
    want = streams.request_feed_replies(spark, data_dir).dropDuplicates(["kafka_partition", "kafka_offset"])
    assert sorted(got.drop("copies").collect(), key=str) == sorted(want.select(got.drop("copies").columns).collect(), key=str)
    if scale != "odd":
        for row in got.collect():
            assert row.copies == 1 + (row.kafka_offset % 2 == 0) + (row.kafka_offset % 3 == 0)


def test_sending_that_always_fails_ends_the_job(spark, sf001):
    def fails(send):
        def sender(batch):
            raise ConnectionError("broken off for the test")
        return sender

    with pytest.raises(Exception, match="broken off"):
        streams.exactly_once_replies(spark, sf001, fails, attempts=2)


def test_new_rows_are_found_once(spark):
    root = tempfile.mkdtemp(prefix="poll-")
    sizes, calls = {1: 3, 2: 3, 3: 10, 4: 12}, []

    def find(number):
        calls.append(number)
        if calls == [1, 2, 3]:
            raise RuntimeError("stopped for the test")
        return spark.range(sizes[number]).withColumnRenamed("id", "row_id")

    def run():
        polling.poll_new_rows(spark, find, "row_id", f"{root}/o", f"{root}/c", 4, interval_seconds=0)

    with pytest.raises(Exception):
        run()
    run()
    assert calls == [1, 2, 3, 3, 4]
    rows = sorted((r.row_id, r.poll_id) for r in polling.read_rounds(spark, f"{root}/o").collect())
    assert rows == [(i, 1 if i < 3 else 3 if i < 10 else 4) for i in range(12)]


def test_run_until_done_passes_other_errors_on():
    with pytest.raises(ZeroDivisionError):
        run_until_done(lambda: 1 / 0, 3)


def test_nested_replies(spark):
    data_dir = tempfile.mkdtemp(prefix="nested-")
    # Made-up requests; the last five are faulty.
    values = [
        '{"requestId":"a","dataList":[{"orderNo":"S2","money":1.5},{"orderNo":"S1"},{"orderNo":"S2","money":"2"},{"money":9}]}',
        '{"requestId":"a"}', '{"requestId":" A ","dataList":null}', '{"requestId":"b","dataList":[]}',
        '{"requestId":"c","dataList":[{"orderNo":"S1","money":4}]}',
        '{"requestId":7}', '{"requestId":"d","dataList":3}', '{"requestId":"d","dataList":[{},1]}', "{bad", None]
    messages(spark, values).write.parquet(f"{data_dir}/nested_request_msgs.parquet")
    got = {r.kafka_offset: r for r in streams.nested_request_replies(spark, data_dir).collect()}
    assert {k: (r.msg_key, r.totals, r.f1) for k, r in got.items()} == {
        0: ("a", {"S1": None, "S2": 3.5}, "{S1=null, S2=3.5}"), 1: ("a", {}, "{}"), 2: (" A ", {}, "{}"),
        3: ("b", {}, "{}"), 4: ("c", {"S1": 4.0}, "{S1=4.0}")}
    for r in got.values():
        assert r.f2 >= 0 and json.loads(r.msg_value) == {"f0": r.f0, "f1": r.f1, "f2": r.f2} and r.f0 == r.msg_key


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_changes_add_up_to_every_answer(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    lines = defaultdict(Counter)
    for r in feed.feed_order_table(spark, data_dir).drop("pos").collect():
        lines[r.response_id][tuple(r)[1:]] += 1
    answers = {(r.url, r.fetched_at, r.response_id) for r in read_table(spark, data_dir, "feed_responses").collect()
               if r.response_id in lines}
    want, last = {}, {}
    for url, _, own in sorted(answers):
        before = last.get(url)
        for line in lines[own] | lines[before]:
            change = lines[own][line] - lines[before][line]
            if change:
                want[(own, before, url, *line)] = change
        last[url] = own
    rows = feed.feed_changes(spark, data_dir).collect()
    got = {tuple(r)[:-1]: r.change for r in rows}
    assert len(got) == len(rows) and got == want and want

"""Requests answered by the order feed on the stream, against plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from tidewater.plans import feed, lookup, streams
from tidewater.sources.tables import read_table

ID = ["kafka_partition", "kafka_offset"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_answers_are_those_of_the_request_time(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = Counter(r.response_id for r in feed.feed_order_table(spark, data_dir).collect())
    made = defaultdict(list)
    for r in read_table(spark, data_dir, "feed_responses").collect():
        made[r.url].append((r.fetched_at, r.response_id, r.status, r.error))
    sent = read_table(spark, data_dir, "request_msgs").select(*ID, "msg_value", "msg_ts")
    urls = lookup.build_request_urls(spark, data_dir)
    times = defaultdict(list)
    for r in sent.collect():
        times[r.kafka_partition, r.kafka_offset].append(r.msg_ts)
    want = []
    for r in urls.collect():
        (at,) = times[r.kafka_partition, r.kafka_offset]
        last = max((m for m in made[r.url] if m[0] <= at), key=lambda m: m[:2], default=None)
        want.append((r.kafka_partition, r.kafka_offset, r.request_id, r.url,
                     *((last[1], last[2], last[3], lines[last[1]]) if last else (None, None, "no response", 0))))
    got = [tuple(r) for r in streams.live_request_lookup(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_every_accepted_request_makes_its_own_call(spark, sf001):
    def service(method, url, headers, body, timeout):
        if url.endswith("recordCount=20"):
            raise OSError("made-up failure")
        return 200, b'[{"order_no": "A", "money": 1}, {"order_no": "B"}]', []

    rows = streams.live_request_lookup(spark, sf001, service=service).collect()
    assert len(rows) == lookup.build_request_urls(spark, sf001).count()
    for r in rows:
        failed = r.url.endswith("recordCount=20")
        assert (r.lines, r.status) == ((0, None) if failed else (2, 200))
        assert (r.error is not None) == failed


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replies_sum_the_returned_lines(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {}
    for r in feed.request_feed_lookup(spark, data_dir).collect():
        key = (r.kafka_partition, r.kafka_offset, r.request_id)
        want.setdefault(key, None)
        if r.money is not None:
            want[key] = (want[key] or 0.0) + r.money
    got = streams.request_feed_replies(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        total = want[r.kafka_partition, r.kafka_offset, r.f0]
        assert r.f1 == (None if total is None else pytest.approx(total, abs=1e-6))
        assert r.msg_key == r.f0 and json.loads(r.msg_value) == {"f0": r.f0, "f1": r.f1}

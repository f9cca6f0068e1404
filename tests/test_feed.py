"""Feed and nested-request jobs against brute-force Python over the tables."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict

import pytest

from tidewater.operators import lines as LN
from tidewater.plans import feed, lookup
from tidewater.sources.tables import read_table

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def strict(text):
    if text is None:
        return None

    def no_constants(_):
        raise ValueError("not JSON")
    try:
        return json.loads(text, parse_constant=no_constants)
    except ValueError:
        return None


def money(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUMBER.match(v):
        return float(v)
    return None


def lines_of(body):
    arr = strict(body)
    if not isinstance(arr, list) or not arr or not all(isinstance(x, dict) for x in arr):
        return None
    return [(i, x.get("order_no") if isinstance(x.get("order_no"), str) else None, money(x.get("money")))
            for i, x in enumerate(arr)]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_feed_order_table(spark, data_dir):
    want = []
    for r in read_table(spark, data_dir, "feed_responses").collect():
        if r.status == 200 and (ls := lines_of(r.body)):
            want += [(r.response_id, p, no, None if m is None else round(m, 2)) for p, no, m in ls]
    got = [(r.response_id, r.pos, r.order_no, None if r.money is None else round(r.money, 2))
           for r in feed.feed_order_table(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _latest(spark, data_dir):
    best = {}
    for r in read_table(spark, data_dir, "feed_responses").collect():
        k = (r.fetched_at, r.response_id)
        if r.url not in best or k > best[r.url][0]:
            best[r.url] = (k, r)
    return {u: v[1] for u, v in best.items()}


def test_request_feed_lookup(spark, data_dir):
    latest = _latest(spark, data_dir)
    acc = [r for r in lookup.validate_requests(spark, data_dir).collect() if r.accepted]
    want = []
    for r in acc:
        url = f"http://feed.example.invalid/kafkaMsg/mysql/getData?recordCount={r.record_count}"
        rec = latest.get(url)
        status = rec.status if rec else None
        error = rec.error if rec else "no response"
        ls = lines_of(rec.body) if rec is not None and rec.status == 200 else None
        if ls:
            want += [(r.kafka_partition, r.kafka_offset, url, status, error, p, no) for p, no, _m in ls]
        else:
            want.append((r.kafka_partition, r.kafka_offset, url, status, error, None, None))
    got = [(r.kafka_partition, r.kafka_offset, r.url, r.status, r.error, r.pos, r.order_no)
           for r in feed.request_feed_lookup(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_totals_per_request(spark, data_dir):
    lines = defaultdict(list)
    for r in feed.request_feed_lookup(spark, data_dir).collect():
        lines[(r.kafka_partition, r.kafka_offset)].append(r)
    got = {(r.kafka_partition, r.kafka_offset): r.totals for r in feed.order_totals_per_request(spark, data_dir).collect()}
    assert set(got) == set(lines)
    for key, rows in lines.items():
        sums = defaultdict(list)
        for r in rows:
            if r.order_no is not None:
                sums[r.order_no].append(r.money)
        want = {k: (sum(v for v in ms if v is not None) if any(v is not None for v in ms) else None)
                for k, ms in sums.items()}
        assert set(got[key]) == set(want)
        for k, v in want.items():
            assert (got[key][k] is None and v is None) or got[key][k] == pytest.approx(v)


def test_reply_map_text(spark, data_dir):
    for r in feed.order_total_replies(spark, data_dir).limit(50).collect():
        assert r.f1.startswith("{") and r.f1.endswith("}") and r.msg_key == r.f0
        assert json.loads(r.msg_value) == {"f0": r.f0, "f1": r.f1}


def test_flatten_nested(spark, data_dir):
    want = []
    for r in read_table(spark, data_dir, "nested_request_msgs").collect():
        obj = strict(r.msg_value)
        if not isinstance(obj, dict):
            continue
        data = obj.get("dataList")
        if not isinstance(data, list) or not data or not all(isinstance(x, dict) for x in data):
            continue
        for i, x in enumerate(data):
            no = x.get("orderNo") if isinstance(x.get("orderNo"), str) else None
            want.append((r.kafka_partition, r.kafka_offset, i, no))
    got = [(r.kafka_partition, r.kafka_offset, r.pos, r.order_no)
           for r in feed.flatten_nested_requests(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    totals = feed.nested_request_totals(spark, data_dir)
    assert totals.groupBy().sum("lines").first()[0] == len(want)


def list_reason(value, present=True):
    """Why a parsed JSON value gives no order lines."""
    if not present:
        return LN.MALFORMED
    if not isinstance(value, list):
        return LN.NOT_ARRAY
    if not value:
        return LN.EMPTY
    return None if all(isinstance(x, dict) for x in value) else LN.NON_OBJECT


def test_rejected_feed_bodies(spark, data_dir):
    want = []
    for r in read_table(spark, data_dir, "feed_responses").where("status = 200").collect():
        value = strict(r.body)
        reason = list_reason(value, value is not None or (r.body or "").strip() == "null")
        if reason:
            want.append((r.response_id, r.body, reason))
    got = [tuple(r) for r in feed.rejected_feed_bodies(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_rejected_nested_requests(spark, data_dir):
    want = []
    for r in read_table(spark, data_dir, "nested_request_msgs").collect():
        obj = strict(r.msg_value)
        if not isinstance(obj, dict):
            want.append((r.kafka_partition, r.kafka_offset, r.msg_value, LN.MALFORMED))
        elif obj.get("dataList") is not None and list_reason(obj["dataList"]) not in (None, LN.EMPTY):
            want.append((r.kafka_partition, r.kafka_offset, r.msg_value, list_reason(obj["dataList"])))
    got = [tuple(r) for r in feed.rejected_nested_requests(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

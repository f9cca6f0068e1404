"""HTTP enrichment with an injected transport: no server or port is used."""

from __future__ import annotations

import os
import urllib.error

from tidewater.operators import http as H
from tidewater.functions import text as TX
import pytest
from pyspark.sql import functions as F


def make_transport():
    """A made-up service for the tests (built in a function so it is shipped
    to the Python workers by value)."""

    def transport(method, url, headers, body, timeout):
        if "fail" in url:
            raise urllib.error.URLError(OSError("connection refused"))
        if "err" in url:
            return 500, b'{"error":"boom"}', [("Content-Type", "application/json")]
        text = f"{method} {url} {body.decode() if body else ''}".strip()
        return 200, text.encode(), [("Set-Cookie", "a=1"), ("Set-Cookie", "b=2")]

    return transport


def test_get_enrichment_keeps_failures_per_row(spark):
    df = spark.createDataFrame([(1, "http://x/ok"), (2, "http://x/fail"), (3, "http://x/err"), (4, None),
                                (5, "http://x/ok")], "id int, url string")
    rows = {r.id: r for r in H.fetch_distinct(df, "url", transport=make_transport(), keep_headers=True).collect()}
    assert rows[1].status == 200 and rows[1].body == "GET http://x/ok" and rows[1].error is None
    assert [h.name for h in rows[1].headers] == ["Set-Cookie", "Set-Cookie"]
    assert rows[2].status is None and rows[2].body is None and "refused" in rows[2].error
    assert rows[3].status == 500 and rows[3].body == '{"error":"boom"}'
    assert rows[4].status is None and rows[5].body == rows[1].body


def test_post_rows_send_bodies(spark):
    df = spark.createDataFrame([(1, "a b&c", 1.5)], "id int, order_no string, money float")
    rows = df.select("id", F.lit("http://x/post").alias("url"), H.form_body(["order_no", "money"]).alias("b"))
    got = H.call_rows(rows, "url", "POST", "b", transport=make_transport()).first()
    assert got.body == "POST http://x/post order_no=a+b%26c&money=1.5"


def test_query_strings(spark):
    df = spark.createDataFrame([({"q": "a b&c"},), ({},), (None,)], "m map<string,string>")
    got = [r.s for r in df.select(TX.query_string(F.col("m")).alias("s")).collect()]
    assert got == ["?q=a+b%26c", "", ""]
    assert spark.range(1).select(TX.feed_url(F.lit(20)).alias("u")).first().u.endswith("getData?recordCount=20")


def test_live_feed_lookup_equals_recorded_lookup(spark, sf001):
    """A transport that answers from the recorded responses gives the same
    lines as the recorded lookup."""
    from tidewater.plans import feed, remote
    from tidewater.sources.tables import read_table

    best = {}
    for r in read_table(spark, sf001, "feed_responses").collect():
        key = (r.fetched_at, r.response_id)
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r.status, r.body)
    answers = {u: (s, b) for u, (_k, s, b) in best.items()}

    def make():
        def transport(method, url, headers, body, timeout):
            if url not in answers:
                raise OSError("no response")
            status, text = answers[url]
            if status is None:
                raise OSError("transport failed")
            return status, (text or "").encode(), []
        return transport

    live = remote.live_feed_lookup(spark, sf001, transport=make())
    recorded = feed.request_feed_lookup(spark, sf001)
    cols = ["kafka_partition", "kafka_offset", "pos", "order_no", "money"]
    ok = recorded.where("status = 200").select(cols)
    assert sorted(live.where("status = 200").select(cols).collect(), key=str) == sorted(ok.collect(), key=str)


def test_map_to_string_sql_function(spark):
    TX.register_sql_functions(spark)
    got = spark.sql("SELECT map_to_string(map('b', 4.0D, 'a', 3.75D)) AS s, map_to_string(map()) AS e").first()
    assert (got.s, got.e) == ("{a=3.75, b=4.0}", "{}")


def test_idempotency_key_header(spark):
    def make():
        def transport(method, url, headers, body, timeout):
            return 200, headers.get("Idempotency-Key", "").encode(), []
        return transport
    df = spark.createDataFrame([(7, "http://x/p")], "row_id long, url string")
    got = H.call_rows(df, "url", "POST", transport=make(), idempotency_key="row_id").first()
    assert got.body == "7"


def test_poll_endpoints_lands_each_round(spark):
    import tempfile
    from tidewater.sources import polling

    def make():
        def transport(method, url, headers, body, timeout):
            return 200, b"[]", []
        return transport

    urls = spark.createDataFrame([("http://x/a",), ("http://x/b",)], "url string")
    root = tempfile.mkdtemp(prefix="poll-")
    polling.poll_endpoints(spark, urls, f"{root}/rounds", f"{root}/c", rounds=2, interval_seconds=1,
                           transport=make())
    got = sorted((r.poll_id, r.url, r.status) for r in polling.read_rounds(spark, f"{root}/rounds").collect())
    assert got == [(1, "http://x/a", 200), (1, "http://x/b", 200), (2, "http://x/a", 200), (2, "http://x/b", 200)]


def test_a_failed_lookup_stops_no_other_row(spark):
    def send(method, url, headers, body, timeout):
        if body == b"0":
            raise urllib.error.URLError(OSError("Name or service not known"))
        return 200, b"got " + body, []

    df = spark.range(100).selectExpr("id", "'http://one.invalid/x' AS url", "cast(id AS string) AS b").coalesce(1)
    rows = H.call_rows(df, "url", "POST", "b", transport=send).collect()
    assert {r.id for r in rows if r.error} == {0}
    assert all(r.body == f"got {r.id}" for r in rows if r.id)


def test_distinct_urls_are_fetched_by_several_tasks(spark):
    def send(method, url, headers, body, timeout):
        return 200, str(os.getpid()).encode(), []

    df = spark.range(200).selectExpr("concat('http://h.invalid/', id) AS url")
    assert H.fetch_distinct(df, "url", transport=send).select("body").distinct().count() >= 2


def test_connections_are_kept_and_replaced_when_closed(monkeypatch):
    """A made-up connection that answers twice, then drops the next call."""
    import http.client

    opened = []

    class Connection:
        def __init__(self, host, timeout):
            self.calls = 0
            opened.append(self)

        def request(self, method, path, body, headers):
            self.calls += 1
            self.path = path
            if self.calls > 2:
                raise http.client.RemoteDisconnected("idle too long")

        def getresponse(self):
            return self

        status = 200

        def read(self):
            return self.path.encode()

        def getheaders(self):
            return []

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPConnection", Connection)
    got = [H.pooled_transport("GET", f"http://kept.invalid/a?n={i}", {}, None, 1.0)[1] for i in range(5)]
    assert got == [f"/a?n={i}".encode() for i in range(5)]
    assert [c.calls for c in opened] == [3, 3, 1]


def test_a_delivery_cut_short_sends_only_the_rest(spark, monkeypatch):
    """The job is stopped after some calls; each task notes ten at a time."""
    import tempfile
    root = tempfile.mkdtemp(prefix="sent-")

    def recording(log, dies_at=None):
        def send(method, url, headers, body, timeout):
            if dies_at and headers["Idempotency-Key"] == dies_at:
                # Not an Exception, which the row would record.
                raise SystemExit("the worker dies")
            with open(f"{root}/{log}", "a") as out:
                out.write(headers["Idempotency-Key"] + "\n")
            return 201, b"ok " + body, []
        return send

    def calls(log):
        with open(f"{root}/{log}") as lines:
            return lines.read().split()

    monkeypatch.setattr(H, "CALLS_PER_NOTE", 10)
    monkeypatch.setattr(H, "DELIVERY_PARTS", 4)
    rows = spark.range(400).selectExpr("id", "cast(id AS string) AS call", "'http://x.invalid/' AS url", "concat('b', id) AS text")
    with pytest.raises(Exception):
        H.deliver_rows(rows, "call", "url", f"{root}/ledger", body="text", transport=recording("first", "200"), at_once=1)
    sent = H.deliver_rows(rows, "call", "url", f"{root}/ledger", body="text", transport=recording("second"), at_once=1)
    assert sorted(map(tuple, sent.select("id", "status", "body", "error").collect())) == [
        (i, 201, f"ok b{i}", None) for i in range(400)]
    first, second = calls("first"), calls("second")
    assert set(first) | set(second) == {str(i) for i in range(400)} and len(second) == len(set(second)) < 400
    # Only calls that were open, or not noted yet, are repeated.
    assert len(set(first) & set(second)) < 4 * 10
    again = H.deliver_rows(rows, "call", "url", f"{root}/ledger", body="text", transport=recording("third"))
    assert again.count() == 400 and not os.path.exists(f"{root}/third")


def test_only_calls_that_wait_are_sent_by_several_threads():
    import threading
    import time
    from concurrent.futures import ThreadPoolExecutor

    def refused(row):
        return row, threading.get_ident()

    def slow(row):
        time.sleep(0.03)
        return refused(row)

    with ThreadPoolExecutor(4) as pool:
        for send, threads in ((refused, 1), (slow, 4)):
            got = H.send_all(pool, 4, send, list(range(100)))
            assert [row for row, _ in got] == list(range(100))
            assert len({thread for _, thread in got}) == threads

"""Endpoints polled as a stream, with made-up answers in place of a service."""

from __future__ import annotations

import tempfile
import time

import pytest

from tidewater.sources.endpoints import RoundReader, endpoint_stream
from tidewater.streaming.runner import batch_folder, console, start

URLS = [f"http://feed.example.invalid/{i}" for i in range(11)]


def answering():
    def transport(method, url, headers, body, timeout):
        if url.endswith("/3"):
            raise OSError("no route")
        return 200, f"{method} {url}".encode(), []
    return transport


def _wait(until, seconds=60):
    end = time.monotonic() + seconds
    while not until():
        assert time.monotonic() < end
        time.sleep(0.1)


def test_rounds_keep_their_numbers_over_a_restart(spark):
    root = tempfile.mkdtemp(prefix="polls-")
    seen = []

    def write(batch, batch_id):
        batch = batch.persist()
        seen.append((batch_id, {r.poll_id for r in batch.collect()}))
        if len(seen) == 2:
            raise RuntimeError("the job stops in the middle of a round")
        batch.write.mode("overwrite").parquet(batch_folder(f"{root}/out", batch_id))

    def run():
        return start(endpoint_stream(spark, URLS, 1, answering()), lambda w: w.foreachBatch(write), f"{root}/c",
                     until_caught_up=False)

    with pytest.raises(Exception):
        run().awaitTermination(60)
    time.sleep(2)
    query = run()
    _wait(lambda: len(seen) >= 5 or query.exception())
    query.stop()
    # The round that was cut short runs again under its own number, and later ones follow it.
    assert seen[1] == seen[2]
    numbers = [max(polls) for _, polls in seen[:1] + seen[2:]]
    assert all(len(polls) == 1 for _, polls in seen) and numbers == sorted(set(numbers))
    rows = spark.read.parquet(batch_folder(f"{root}/out", 0)).collect()
    assert sorted(r.url for r in rows) == sorted(URLS)
    for r in rows:
        failed = r.url.endswith("/3")
        assert (r.status, r.body, r.error) == ((None, None, "OSError: no route") if failed else (200, f"GET {r.url}", None))


def test_a_round_is_polled_once_per_interval():
    now = [100.0]
    reader = RoundReader(URLS, 10, answering(), lambda: now[0])
    first = reader.initialOffset()
    second = reader.latestOffset()
    assert sorted(u for p in reader.partitions(first, second) for u in p.urls) == sorted(URLS)
    now[0] = 109.9
    assert reader.latestOffset() == second and reader.partitions(second, second) == []
    now[0] = 145.0
    late = reader.partitions(second, reader.latestOffset())
    assert {p.poll_id for p in late} == {14} and sum(len(p.urls) for p in late) == len(URLS)


def test_the_console_takes_a_stream(spark, capfd):
    root = tempfile.mkdtemp(prefix="console-")
    spark.createDataFrame([("shown on the console",)], "word string").write.parquet(f"{root}/in")
    query = start(spark.readStream.schema("word string").parquet(f"{root}/in"), console, f"{root}/c")
    query.awaitTermination(60)
    assert query.exception() is None and query.lastProgress["numInputRows"] == 1

"""Web endpoints as a stream: all of them are called once per interval.

The offset of the stream is the number of the polling round: the intervals
since 1970.  It needs no state of its own, so a restarted query continues with
the round that is due, and a batch that runs again keeps its number.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidewater.operators.http import CALLS_PER_TASK, DEFAULT_TIMEOUT, Transport, call_once, pooled_transport
from tidewater.session import prepare
from tidewater.sources.polling import POLL_INTERVAL_SECONDS


class Calls(InputPartition):
    """URLs that one task calls in a round."""

    def __init__(self, poll_id: int, urls: list[str]) -> None:
        self.poll_id, self.urls = poll_id, urls


class RoundReader(DataSourceStreamReader):
    """Plans one round at a time, of tasks with as many URLs as they call at once."""

    def __init__(self, urls: list[str], interval_seconds: float, transport: Transport, clock: Callable[[], float]) -> None:
        self.urls, self.interval, self.transport, self.clock = urls, interval_seconds, transport, clock

    def initialOffset(self) -> dict:
        return {"round": self.latestOffset()["round"] - 1}

    def latestOffset(self) -> dict:
        return {"round": int(self.clock() // self.interval)}

    def partitions(self, start: dict, end: dict) -> list[Calls]:
        # Rounds that fell due while the query was busy or stopped cannot be made up for.
        due = self.urls if end["round"] > start["round"] else []
        return [Calls(end["round"], due[i:i + CALLS_PER_TASK]) for i in range(0, len(due), CALLS_PER_TASK)]

    def read(self, partition: Calls) -> Iterator[tuple]:
        with ThreadPoolExecutor(CALLS_PER_TASK) as pool:
            answers = pool.map(lambda url: call_once(self.transport, DEFAULT_TIMEOUT, "GET", url, {}, None, "utf-8"),
                               partition.urls)
            for url, (status, body, error, _) in zip(partition.urls, answers):
                yield partition.poll_id, url, status, body, error


def endpoint_stream(spark: SparkSession, urls: list[str], interval_seconds: float = POLL_INTERVAL_SECONDS,
                    transport: Transport | None = None, clock: Callable[[], float] = time.time) -> DataFrame:
    """A stream of what ``urls`` answer: ``poll_id, url, status, body, error``,
    one row per URL and round.

    A round is polled when its interval begins, or as soon as the query is free.
    A call that fails has ``status`` NULL and the reason in ``error``.  A batch
    that runs again calls again, and its rows replace the earlier ones in sinks
    that write one folder per batch."""
    prepare(spark)

    class EndpointPolls(DataSource):
        @classmethod
        def name(cls) -> str:
            return "endpoint_polls"

        def schema(self) -> str:
            return "poll_id long, url string, status int, body string, error string"

        def streamReader(self, schema) -> RoundReader:
            return RoundReader(urls, interval_seconds, transport or pooled_transport, clock)

    spark.dataSource.register(EndpointPolls)
    return spark.readStream.format("endpoint_polls").load()

"""Enrich rows with HTTP responses, and deliver rows as HTTP requests.

Calls run on the executors in ``mapInPandas``: each task sends its rows over
a few threads if calls wait, so the number of partitions and :data:`CALLS_PER_TASK` bound
the number of concurrent connections.  A transport failure never fails the
job: the row gets ``status`` NULL and the failure text in ``error``; an
HTTP error status keeps its body.

The transport is a picklable callable, so another client (or a recorded
service) can be passed in.
"""

from __future__ import annotations

import http.client
import itertools
import threading
import time
import uuid
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.schemas import HEADER

# (method, url, headers, body, timeout) -> (status, body bytes, headers)
Transport = Callable[[str, str, dict, bytes | None, float], tuple[int, bytes, list[tuple[str, str]]]]

RESPONSE_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("headers", T.ArrayType(HEADER)),
]

# Seconds to wait for a response.
DEFAULT_TIMEOUT = 60.0

# Calls that one task has open at a time, and those that one executor may have
# with all its tasks.
CALLS_PER_TASK = 8
CALLS_PER_EXECUTOR = 80

# Seconds after which the other threads of a task look whether its calls wait.
LOOK_EVERY = 0.05

# Answers that point to another address.
REDIRECTS = {301, 302, 303, 307, 308}


def urllib_transport(method: str, url: str, headers: dict, body: bytes | None,
                     timeout: float) -> tuple[int, bytes, list[tuple[str, str]]]:
    """Plain ``urllib`` client; certificates are verified."""
    req = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read(), list(resp.headers.items())
    except urllib.error.HTTPError as err:
        return err.code, err.read() or b"", list(err.headers.items()) if err.headers else []


_OPEN = threading.local()


def pooled_transport(method: str, url: str, headers: dict, body: bytes | None,
                     timeout: float) -> tuple[int, bytes, list[tuple[str, str]]]:
    """As :func:`urllib_transport`, over connections that each thread keeps
    open per host.  A call is repeated once, on a new connection, if the
    server had closed an idle one."""
    parts = urllib.parse.urlsplit(url)
    pool = _OPEN.__dict__
    host = f"{parts.scheme}://{parts.netloc}"
    kept = pool.pop(host, None)
    kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
    path = urllib.parse.urlunsplit(("", "", parts.path or "/", parts.query, ""))
    for conn in (kept, None) if kept else (None,):
        conn = conn or kind(parts.netloc, timeout=timeout)
        try:
            conn.request(method, path, body, headers)
            reply = conn.getresponse()
            raw = reply.read()
        except (http.client.RemoteDisconnected, ConnectionError):
            conn.close()
            if conn is not kept:
                raise
            continue
        except Exception:
            conn.close()
            raise
        pool[host] = conn
        if method == "GET" and reply.status in REDIRECTS:
            return urllib_transport(method, url, headers, body, timeout)
        return reply.status, raw, reply.getheaders()


def call_once(transport: Transport, timeout: float, method: str, url: str | None, headers: dict,
          body: bytes | None, charset: str):
    """Send one row; whatever fails is recorded in the row's ``error``."""
    if url is None:
        return None, None, "no url", None
    try:
        status, raw, hdrs = transport(method, url, headers, body, timeout)
        return (int(status), raw.decode(charset, errors="replace"), None,
                [{"name": k, "value": v} for k, v in hdrs])
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}", None


def _at_once(spark: SparkSession) -> int:
    """Calls that a task may have open."""
    sc = spark.sparkContext
    tasks = int(sc.getConf().get("spark.executor.cores", str(sc.defaultParallelism)))
    return max(1, min(CALLS_PER_TASK, CALLS_PER_EXECUTOR // tasks))


def send_all(pool: ThreadPoolExecutor, at_once: int, send: Callable, rows: list) -> list:
    """The answers of ``send`` to all ``rows``, in their order.

    The calling thread starts alone.  If it spends over a quarter of its time
    waiting, threads of ``pool`` join in, until ``at_once`` calls are open.  Calls
    that hardly wait, such as those refused at once, would only hinder each other."""
    answers = [None] * len(rows)
    taken, done, busy = itertools.count(), threading.Event(), [time.thread_time()]

    def work(clock):
        while (at := next(taken)) < len(rows):
            answers[at] = send(rows[at])
            clock[0] = time.thread_time()

    def join_in():
        before = busy[0]
        while not done.wait(LOOK_EVERY):
            if busy[0] - before < 0.75 * LOOK_EVERY:
                return work([0.0])
            before = busy[0]

    others = [pool.submit(join_in) for _ in range(at_once - 1)]
    try:
        work(busy)
    finally:
        done.set()
    for other in others:
        other.result()
    return answers


def call_rows(df: DataFrame, url: str, method: str = "GET", body: str | None = None,
              headers: dict[str, str] | None = None, charset: str = "utf-8",
              transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
              keep_headers: bool = False, idempotency_key: str | None = None) -> DataFrame:
    """One HTTP call per row: ``url`` and optional ``body`` are column
    names.  Adds ``status``, ``body`` (response text), ``error`` and, with
    ``keep_headers``, the response ``headers`` (names may repeat).

    A task that is retried calls again; with ``idempotency_key`` (a column
    name) each request carries that row's value in an ``Idempotency-Key``
    header so the receiver can drop repeats."""
    send = transport or pooled_transport
    fixed = dict(headers or {})
    in_cols = df.columns
    fields = [f for f in RESPONSE_FIELDS if keep_headers or f.name != "headers"]
    out_cols = [c for c in in_cols if c not in {f.name for f in fields}]
    schema = T.StructType([df.schema[c] for c in out_cols] + fields)
    at_once = _at_once(df.sparkSession)
    body_col = body
    key_col = idempotency_key

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def send_row(row):
            u, b, k = row
            payload = b.encode(charset) if isinstance(b, str) else None
            row_headers = fixed if k is None else {**fixed, "Idempotency-Key": str(k)}
            return call_once(send, timeout, method, u, row_headers, payload, charset)

        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                bodies = pdf[body_col] if body_col else [None] * len(pdf)
                keys = pdf[key_col] if key_col else [None] * len(pdf)
                results = send_all(pool, at_once, send_row, list(zip(pdf[url], bodies, keys)))
                out = pdf[out_cols].copy()
                out["status"] = pd.array([r[0] for r in results], dtype="Int32")
                out["body"] = [r[1] for r in results]
                out["error"] = [r[2] for r in results]
                if keep_headers:
                    out["headers"] = [r[3] for r in results]
                yield out

    return df.mapInPandas(run, schema)


# Rows that a delivery is dealt into by their call id, and calls noted in one file.
DELIVERY_PARTS = 64
CALLS_PER_NOTE = 256
_NOTE = T.StructType([T.StructField("call_id", T.StringType()), *RESPONSE_FIELDS[:3]])


def deliver_rows(df: DataFrame, call_id: str, url: str, ledger: str, method: str = "POST", body: str | None = None,
                 headers: dict[str, str] | None = None, charset: str = "utf-8", transport: Transport | None = None,
                 timeout: float = DEFAULT_TIMEOUT, at_once: int | None = None) -> DataFrame:
    """Send each row once, also if the delivery is cut short and started again.

    ``ledger`` is a shared folder that belongs to this delivery.  Tasks note
    answers there as they come.  A task that runs again, in this job or in a later
    one, reads the notes of its rows first and sends only the others, so at most
    the calls after its last note (``CALLS_PER_NOTE``) are repeated.  Requests also
    carry ``call_id`` (a text column, unique) as ``Idempotency-Key``.  A call that
    failed is noted with its ``error`` and not repeated.

    Returns the rows with ``status``, ``body`` and ``error``."""
    send, fixed = transport or pooled_transport, dict(headers or {})
    at_once = at_once or _at_once(df.sparkSession)
    store, root = fs.FileSystem.from_uri(ledger)
    store.create_dir(root)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(ledger)
        part = f"{TaskContext.get().partitionId():05d}-"
        notes = [f.path for f in store.get_file_info(fs.FileSelector(root)) if f.base_name.startswith(part)]
        done = {i for path in notes for i in pq.read_table(path, filesystem=store, columns=["call_id"])[0].to_pylist()}

        def send_row(row):
            own_id, own_url, own_body = row
            payload = own_body.encode(charset) if isinstance(own_body, str) else None
            return own_id, *call_once(send, timeout, method, own_url, {**fixed, "Idempotency-Key": own_id}, payload, charset)[:3]

        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                rest = pdf[~pdf["call_id"].isin(done)]
                for at in range(0, len(rest), CALLS_PER_NOTE):
                    answers = pool.map(send_row, rest[at:at + CALLS_PER_NOTE].itertuples(index=False))
                    columns = [pa.array(c, t) for c, t in zip(zip(*answers), (pa.string(), pa.int32(), pa.string(), pa.string()))]
                    # Under a hidden name until it is whole.
                    name = f"{part}{uuid.uuid4().hex}.parquet"
                    with store.open_output_stream(f"{root}/.{name}") as out:
                        pq.write_table(pa.table(columns, _NOTE.names), out)
                    store.move(f"{root}/.{name}", f"{root}/{name}")
            yield pd.DataFrame({"calls": [len(done)]})

    calls = df.select(F.col(call_id).alias("call_id"), F.col(url), F.col(body) if body else F.lit(None).cast("string"))
    calls.repartition(DELIVERY_PARTS, "call_id").mapInPandas(run, "calls long").agg(F.count("calls")).collect()
    noted = df.sparkSession.read.schema(_NOTE).parquet(ledger)
    # A task may have run twice at a time.
    answers = noted.groupBy(F.col("call_id").alias("_id")).agg(F.first(F.struct(*_NOTE.names[1:])).alias("_answer"))
    kept = df.drop(*_NOTE.names[1:])
    return kept.join(answers, F.col(call_id) == F.col("_id"), "left").select(*kept.columns, "_answer.*")


def fetch_distinct(df: DataFrame, url: str, headers: dict[str, str] | None = None,
                   charset: str = "utf-8", transport: Transport | None = None,
                   timeout: float = DEFAULT_TIMEOUT, keep_headers: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """GET each distinct URL of ``df`` once and join the responses back to
    every row with that URL.  The URLs are spread over ``partitions`` tasks, by
    default twice as many as run at a time."""
    urls = df.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    # Dealt by a hash of their own: by the URL itself, the partitions of distinct()
    # would serve, and those are merged when the URLs are small.
    urls = urls.repartition(partitions or 2 * df.sparkSession.sparkContext.defaultParallelism, F.xxhash64("_url"))
    answers = call_rows(urls, "_url", "GET", None, headers, charset, transport, timeout, keep_headers)
    return df.join(answers, F.col(url) == F.col("_url"), "left").drop("_url")


def form_body(fields: list[str]) -> Column:
    """Row fields as a form-encoded body ``k=v&k=v`` (NULL written empty)."""
    pairs = [F.concat(F.lit(f"{f}="), F.url_encode(F.coalesce(F.col(f).cast("string"), F.lit(""))))
             for f in fields]
    return F.concat_ws("&", *pairs)


def json_body(fields: list[str]) -> Column:
    """Row fields as a JSON object body (NULL fields left out)."""
    return F.to_json(F.struct(*fields))

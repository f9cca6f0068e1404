"""Removal of repeated substrings across a corpus, by refining suffix buckets.

A suffix is first put in the bucket of its leading bytes.  Buckets are then
refined by the bucket identifiers found at later offsets of the same text,
which doubles the compared length without reading those bytes again.
Identifiers are hashes of the bytes they stand for, so every task computes
the same ones for its own texts and no table of them is exchanged.

Not every suffix is kept: of all bucket identifiers inside a stretch of
``length`` bytes the smallest one is its anchor.  Equal stretches have equal
anchors at equal places, so comparing anchors finds every repeat with about
one row per 35 bytes of text.  Stretches that share an anchor form a run,
and runs are compared whole; only runs that share their anchor's bucket but
differ elsewhere are refined to single stretches.

A common sentence has other neighbours in each document, and so one run each
in a single bucket.  Tasks that see several runs of a bucket therefore deal
them by run, and send the bucket a mark that tells of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land

LENGTH = 100
# Bytes of an initial bucket, built up from 8-byte words by doubling.
LEAD = 48
# Texts are scanned in pieces of this many stretches (a power of two).
PIECE = 1 << 19
# Rows of one map task that are combined before they are sent.
COMBINE = 1 << 21
# Added to the count of a run whose bucket is known to hold other runs.  Alone it is a mark for that bucket.
SHARED = 1 << 10

_ROW = np.dtype([("bucket", "<i8"), ("run", "<i8"), ("doc", "<i8"), ("start", "<i8"), ("count", "<i8")])
_ROW_SQL = "bucket long, run long, doc long, start long, count long"
_SPAN_SQL = "doc long, start long, end long"


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of two adjoining parts from the identifiers of each."""
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


def bucket_ids(data: bytes) -> np.ndarray:
    """Identifier of the ``LEAD`` bytes that follow each offset."""
    ids = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    size = 8
    while size < LEAD:
        step = min(size, LEAD - size)
        ids = _mix(ids[:-step], ids[step:])
        size += step
    return ids


def stretch_ids(ids: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Identifier of the ``length`` bytes at each offset in ``at``, refined
    from the buckets at later offsets."""
    refined = ids[at]
    for offset in [*range(LEAD, length - LEAD, LEAD), length - LEAD]:
        refined = _mix(refined, ids[at + offset])
    return refined


def anchored_runs(data: bytes, doc: int, length: int = LENGTH) -> list[np.ndarray]:
    """Runs of stretches of one text that share an anchor."""
    out = []
    width = length - LEAD + 1
    for base in range(0, len(data) - length + 1, PIECE):
        ids = bucket_ids(data[base:base + PIECE + length - 1])
        # The offset fills the low bits, so the smallest value also says where it is.
        low = np.uint64(2 * PIECE - 1)
        least = (ids & ~low) | np.arange(len(ids), dtype=np.uint64)
        span = 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[:span - width], least[width - span:])
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(anchor)) - 1
        rows = np.empty(len(first), _ROW)
        rows["bucket"] = ids[anchor[first]].view(np.int64)
        place = ((anchor[first] - first) << 8 | (last - first)).astype(np.uint64)
        rows["run"] = _mix(_mix(stretch_ids(ids, first, length), stretch_ids(ids, last, length)),
                           place).view(np.int64)
        rows["doc"], rows["start"], rows["count"] = doc, first + base, last - first + 1
        out.append(rows)
    return out


def single_stretches(data: bytes, doc: int, runs: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """The stretches of the given runs (start and count in a row), one by one."""
    out = []
    for base in range(0, len(data), PIECE):
        start, count = runs[(runs[:, 0] >= base) & (runs[:, 0] < base + PIECE)].T
        if not len(start):
            continue
        ids = bucket_ids(data[base:base + PIECE + 256 + length])
        at = np.repeat(start - base - np.cumsum(count) + count, count) + np.arange(count.sum())
        rows = np.empty(len(at), _ROW)
        refined = stretch_ids(ids, at, length)
        rows["bucket"] = refined.view(np.int64)
        rows["run"] = _mix(refined, ids[at + length // 2 - LEAD // 2]).view(np.int64)
        rows["doc"], rows["start"], rows["count"] = doc, at + base, 1
        out.append(rows)
    return out


def _same(rows: np.ndarray) -> np.ndarray:
    """True where a row has the bucket and run of the row before it."""
    same = np.zeros(len(rows), bool)
    same[1:] = (rows["bucket"][1:] == rows["bucket"][:-1]) & (rows["run"][1:] == rows["run"][:-1])
    return same


def _batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[c])) for c in _ROW.names],
                                      list(_ROW.names))


def _dealt_by_run(rows: np.ndarray) -> np.ndarray:
    """Give sorted rows whose bucket holds several runs a bucket per run, and
    leave one mark in the bucket that they had."""
    fresh = np.ones(len(rows), bool)
    fresh[1:] = rows["bucket"][1:] != rows["bucket"][:-1]
    bucket = np.cumsum(fresh) - 1
    several = np.bincount(bucket, ~_same(rows)) > 1
    marks = np.zeros(several.sum(), _ROW)
    marks["bucket"], marks["count"] = rows["bucket"][fresh][several], SHARED
    among = several[bucket]
    rows["bucket"][among] = _mix(rows["bucket"][among].view(np.uint64), rows["run"][among].view(np.uint64)).view(np.int64)
    rows["count"][among] += SHARED
    return np.concatenate([rows, marks])


def _combined(parts):
    """Map-side combine.  Of equal runs only the first can be new to the
    corpus; the others go on as known repeats, which have a negative count
    and are keyed by their own place, so that no key gathers them."""
    def flush(parts):
        rows = np.concatenate(parts)
        rows = rows[np.lexsort((rows["start"], rows["doc"], rows["run"], rows["bucket"]))]
        again = _same(rows)
        again[1:] &= (rows["doc"][1:] != rows["doc"][:-1]) | (rows["start"][1:] != rows["start"][:-1])
        known = rows[again]
        known["bucket"] = _mix(known["doc"].view(np.uint64), known["start"].view(np.uint64)).view(np.int64)
        known["count"] *= -1
        rows = np.concatenate([known, _dealt_by_run(rows[~again])])
        return [_batch(rows[i:i + 65536]) for i in range(0, len(rows), 65536)]

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= COMBINE:
            yield from flush(held)
            held, size = [], 0
    if held:
        yield from flush(held)


def _settle(length: int):
    """Stream rows sorted by bucket, run and place.  Repeats of an earlier run
    come out as removed spans (``count`` 0, ``run`` their end).  First runs come
    out with their own count if their bucket holds another run."""

    def run(batches):
        last = np.zeros(0, _ROW)       # the last row seen, which may open the next batch's run
        first = np.zeros(0, _ROW)      # a bucket's first run, until it is known whether there is another
        for batch in batches:
            rows = np.empty(batch.num_rows, _ROW)
            for i, name in enumerate(_ROW.names):
                rows[name] = batch[i].to_numpy()
            known = rows[rows["count"] < 0]
            rows = rows[rows["count"] > 0]
            joined = np.concatenate([last, rows])
            # The place that a run was first seen at carries over to the next batch.
            again = _same(joined)[len(last):]
            heads = rows[~again]
            spans = np.concatenate([known, rows[again & (rows["count"] != SHARED)]])
            spans["run"] = spans["start"] + np.abs(spans["count"]) % SHARED + length - 1
            spans["count"] = 0
            if len(rows):
                last = rows[-1:]
            open_runs = np.concatenate([first, heads])
            fresh = np.ones(len(open_runs), bool)
            fresh[1:] = open_runs["bucket"][1:] != open_runs["bucket"][:-1]
            shared = ~fresh | (open_runs["count"] >= SHARED)
            shared[:-1] |= ~fresh[1:]
            # ``first`` holds the open bucket's last head; a mark in count tells that it went out already.
            sent = np.zeros(len(open_runs), bool)
            if len(first):
                sent[0] = first["start"][0] < 0
            out = open_runs[shared & ~sent & (open_runs["count"] != SHARED)]
            out["count"] %= SHARED
            if len(open_runs):
                first = open_runs[-1:].copy()
                if shared[-1]:
                    first["start"] = -1
            yield _batch(np.concatenate([spans, out]))

    return run


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """Bring equal runs together and settle which of them are repeats."""
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    return land(rows.repartition(parts, "bucket").sortWithinPartitions("bucket", "run", "doc", "start")
                .mapInArrow(_settle(length), _ROW_SQL), "substrings")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans ``doc, start, end`` (bytes) covered by strings of ``length``
    bytes that also start earlier in the corpus.  Spans may overlap.

    ``docs`` holds ``doc`` (long) and ``data`` (binary).
    """

    def runs(batches):
        return _combined(part for batch in batches for doc, data in zip(batch[0].to_pylist(), batch[1])
                         if data.is_valid and len(data.as_buffer()) >= length
                         for part in anchored_runs(data.as_py(), doc, length))

    def stretches(batches):
        for batch in batches:
            ends = np.asarray(batch[2].offsets) - batch[2].offsets[0].as_py()
            table = np.column_stack([c.to_numpy() for c in batch[2].flatten().flatten()])
            for i, doc in enumerate(batch[0].to_pylist()):
                yield from single_stretches(batch[1][i].as_py(), doc, table[ends[i]:ends[i + 1]], length)

    whole = _compare(docs.mapInArrow(runs, _ROW_SQL), length)
    unsettled = (whole.where("count > 0").groupBy("doc")
                 .agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    single = _compare(docs.join(unsettled, "doc").select("doc", "data", "runs")
                      .mapInArrow(lambda batches: _combined(stretches(batches)), _ROW_SQL), length)
    return whole.union(single).where("count = 0").select("doc", "start", F.col("run").alias("end"))


def _cut(data: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """The bytes outside ``spans``, how many were cut, and in how many runs."""
    kept, at, runs = [], 0, 0
    end = -1
    for span in sorted((s["start"], s["end"]) for s in spans):
        if span[0] > end:
            if end >= 0:
                at = end
            kept.append(data[at:span[0]])
            runs += 1
        end = max(end, span[1])
    kept.append(data[max(end, 0):])
    left = b"".join(kept)
    return left, len(data) - len(left), runs


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts
    earlier: in a document with a smaller id, or sooner in the same one.

    Texts are compared as UTF-8 bytes and matches never cross documents; all
    strings are judged on the input.  Returns ``doc_id, kept (binary), n_bytes,
    n_removed, n_spans, kept_sha256`` for every row.  Null texts count as
    empty, and rows that share an id lose each other's spans.  An empty table
    gives an empty result; other columns are ignored.  ``length`` is from 64
    to 255.
    """
    if not 64 <= length <= 255:
        raise ValueError("length must be from 64 to 255 bytes")
    begin(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data"))
    spans = (repeated_spans(docs, length).groupBy("doc")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        for batch in batches:
            out = [_cut(d, s or []) for d, s in zip(batch[1].to_pylist(), batch[2].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([k for k, _, _ in out], pa.binary()),
                 pa.array([len(k) + n for k, n, _ in out], pa.int64()),
                 pa.array([n for _, n, _ in out], pa.int64()), pa.array([r for _, _, r in out], pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k, _, _ in out], pa.string())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.join(spans, "doc", "left").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string")

"""Removal of passages that occur in an earlier document, found window by window.

Most windows of a corpus occur once, so counting all of them exactly would
mostly sort rows that nobody needs.  A count-min sketch of all windows comes
first.  It overestimates counts but never misses a repeat, and a second pass
groups exactly the windows that it takes for repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.sketch import frequent_cells, gathered, in_cells
from tidewater.llm.storage import begin
from tidewater.llm.words import Words, mix, parts

WINDOW = 13
# Cells of the sketch; one bit of each is sent to all tasks.
CELLS = 1 << 29


def window_hashes(words: Words, size: int, salt: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words of one row."""
    own, length = words.hashes(salt), 1
    while length < size:
        step = min(length, size - length)
        own = mix(own[:-step], own[step:])
        length += step
    at = np.flatnonzero(words.doc[:len(own)] == words.doc[size - 1:]) if len(own) else np.zeros(0, np.int64)
    return at, own[at]


def _combined(rows: np.ndarray) -> pa.RecordBatch:
    """Map-side combine of windows ``h1, h2, doc, row, start``.

    Of equal windows, those of the first document stay open, once.  Later
    documents are known to repeat it: they come out as spans of words, ``row,
    start, doc, end``, so that no key gathers them."""
    rows = rows[:, np.lexsort(rows[2::-1])]
    window = np.cumsum((np.diff(rows[:2], axis=1, prepend=~rows[:2, :1]) != 0).any(axis=0)) - 1
    first = np.flatnonzero(np.diff(window, prepend=-1))
    known = rows[2] != rows[2, first][window]
    _, _, doc, row, start = rows[:, known]
    order = np.lexsort((start, row))
    doc, row, start = doc[order], row[order], start[order]
    # Windows that follow each other make one span.
    edge = np.flatnonzero((np.diff(row, prepend=~row[:1]) != 0) | (np.diff(start, prepend=-2) != 1))
    last = np.append(edge[1:], len(start))[:len(edge)] - 1
    columns = [np.concatenate(pair) for pair in (
        (rows[0, first], row[edge]), (rows[1, first], start[edge]), (rows[2, first], doc[edge]))]
    end = np.concatenate([np.full(len(first), -1), start[last]])
    return pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[1].astype(np.int32)), pa.array(columns[2]),
                                       pa.array(end.astype(np.int32), mask=end < 0)], ["h1", "h2", "doc", "end"])


def repeated_windows(texts: DataFrame, size: int = WINDOW, cells: int = CELLS) -> DataFrame:
    """Per document, its windows that also start in a document with a smaller
    id: some as hashes (``windows``), others as ``spans`` of their first words,
    ``row, start, end``.  ``texts`` holds ``doc, row, data``."""
    sketch = texts.sparkSession.sparkContext.broadcast(
        frequent_cells(texts, lambda batch: window_hashes(Words(batch[2]), size)[1], 2, cells, text=2))

    def likely(batches):
        for batch in parts(batches, 2):
            words = Words(batch[2])
            at, h1 = window_hashes(words, size)
            hit = np.flatnonzero(in_cells(h1, sketch.value))
            own = words.doc[at[hit]]
            yield np.stack([h1[hit].view(np.int64), window_hashes(words, size, salt=2)[1][hit].view(np.int64) >> 32,
                            batch[0].to_numpy()[own], batch[1].to_numpy()[own], at[hit] - words.first[own]])

    earlier = F.first("doc").over(Window.partitionBy("h1", "h2").orderBy("doc"))
    return (texts.mapInArrow(lambda batches: map(_combined, gathered(likely(batches), axis=1)),
                             "h1 long, h2 int, doc long, end int")
            .withColumn("earlier", earlier).where("end IS NOT NULL OR earlier < doc").groupBy("doc").agg(
                F.expr("collect_set(IF(end IS NULL, h1, NULL))").alias("windows"),
                F.expr("collect_list(IF(end IS NULL, NULL, named_struct('row', h1, 'start', h2, 'end', end)))").alias("spans")))


def _flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The elements of all lists, and the row each is in."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()), lists.flatten()


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW,
                    cells: int = CELLS) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words which also
    starts in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are; windows
    are judged on the input.  Returns ``doc_id, kept, n_words, n_removed`` for
    every row, with the other words joined by one space.  Null texts have no
    words.  Rows that share an id count as one document, and so do rows without
    an id, which come after all others.  An empty table gives an empty result;
    other columns are ignored.  ``cells`` (a power of two, 65,536 or more) is the
    size of the sketch and changes no result.
    """
    begin(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data"))
    texts = texts.withColumn("row", F.xxhash64("doc", "data"))
    found = repeated_windows(texts.select("doc", "row", "data"), size, cells)

    def cut(batches):
        for batch in parts(batches, 1):
            words = Words(batch[1])
            at, own = window_hashes(words, size)
            owner, windows = _flat(batch[3])
            hit = at[np.isin(mix(words.doc[at].astype(np.uint64), own),
                             mix(owner.astype(np.uint64), windows.to_numpy().view(np.uint64)))]
            owner, spans = _flat(batch[4])
            row, start, end = (field.to_numpy() for field in spans.flatten())
            # Another text of the same id has spans of its own.
            same = row == batch[2].to_numpy()[owner]
            base = words.first[owner[same]]
            depth = np.zeros(len(words.start) + size + 1, np.int64)
            for begin_at, stop_at in ((hit, hit + size), (base + start[same], base + end[same] + size)):
                np.add.at(depth, begin_at, 1)
                np.add.at(depth, stop_at, -1)
            gone = np.cumsum(depth)[:len(words.start)] > 0
            yield pa.RecordBatch.from_arrays(
                [batch[0], words.joined(~gone), pa.array(np.diff(words.first)),
                 pa.array(np.bincount(words.doc[gone], minlength=batch.num_rows))],
                ["doc_id", "kept", "n_words", "n_removed"])

    return texts.join(found, "doc", "left").select("doc_id", "data", "row", "windows", "spans").mapInArrow(
        cut, "doc_id long, kept string, n_words long, n_removed long")

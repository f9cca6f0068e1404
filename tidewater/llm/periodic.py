"""Runs of words that repeat periodically, and texts without the repeats.

Every stretch of 1, 2, 4, ... words of a text gets a name that equal stretches
share: the dictionary of basic factors.  Where a stretch comes back within
twice its length, and the ones after it do so at the same distance, that
distance is proposed as a period.  A proposal is extended both ways with the
same names, longest stretches first, which gives the whole run; proposals of
one run are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin
from tidewater.llm.words import Words, mix

# A run has at least so many words and periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3

_RUNS = "array<struct<start:long,length:long,period:long>>"


def _extended(names: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of, and word after, the stretch around ``at`` in which each
    word equals the one a period later."""
    first, stop = at.copy(), at.copy()
    for level in range(len(names) - 1, -1, -1):
        size, own = 1 << level, names[level]
        there = np.minimum(stop + period, len(own) - 1)
        stop += size * ((own[np.minimum(stop, len(own) - 1)] == own[there]) & (own[there] >= 0)
                        & (stop + period < len(own)))
        there = np.maximum(first - size, 0)
        first -= size * ((own[there] == own[there + period]) & (own[there] >= 0) & (first >= size))
    return first, stop + period


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """All runs in ``words`` (integers, equal for equal words) as rows of
    start, length and smallest period, in this order."""
    names, found = [], []
    at, own, size = np.arange(len(words)), words, 1
    while len(at):
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        place = at[order]
        gap = place[1:] - place[:-1]
        near = np.flatnonzero(same & (gap <= 2 * size))
        near = near[np.argsort(place[near])]
        begins, period = place[near], gap[near]
        # Neighbours that come back at the same distance belong to one progression.
        fresh = np.ones(len(near), bool)
        fresh[1:] = (np.diff(begins) != 1) | (np.diff(period) != 0)
        found.append(np.stack([begins[fresh], period[fresh]], axis=1))
        # Only a stretch that comes back can be part of a longer one that does.
        again = np.zeros(len(order), bool)
        again[:-1] |= same
        again[1:] |= same
        level = np.full(len(words), -1, np.int64)
        level[place[again]] = np.cumsum(np.append(True, ~same))[again]
        names.append(level)
        at = np.sort(place[again])
        at = at[at + size < len(words)]
        at = at[level[at + size] >= 0]
        own = level[at] * (len(words) + 1) + level[at + size]
        size *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    at, period = np.concatenate(found).T
    first, stop = _extended(names, at, period)
    runs = np.stack([first, stop - first, period], axis=1)
    return np.unique(runs[runs[:, 1] >= np.maximum(least_words, least_periods * period)], axis=0)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS,
                  least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Every text without the repeats of its periodic runs, and the runs.

    A run is a stretch of at least ``least_words`` words and ``least_periods``
    periods in which words one period apart are equal, and which no neighbour
    continues.  Its first period stays; its other words are dropped, also where
    another run has them in its first period.  Words are separated by ASCII
    white space and compared as they are.

    Returns ``doc_id, kept, runs`` for every row: the words that stay, joined by
    one space, and ``start, length, period`` (in words, from 0) of each run by
    start and period.  Null texts and texts without words have an empty text and
    no runs; rows that share an id are handled one by one.  An empty table gives
    an empty result; other columns are ignored.
    """
    begin(docs.sparkSession)

    def run(batches):
        for batch in batches:
            words = Words(batch[1])
            # With the row mixed in, no stretch equals one of another text.
            runs = find_runs(mix(words.doc.astype(np.uint64), words.hashes()), least_words, least_periods)
            start, length, period = runs.T
            depth = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(depth, start + period, 1)
            np.add.at(depth, start + length, -1)
            offsets = np.searchsorted(start, words.first).astype(np.int32)
            fields = [start - words.first[words.doc[start]], length, period]
            yield pa.RecordBatch.from_arrays(
                [batch[0], words.joined(np.cumsum(depth[:-1]) == 0), pa.ListArray.from_arrays(
                    pa.array(offsets), pa.StructArray.from_arrays([pa.array(f) for f in fields],
                                                                  ["start", "length", "period"]))],
                ["doc_id", "kept", "runs"])

    texts = docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"))
    return texts.mapInArrow(run, f"doc_id long, kept string, runs {_RUNS}")

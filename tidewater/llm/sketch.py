"""Count-min sketches that all tasks of a job fill together.

Every hash adds to one cell of a table of fixed size.  Hashes share cells, so
a cell's count is at least that of each of its hashes: picking cells by a least
count never misses a frequent hash.  Tasks send only the cells they hit.  On
inputs that fill the table, more hashes are picked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.words import parts

# Cells that are merged in one piece.
BLOCK = 1 << 16
# Elements of one map task that are combined before they are sent.
COMBINE = 1 << 20


def gathered(parts, axis: int = 0) -> Iterator[np.ndarray]:
    """Arrays of ``parts``, put together until they hold ``COMBINE`` elements."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += part.shape[axis]
        if size >= COMBINE:
            yield np.concatenate(held, axis=axis)
            held, size = [], 0
    if size:
        yield np.concatenate(held, axis=axis)


def _cells(hashes: np.ndarray, cells: int) -> np.ndarray:
    return (hashes & np.uint64(cells - 1)).astype(np.uint32)


def _rows(cells: np.ndarray, hits: np.ndarray) -> pa.RecordBatch:
    """Sorted cells and their hits as one row per block."""
    block = cells // BLOCK
    first = np.flatnonzero(np.diff(block, prepend=-1))
    offsets = np.append(first, len(cells)).astype(np.int32)

    def column(values):
        size = np.int32(values.itemsize)
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets * size), pa.py_buffer(values)])

    return pa.RecordBatch.from_arrays([pa.array(block[first].astype(np.int64)), column((cells % BLOCK).astype(np.uint16)),
                                       column(np.minimum(hits, 255).astype(np.uint8))], ["block", "places", "hits"])


def _picked(least: int):
    """Add up the sketches of all tasks, sorted by block, and return the cells
    with ``least`` hits or more as bits."""

    def run(batches):
        current, total = None, np.zeros(BLOCK, np.int64)

        def bits():
            if (total >= least).any():
                yield pa.RecordBatch.from_pydict({"block": [current], "bits": [
                    np.packbits(total >= least, bitorder="little").tobytes()]})

        for batch in batches:
            for block, places, hits in zip(*(column.to_pylist() for column in batch)):
                if block != current:
                    yield from bits()
                    current = block
                    total[:] = 0
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(hits, np.uint8)
        yield from bits()

    return run


def frequent_cells(table: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], least: int,
                   cells: int, text: int | None = None) -> np.ndarray:
    """One bit for each of ``cells`` cells (a power of two, ``BLOCK`` or more),
    set where ``least`` (up to 255) or more hashes fell, repeats included.
    ``hashes`` takes them from each batch of ``table``; with ``text``, the
    position of a binary column, from parts with little text."""

    def count(batches):
        batches = batches if text is None else parts(batches, text)
        for part in gathered(_cells(hashes(batch), cells) for batch in batches):
            yield _rows(*np.unique(part, return_counts=True))

    tasks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = (table.mapInArrow(count, "block long, places binary, hits binary").repartition(tasks, "block")
              .sortWithinPartitions("block").mapInArrow(_picked(least), "block long, bits binary").toArrow())
    bits = np.zeros((cells // BLOCK, BLOCK // 8), np.uint8)
    for block, own in zip(merged[0].to_pylist(), merged[1]):
        bits[block] = np.frombuffer(own.as_buffer(), np.uint8)
    return bits.reshape(-1)


def in_cells(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    cell = _cells(hashes, 8 * len(bits))
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)

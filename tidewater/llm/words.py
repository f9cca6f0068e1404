"""Words of many texts at once, as numpy arrays.

An Arrow column of texts is one run of bytes.  Its words are found, hashed and
joined again with whole-array operations, so no Python object is made for a
single word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
# Bytes of text whose words are held as arrays at a time, unless one text is longer.
TEXT_BYTES = 1 << 22
# Bytes that are hashed in one piece: each takes eight bytes in several arrays.
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two parts, in this order, from the hash of each."""
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ (b + np.uint64(0x632BE59BD9B4E019))
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(maxsize=None)
def _powers(base: int) -> np.ndarray:
    """1, base, base ** 2, ... modulo 2 ** 64."""
    steps = np.full(_PIECE, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(maxsize=None)
def _separators(spaces: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(spaces)] = True
    return table


def parts(batches, column: int):
    """The rows of ``batches`` in parts with about ``TEXT_BYTES`` of text in the
    binary ``column``: the arrays of a part take many times its size."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES, prepend=0, append=-1)).tolist()
        for start, stop in zip([0, *cuts], cuts):
            if start < stop:
                yield batch.slice(start, stop - start)


class Words:
    """The words of a column of binary texts, in order: ``start`` and ``end``
    in ``data``, and the row ``doc`` each is in.  Bytes of ``spaces`` separate
    words; ``translate`` (256 bytes) replaces bytes before anything else."""

    def __init__(self, column: pa.Array, spaces: bytes = SPACES, translate: bytes | None = None):
        ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        ends = ends.astype(np.int64) if len(ends) else np.zeros(1, np.int64)
        held = column.buffers()[2]
        data = np.frombuffer(held or b"", np.uint8)[ends[0]:ends[-1]]
        self.offsets = ends - ends[0]
        self.data = data if translate is None else np.frombuffer(translate, np.uint8)[data]
        inside = ~_separators(spaces)[self.data]
        before, after = np.roll(inside, 1), np.roll(inside, -1)
        full = self.offsets[:-1][np.diff(self.offsets) > 0]
        before[full] = False
        after[full - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.doc = np.searchsorted(self.offsets, self.start, "right") - 1
        # Where each row's words begin, and the end of the last row's.
        self.first = np.searchsorted(self.start, self.offsets)

    def hashes(self, salt: int = 1) -> np.ndarray:
        """A 64-bit hash of every word; another ``salt`` gives independent ones.

        Bytes are added up with rising powers of a base, and a word's sum is
        moved back to power 0, so equal words have equal hashes anywhere."""
        base = pow(_BASE, 2 * salt - 1, 1 << 64) | 1
        back = pow(base, -1, 1 << 64)
        letters = mix(np.arange(256, dtype=np.uint64), np.full(256, salt, np.uint64))
        out = np.zeros(len(self.start), np.uint64)
        before = 0
        for at in range(0, len(self.data) + 1, _PIECE):
            part = self.data[at:at + _PIECE]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(letters[part] * _powers(base)[:len(part)], out=sums[1:])
            sums = sums * np.uint64(pow(base, at, 1 << 64)) + np.uint64(before)
            begin, end = (slice(*np.searchsorted(edges, [at, at + _PIECE])) for edges in (self.start, self.end))
            out[begin] -= sums[self.start[begin] - at]
            out[end] += sums[self.end[end] - at]
            before = int(sums[-1])
        for at in range(0, len(self.data), _PIECE):
            own = slice(*np.searchsorted(self.start, [at, at + _PIECE]))
            out[own] *= _powers(back)[self.start[own] - at] * np.uint64(pow(back, at, 1 << 64))
        return mix(out, (self.end - self.start).astype(np.uint64))

    def joined(self, kept: np.ndarray) -> pa.Array:
        """The texts made of the ``kept`` words (a mask), joined by one space."""
        own = np.flatnonzero(kept)
        doc = self.doc[own]
        last = np.ones(len(own), bool)
        last[:-1] = doc[1:] != doc[:-1]
        data = self.data.copy()
        data[self.end[own[~last]]] = 32
        edge = np.zeros(len(data) + 1, np.int8)
        edge[self.start[own]] += 1
        edge[self.end[own] + ~last] -= 1
        stays = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
        sizes = np.bincount(doc, self.end[own] - self.start[own] + ~last, len(self.offsets) - 1)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.Array.from_buffers(pa.string(), len(offsets) - 1,
                                     [None, pa.py_buffer(offsets), pa.py_buffer(data[stays])])

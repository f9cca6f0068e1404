"""Token-id files: corpus text as compressed streams of token ids.

A file holds the ids of consecutive documents, coded by a range asymmetric
numeral system (rANS).  All blocks of a file share one static frequency
table, taken from all of its ids.  A block interleaves many coder states, so
numpy advances them together, and carries its own final states and checksum,
so any block can be decoded by itself.  Layout, little-endian:

====== ==========================================================
part   contents
====== ==========================================================
blocks states (u64 x lanes), then 32-bit words in reading order
index  zlib-packed JSON: table (ids and frequencies), blocks
       (offset, number of ids, CRC-32 of the ids), documents
       (id and number of ids)
tail   size of the index (u64) and the magic number (8 bytes)
====== ==========================================================
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.memory import WordMemory
from tidewater.llm.storage import begin, land, shared_folder

MAGIC = b"TWTOKEN1"
END_ID = 0
# Ids of one file; a worker holds this many at a time, besides one document.
FILE_IDS = 1 << 23
BLOCK_IDS = 1 << 17
LANES = 1 << 10
# Frequencies of a table add up to less than 2 ** SCALE_BITS.
SCALE_BITS = 22
# New words that are encoded as one text, and such texts in one call.
GROUP = 128

_LOW = np.uint64(1 << 32)
_BITS = np.uint64(SCALE_BITS)
_WORD = np.uint64(32)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their scaled frequencies, each at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    room = (1 << SCALE_BITS) - 1 - len(symbols)
    return symbols, 1 + counts[symbols] * room // len(ids)


def encode_block(ranks: np.ndarray, freq: np.ndarray) -> bytes:
    """Code one block of symbol ranks with the file's frequencies."""
    freq = freq.astype(np.uint64)
    first = np.cumsum(freq) - freq
    state = np.full(LANES, _LOW)
    words = []
    for at in range((len(ranks) - 1) // LANES * LANES, -1, -LANES):
        row = ranks[at:at + LANES]
        own, f = state[:len(row)], freq[row]
        full = own >= f << (np.uint64(64) - _BITS)
        words.append(own[full].astype("<u4"))
        own = np.where(full, own >> _WORD, own)
        whole = own // f
        state[:len(row)] = (whole << _BITS) + (own - whole * f) + first[row]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, freq: np.ndarray, first: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ranks coded in one block.  ``first`` is where each rank's share of
    the scale begins, ``slots`` the rank at every place of the scale."""
    state = np.frombuffer(data, "<u8", LANES).copy()
    words = np.frombuffer(data, "<u4", offset=8 * LANES)
    out = np.empty(count, np.int32)
    mask = np.uint64((1 << SCALE_BITS) - 1)
    read = 0
    for at in range(0, count, LANES):
        own = state[:min(LANES, count - at)]
        slot = own & mask
        rank = slots[slot]
        out[at:at + LANES] = rank
        own = freq[rank] * (own >> _BITS) + slot - first[rank]
        short = np.flatnonzero(own < _LOW)
        if read + len(short) > len(words):
            raise ValueError("the block is damaged: its words run out")
        own[short] = own[short] << _WORD | words[read:read + len(short)]
        read += len(short)
        state[:len(own)] = own
    return out


def pack(ids: np.ndarray, docs: list[tuple[int, int]]) -> bytes:
    """A whole file: ``ids`` of all documents, and (id, number of ids) of each."""
    symbols, freq = frequency_table(ids)
    rank_of = np.zeros(symbols[-1] + 1, np.int32)
    rank_of[symbols] = np.arange(len(symbols))
    ranks = rank_of[ids]
    parts, blocks, offset = [], [], 0
    for at in range(0, len(ids), BLOCK_IDS):
        parts.append(encode_block(ranks[at:at + BLOCK_IDS], freq))
        own = ids[at:at + BLOCK_IDS].astype("<u4")
        blocks.append((offset, len(own), zlib.crc32(own)))
        offset += len(parts[-1])
    index = zlib.compress(json.dumps({"table": [symbols.tolist(), freq.tolist()], "blocks": blocks,
                                      "documents": docs}).encode())
    return b"".join([*parts, index, len(index).to_bytes(8, "little"), MAGIC])


def unpack(file) -> Iterator[tuple[int, np.ndarray]]:
    """Every document of an open file with its ids, one block in memory at a
    time.  Raises ``ValueError`` if a block's ids do not match its checksum."""
    end = file.size()
    tail = file.read_at(16, end - 16)
    if tail[8:] != MAGIC:
        raise ValueError("not a token file")
    index_at = end - 16 - int.from_bytes(tail[:8], "little")
    index = json.loads(zlib.decompress(file.read_at(end - 16 - index_at, index_at)))
    symbols, freq = (np.array(c, np.uint64) for c in index["table"])
    first = np.cumsum(freq) - freq
    slots = np.zeros(1 << SCALE_BITS, np.int32)
    slots[:int(freq.sum())] = np.repeat(np.arange(len(freq), dtype=np.int32), freq.astype(np.int64))
    stops = [b[0] for b in index["blocks"][1:]] + [index_at]
    documents = iter(index["documents"])
    doc, missing = next(documents, (None, 0))
    held: list[np.ndarray] = []
    for (offset, count, checksum), stop in zip(index["blocks"], stops):
        ids = symbols[decode_block(file.read_at(stop - offset, offset), count, freq, first, slots)].astype("<u4")
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"block at {offset} is damaged")
        while len(ids) >= missing and doc is not None:
            yield doc, np.concatenate([*held, ids[:missing]])
            ids, held = ids[missing:], []
            doc, missing = next(documents, (None, 0))
        if len(ids):
            held.append(ids)
            missing -= len(ids)


class WordIds:
    """Token ids of texts, with the ids of words seen before kept in memory.

    A byte-level tokenizer treats a word and the space before it by itself,
    so the library encodes each distinct word once.  It takes many new words as
    one text, which costs less than a call for each, and the ids are dealt to the
    words by the number of bytes that each id stands for.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.seen = WordMemory()
        # Bytes that each id stands for; a character of the vocabulary is a byte.
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        sizes |= {i: len(token.content.encode()) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.sizes = np.zeros(max(sizes) + 1, np.int64)
        self.sizes[list(sizes)] = list(sizes.values())

    @staticmethod
    def words(text: str) -> list[str]:
        """Cut before every single space or line break between two words."""
        if "\0" in text or re.search(r"\s\s", text):
            return re.split(r"(?<=\S)(?=\s)", text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def groups(self, words: list[str]) -> list[list[str]]:
        """Words that may be encoded as one text: :meth:`words` would cut it
        between them.  All others, and those that a normalizer may change, are alone."""
        joined, alone = [], []
        for word in words:
            fits = word[0] in " \n" and not word[-1].isspace() and self.tokenizer.normalizer is None
            (joined if fits else alone).append(word)
        return [joined[at:at + GROUP] for at in range(0, len(joined), GROUP)] + [[word] for word in alone]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.words(t) for t in texts]
        groups = self.groups(self.seen.unknown(set().union(*split)))
        for at in range(0, len(groups), GROUP):
            part = groups[at:at + GROUP]
            for words, found in zip(part, self.tokenizer.encode_batch_fast(["".join(g) for g in part], add_special_tokens=False)):
                ids = np.array(found.ids, "<u4")
                ends = np.cumsum([len(word.encode()) for word in words[:-1]])
                stops = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")).tolist()
                own = ids.tobytes()
                for word, start, stop in zip(words, [0, *stops], [*stops, len(own)]):
                    self.seen[word] = own[start:stop]
        return [np.frombuffer(b"".join(map(self.seen.__getitem__, w)), "<u4") for w in split]


@lru_cache(maxsize=2)
def _tokenizer(name: str) -> WordIds:
    return WordIds(SparkFiles.get(name))


def write_token_files(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``docs`` in ascending id order to files in a
    fresh shared folder.  Returns one row per file: ``folder, path, start,
    n_ids``; ``start`` counts the ids in all files before it.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library.
    Every document ends with ``end_id``; null and empty texts have only that.
    An empty table writes no file.  A task that runs again writes files of
    new names, and only files of finished tasks are listed.
    """
    spark = begin(docs.sparkSession)
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rstrip("/").rpartition("/")[2]
    folder = shared_folder(spark, "token_files")

    def files(batches):
        from pyspark import TaskContext

        store, root = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        held, docs_held, size, number = [], [], 0, 0

        def save():
            path = f"{root}/{part:06d}-{number:05d}-{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(path) as out:
                out.write(pack(np.concatenate(held), docs_held))
            return pa.RecordBatch.from_pylist([{"path": path, "part": part, "number": number, "n_ids": size}])

        for batch in batches:
            ids = _tokenizer(name).encode([t or "" for t in batch[1].to_pylist()])
            for doc, own in zip(batch[0].to_pylist(), ids):
                held += [own, np.array([end_id], "<u4")]
                docs_held.append((doc, len(own) + 1))
                size += len(own) + 1
                if size >= FILE_IDS:
                    yield save()
                    held, docs_held, size, number = [], [], 0, number + 1
        if size:
            yield save()

    listed = land(docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string"))
                  .repartitionByRange("doc").sortWithinPartitions("doc")
                  .mapInArrow(files, "path string, part long, number long, n_ids long"), "token_files")
    # One row per file, so a single ordered window is small.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return listed.select(F.lit(folder).alias("folder"), "path", "n_ids",
                         F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents in ``files`` (as :func:`write_token_files` lists them):
    ``doc_id, start, n_tokens, ids_crc32`` and ``ids``, unless ``with_ids`` is
    off.  ``start`` counts all ids before the document; the checksum is that
    of its ids as little-endian 32-bit integers.  Files are decoded in
    parallel, one block at a time.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [c.split()[0] for c in schema.split(", ")]

    def table(docs):
        ids = [i for _, _, i in docs]
        columns = [pa.array([d for d, _, _ in docs], pa.int64()), pa.array([s for _, s, _ in docs], pa.int64()),
                   pa.array(map(len, ids), pa.int64()), pa.array(map(zlib.crc32, ids), pa.int64())]
        if with_ids:
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32))))
        return pa.RecordBatch.from_arrays(columns, names)

    def read(batches):
        for row in (r for batch in batches for r in batch.to_pylist()):
            store, _ = fs.FileSystem.from_uri(row["folder"])
            start, docs, size = row["start"], [], 0
            with store.open_input_file(row["path"]) as file:
                for doc, ids in unpack(file):
                    docs.append((doc, start, ids))
                    start += len(ids)
                    size += len(ids)
                    if size >= 8 * BLOCK_IDS:
                        yield table(docs)
                        docs, size = [], 0
            if docs:
                yield table(docs)

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "path").mapInArrow(read, schema)

"""SentencePiece encoding and decoding in numpy batches.

Pieces never span the start of a word, so each distinct word is encoded once
per worker and a text's ids are looked up word by word.  New words are
encoded in batches of equal length that advance together: hashes of all their
substrings are probed in the sorted piece keys, and one vectorised maximum per
step picks the best piece.

* A unigram model takes the best-scoring path (Viterbi), with backpointers.
* A BPE model's ids are defined by its merges, which a best path does not
  reproduce, so those words repeat the best merge until none is left.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import sentencepiece_model_pb2 as proto

from tidewater.llm.memory import WordMemory, portions
from tidewater.llm.storage import begin

SPACE = "\u2581"
# Words longer than this are merged one by one, in time that stays linear.
LONG_WORD = 64
_BATCH_CELLS = 1 << 18
_UNKNOWN_PENALTY = np.float32(10)
_NEVER = np.float32(-np.inf)


def _chars(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, f"<U{len(words[0])}").view("<u4").reshape(len(words), -1)


def _extend(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    return (hashes ^ (chars + np.uint64(0x9E3779B9))) * np.uint64(0x9FB21C651E98DF25) + (hashes >> np.uint64(31))


class PieceModel:
    """The pieces of a model file as sorted keys, and the words seen so far."""

    def __init__(self, serialized: bytes):
        model = proto.ModelProto()
        model.ParseFromString(serialized)
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts as they are can be used")
        kinds = proto.ModelProto.SentencePiece
        pieces = [p.piece for p in model.pieces]
        usable = [i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.merges = model.trainer_spec.model_type == proto.TrainerSpec.BPE
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.scores = np.array([p.score for p in model.pieces], np.float32)
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == kinds.UNKNOWN)
        self.byte_ids = {int(pieces[i][1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.ids = {pieces[i]: i for i in usable}
        self.longest = max(map(len, self.ids))
        self.lowest = self.scores[usable].min() - _UNKNOWN_PENALTY
        keys = np.zeros(len(usable), np.uint64)
        sizes = np.array([len(pieces[i]) for i in usable])
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for column in _chars([pieces[usable[i]] for i in at]).T.astype(np.uint64):
                keys[at] = _extend(keys[at], column)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array(usable)[order]
        # Most substrings are no piece; their leading hash bits tell without a search.
        self.leads = np.zeros(1 << 20, bool)
        self.leads[keys >> np.uint64(44)] = True
        self.texts = [b"" if p.type in (kinds.CONTROL, kinds.UNUSED) else bytes([int(p.piece[1:-1], 16)])
                      if p.type == kinds.BYTE else p.piece.replace(SPACE, " ").encode() for p in model.pieces]
        self.texts[self.unknown] = " \u2047 ".encode()
        # A line break that no piece holds separates words as well.
        self.breaks = not any("\n" in p for p in self.ids)
        self.seen = WordMemory()

    def _probe(self, chars: np.ndarray) -> np.ndarray:
        """Piece id of every substring, by word, start and length; -1 if none."""
        count, length = chars.shape
        found = np.full((count, length, min(length, self.longest) + 1), -1, np.int32)
        hashes = np.zeros((count, length), np.uint64)
        chars = chars.astype(np.uint64)
        for size in range(1, found.shape[2]):
            starts = length - size + 1
            hashes = _extend(hashes[:, :starts], chars[:, size - 1:])
            row, start = np.nonzero(self.leads[hashes >> np.uint64(44)])
            likely = hashes[row, start]
            at = np.minimum(np.searchsorted(self.keys, likely), len(self.keys) - 1)
            found[row, start, size] = np.where(self.keys[at] == likely, self.key_ids[at], -1)
        return found

    def _best_paths(self, found: np.ndarray) -> np.ndarray:
        """Length of the piece that starts at each place of the best path, else 0."""
        count, length, sizes = found.shape
        rows = np.arange(count)
        score = np.where(found >= 0, self.scores[found], _NEVER)
        single = score[:, :, 1]
        single[single == _NEVER] = self.lowest
        best = np.zeros((count, length + 1), np.float32)
        back = np.zeros((count, length + 1), np.int32)
        for end in range(1, length + 1):
            reach = np.arange(min(end, sizes - 1), 0, -1)
            options = best[:, end - reach] + score[:, end - reach, reach]
            pick = options.argmax(axis=1)
            best[:, end], back[:, end] = options[rows, pick], reach[pick]
        out = np.zeros((count, length), np.int32)
        end = np.full(count, length)
        while (open_ := end > 0).any():
            size = back[rows, end]
            out[rows[open_], (end - size)[open_]] = size[open_]
            end = np.where(open_, end - size, 0)
        return out

    def _merged(self, found: np.ndarray) -> np.ndarray:
        """As :meth:`_best_paths`, by repeating the best merge of each word."""
        count, length, sizes = found.shape
        size = np.ones((count, length), np.int32)
        live = np.arange(count)
        places = np.arange(length)
        while len(live):
            own = size[live]
            after = np.minimum(places + own, length - 1)
            total = own + np.where(places + own < length, np.take_along_axis(own, after, 1), sizes)
            valid = (own > 0) & (total < sizes)
            piece = np.where(valid, found[live[:, None], places, np.where(valid, total, 0)], -1)
            score = np.where(piece >= 0, self.scores[piece], _NEVER)
            at = score.argmax(axis=1)
            rows = np.arange(len(live))
            go = score[rows, at] > _NEVER
            live, at, own, total = live[go], at[go], own[go], total[go]
            rows = rows[:len(live)]
            size[live, at + own[rows, at]] = 0
            size[live, at] = total[rows, at]
        return size

    def _merge_long(self, word: str) -> list[str]:
        """The pieces of one long word, with its possible merges in a heap."""
        ends = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        heap: list[tuple[float, int, int, int]] = []

        def offer(a: int, b: int) -> None:
            piece = self.ids.get(word[a:ends[b]]) if ends[b] - a <= self.longest else None
            if piece is not None:
                heapq.heappush(heap, (-float(self.scores[piece]), a, b, ends[b]))

        for i in range(len(word) - 1):
            offer(i, i + 1)
        while heap:
            _, a, b, end = heapq.heappop(heap)
            if ends[a] != b or ends[b] != end:
                continue
            ends[a], ends[b] = end, -1
            if end < len(word):
                before[end] = a
                offer(a, end)
            if before[a] >= 0:
                offer(before[a], a)
        return [word[i:e] for i, e in enumerate(ends) if e > 0]

    def _char_ids(self, char: str) -> list[int]:
        """Ids of a character that is no piece: its bytes, or unknown."""
        return [self.byte_ids[b] for b in char.encode()] if self.byte_ids else [self.unknown]

    def learn(self, words: list[str]) -> None:
        """Encode ``words`` and remember their ids."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        for length, group in by_length.items():
            if length > LONG_WORD and self.merges:
                for word in group:
                    ids = [i for p in self._merge_long(word)
                           for i in ([self.ids[p]] if p in self.ids else self._char_ids(p))]
                    self.seen[word] = np.array(ids, "<i4").tobytes()
                continue
            step = max(1, _BATCH_CELLS // (length * min(length, self.longest)))
            for at in range(0, len(group), step):
                part = group[at:at + step]
                found = self._probe(_chars(part))
                size = self._merged(found) if self.merges else self._best_paths(found)
                row, place = np.nonzero(size)
                ids = found[row, place, size[row, place]].astype("<i4")
                ends = np.searchsorted(row, np.arange(1, len(part) + 1)).tolist()
                other = set(row[ids < 0].tolist())
                data, start = ids.tobytes(), 0
                for i, (word, end) in enumerate(zip(part, ends)):
                    if i in other:
                        own = [n for k in range(start, end)
                               for n in ([int(ids[k])] if ids[k] >= 0 else self._char_ids(word[place[k]]))]
                        self.seen[word] = np.array(own, "<i4").tobytes()
                    else:
                        self.seen[word] = data[4 * start:4 * end]
                    start = end

    def words(self, text: str) -> list[str]:
        """``text`` cut where no piece can reach across."""
        if not text:
            return []
        text = self.prefix + text.replace(" ", SPACE)
        if "\0" in text or SPACE * 2 in text:
            return re.split(f"(?<=[^{SPACE}])(?={SPACE})", text)
        if self.breaks:
            text = text.replace("\n", "\0\n\0")
        return text.replace(SPACE, "\0" + SPACE).split("\0")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        out = []
        for part in portions([t or "" for t in texts]):
            split = [self.words(t) for t in part]
            self.learn(self.seen.unknown(set().union(*split)))
            out += [np.frombuffer(b"".join(map(self.seen.__getitem__, w)), "<i4") for w in split]
        return out

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _model(name: str) -> PieceModel:
    with open(SparkFiles.get(name), "rb") as f:
        return PieceModel(f.read())


def _shipped(df: DataFrame, model_path: str) -> str:
    """Send the model file to every executor; returns its name there."""
    begin(df.sparkSession).sparkContext.addFile(model_path)
    return model_path.rstrip("/").rpartition("/")[2]


def _with_columns(df: DataFrame, added: dict[str, str], values) -> DataFrame:
    """Add columns that ``values(batch, position)`` computes; ``position``
    finds a column of the batch.  Columns of the same names are replaced."""
    kept = df.drop(*added)
    schema = StructType(kept.schema.fields + StructType.fromDDL(
        ", ".join(f"`{c}` {t}" for c, t in added.items())).fields)
    position = {c: i for i, c in enumerate(df.columns)}
    names = schema.names

    def run(batches):
        for batch in batches:
            own = [batch[position[c]] for c in names[:-len(added)]]
            yield pa.RecordBatch.from_arrays([*own, *values(batch, position)], names)

    return df.mapInArrow(run, schema)


def encode(docs: DataFrame, model_path: str, text_col: str = "text", ids_col: str = "piece_ids",
           restored_col: str | None = None) -> DataFrame:
    """Add ``ids_col`` (array of int): the ids of ``text_col`` as the
    SentencePiece library gives them, without start and end ids.

    ``restored_col`` names a boolean column that tells whether the ids decode
    to the same text.  Null and empty texts get an empty array, which decodes
    to the empty text.  Columns of these names are replaced; all others stay.
    """
    name = _shipped(docs, model_path)

    def values(batch, position):
        texts = [t or "" for t in batch[position[text_col]].to_pylist()]
        ids = _model(name).encode(texts)
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        flat = np.concatenate([np.zeros(0, "<i4"), *ids])
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
        if restored_col:
            yield pa.array([_model(name).decode(i.tolist()) == t for i, t in zip(ids, texts)], pa.bool_())

    added = {ids_col: "array<int>"} | ({restored_col: "boolean"} if restored_col else {})
    return _with_columns(docs, added, values)


def decode(docs: DataFrame, model_path: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the text of the ids in ``ids_col``; null ids give an
    empty text.  A column named ``text_col`` is replaced."""
    name = _shipped(docs, model_path)

    def values(batch, position):
        yield pa.array([_model(name).decode(i or []) for i in batch[position[ids_col]].to_pylist()], pa.string())

    return _with_columns(docs, {text_col: "string"}, values)

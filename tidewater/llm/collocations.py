"""Collocations: phrases that are more frequent than their parts suggest.

Phrases are counted by length.  The counts of one length form a stream in
order of the phrases' first words and one in order of their last words.  Both
are merged in lockstep with the counts of the next shorter phrases, which
gives the counts on both sides of every cut, and those of longer phrases.

A phrase is only as frequent as the two phrases one word shorter in it, so the
texts are written once as the stretches of their frequent words, and each pass
over these counts only phrases whose parts were frequent and which a count-min
sketch takes for frequent.  Tasks know both from tables of bits of fixed size:
where they are full, more phrases are counted and the result stays the same.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.sketch import COMBINE, frequent_cells, gathered, in_cells
from tidewater.llm.storage import begin, land
from tidewater.llm.words import Words, mix, parts

LEAST = 100
LONGEST = 5
TOP = 2000
# Bits of each table that every task gets.
BITS = 1 << 27
NO_LANGUAGE = "und"

# Phrases do not cross these; upper-case A-Z counts as lower case.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS,
                           b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_BREAKS))


def _salt(lang: str) -> np.uint64:
    return np.uint64(xxh64_intdigest(lang))


def _hashed(batch: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of ``lang, data``, their hashes, and those with their language."""
    words = Words(batch[1], b" \n", _LETTERS)
    langs = batch[0].dictionary_encode()
    salts = np.array([_salt(name) for name in langs.dictionary.to_pylist()] or [0], np.uint64)
    own = words.hashes()
    return words, own, mix(salts[langs.indices.to_numpy()[words.doc]], own)


def _word_counts(batches):
    for batch in parts(batches, 1):
        words, key = _hashed(batch)[::2]
        key, first, count = np.unique(key, return_index=True, return_counts=True)
        text = [words.data[s:e].tobytes().decode() for s, e in zip(words.start[first].tolist(), words.end[first].tolist())]
        yield pa.RecordBatch.from_arrays([batch[0].take(pa.array(words.doc[first])), pa.array(text, pa.string()),
                                          pa.array(key.view(np.int64)), pa.array(count)], ["lang", "phrase", "key", "a"])


def _stretches(frequent):
    """The hashes of each text's words that are in the ``frequent`` table and
    have such a neighbour.  A 0 stands before every stretch of them."""

    def run(batches):
        for batch in parts(batches, 1):
            words, own, key = _hashed(batch)
            piece = np.searchsorted(np.flatnonzero(words.data == 10), words.start) + words.doc
            at = np.flatnonzero(in_cells(key, frequent.value))
            fresh = (np.diff(at, prepend=-2) != 1) | (np.diff(piece[at], prepend=-1) != 0)
            alone = fresh & np.append(fresh[1:], True)[:len(at)]
            at, fresh = at[~alone], fresh[~alone]
            held = np.insert(own[at], np.flatnonzero(fresh), 0)
            ends = np.cumsum(np.bincount(words.doc[at], 1 + fresh, batch.num_rows)).astype(np.int32)
            stretches = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer(np.append(np.int32(0), 8 * ends)), pa.py_buffer(held)])
            yield pa.RecordBatch.from_arrays([batch[0], stretches], ["lang", "words"])

    return run


def _likely(batch: pa.RecordBatch, size: int, frequent: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of ``size`` words in the stretches whose two parts
    one word shorter are in the ``frequent`` table: of the first part, the
    second, and the phrase."""
    langs = batch[0].dictionary_encode()
    salts = np.array([_salt(name) for name in langs.dictionary.to_pylist()] or [0], np.uint64)
    _, ends, data = batch[1].buffers()
    ends = np.frombuffer(ends, np.int32)[batch[1].offset:batch[1].offset + batch.num_rows + 1] // 8
    own = np.frombuffer(data or b"", np.uint64)[ends[0]:ends[-1]] if batch.num_rows else np.zeros(0, np.uint64)
    shorter, key = own, mix(np.repeat(salts[langs.indices.to_numpy()], np.diff(ends)), own)
    for more in range(1, size):
        shorter, key = key, mix(key[:-1], own[more:])
    gaps = np.cumsum(np.append(0, own == 0))
    known = in_cells(shorter, frequent)
    at = np.flatnonzero((gaps[size:] == gaps[:-size])[:len(key)] & known[:len(key)] & known[1:len(key) + 1])
    return np.stack([shorter[at], shorter[at + 1], key[at]])


def _phrase_counts(size: int, frequent, sketch):
    """Count the likely phrases of ``size`` words that are in the ``sketch``,
    adding up as much of a task as fits."""

    def run(batches):
        likely = (_likely(batch, size, frequent.value) for batch in batches)
        held = np.zeros((4, 0), np.int64)
        for part in gathered((own[:, in_cells(own[2], sketch.value)].view(np.int64) for own in likely), axis=1):
            held = np.concatenate([held, np.append(part, np.ones((1, part.shape[1]), np.int64), axis=0)], axis=1)
            _, first, phrase = np.unique(held[2], return_index=True, return_inverse=True)
            held = np.append(held[:3, first], [np.bincount(phrase, held[3]).astype(np.int64)], axis=0)
            if len(first) > COMBINE:
                yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["head", "tail", "key", "a"])
                held = held[:, :0]
        yield pa.RecordBatch.from_arrays([*map(pa.array, held)], ["head", "tail", "key", "a"])

    return run


def _bit_table(phrases: DataFrame) -> np.ndarray:
    """A table of ``BITS`` bits with the bit of every phrase's key set."""
    cell = F.col("key").bitwiseAND(F.lit(BITS - 1))
    rows = phrases.groupBy(F.shiftright(cell, 3).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), (cell % 8).cast("int"))).alias("bits")).toArrow()
    table = np.zeros(BITS // 8, np.uint8)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table


def _with_parts(counts: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with their text and the counts of all their beginnings
    (``heads``) and ends (``tails``), themselves included, by length."""
    head = shorter.select(F.col("key").alias("head"), "lang", F.col("phrase").alias("begin"), "heads")
    tail = shorter.select(F.col("key").alias("tail"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
    return counts.join(head.hint("merge"), "head").join(tail.hint("merge"), "tail").select(
        "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "key", "head", "tail", "a",
        F.array_append("heads", F.col("a")).alias("heads"), F.array_append("tails", F.col("a")).alias("tails"))


def _without_parts_of(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Leave out phrases that only occur inside one longer phrase."""
    around = longer.select(F.col("head").alias("key"), "a").union(longer.select("tail", "a")).groupBy("key").agg(
        F.max("a").alias("around"))
    return phrases.join(around.hint("merge"), "key", "left").where("around IS NULL OR around < a").drop("around")


# The weakest cut of a phrase: after its first k words, with the counts of both
# sides.  Products of counts may pass 64 bits; the quotient never does.
_WEAKEST_CUT = """
array_min(transform(sequence(1, size(heads) - 1), k -> named_struct(
  'score', CAST(1000 * a AS DECIMAL(19,0)) * CAST(n AS DECIMAL(19,0))
           div (CAST(heads[k - 1] AS DECIMAL(19,0)) * CAST(tails[size(heads) - k - 1] AS DECIMAL(19,0))),
  'k', k, 'l', heads[k - 1], 'r', tails[size(heads) - k - 1])))
"""


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                      longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language by how
    much more often they occur than their parts would by chance.

    Words are separated by spaces and tabs and compared with A-Z in lower case;
    phrases do not cross ``.,;:!?`` or a line break.  A phrase that occurs ``a``
    times, ``least`` or more, and is cut in two parts that occur ``l`` and ``r``
    times scores ``1000 * a * n / (l * r)``, rounded down, where ``n`` counts the
    words of the language; its weakest cut counts, and the first of equals.
    Phrases that only occur inside one longer phrase are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, ties in order of ``a``
    (largest first) and phrase.  Rows without a language form the language
    ``und``, and null texts are empty.  Repeated rows count each time.  An empty
    table gives an empty result; other columns are ignored.
    """
    spark = begin(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("data"))
    words = land(texts.mapInArrow(_word_counts, "lang string, phrase string, key long, a long")
                 .groupBy("lang", "phrase", "key").agg(F.sum("a").alias("a")), "collocations")
    counted = [words.where(F.col("a") >= least).withColumns({"heads": F.array("a"), "tails": F.array("a")})]
    frequent = spark.sparkContext.broadcast(_bit_table(counted[0]))
    stretches = land(texts.mapInArrow(_stretches(frequent), "lang string, words binary"), "collocations")
    for size in range(2, longest + 1):
        sketch = spark.sparkContext.broadcast(frequent_cells(
            stretches, lambda batch: _likely(batch, size, frequent.value)[2], min(least, 255), BITS))
        counts = (stretches.mapInArrow(_phrase_counts(size, frequent, sketch), "head long, tail long, key long, a long")
                  .groupBy("head", "tail", "key").agg(F.sum("a").alias("a")).where(F.col("a") >= least))
        counted.append(land(_with_parts(counts, counted[-1]), "collocations"))
        # The counts are written, so their tables make room for the next ones.
        for table in (frequent, sketch):
            table.destroy()
        frequent = spark.sparkContext.broadcast(_bit_table(counted[-1]))
    frequent.destroy()
    phrases = [_without_parts_of(own, longer) for own, longer in zip(counted[1:], counted[2:])] + counted[-1:]
    # One row per language.
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    scored = (reduce(DataFrame.unionByName, phrases).join(sizes, "lang").withColumn("cut", F.expr(_WEAKEST_CUT))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

"""SimHash near-duplicate groups, linked through a multi-index Hamming search.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
that differ in few bits must nearly agree in one of a few bit segments, so
each segment value is looked up together with the small Hamming ball around
it, and only matches are compared in full.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.components import components
from tidewater.llm.storage import begin, land

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 3
SEED = 42
# Fingerprints of one segment value that are compared in one piece; a longer
# list is cut into several and every pair of pieces is compared.
BLOCK = 2048
_SLICE = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text; 0 if it has no words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    size = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    ends = np.cumsum(size) - 1
    starts = ends - size + 1
    n = max(1, len(tokens) - words + 1)
    ends = ends[min(words, len(tokens)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SLICE):
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in
                           zip(starts[at:at + _SLICE].tolist(), ends[at:at + _SLICE].tolist())], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int((ones * 2 > n) @ (np.uint64(1) << np.arange(64, dtype=np.uint64)))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long) for every row of ``docs``."""

    def run(batches):
        for batch in batches:
            prints = np.array([simhash(t, words) for t in batch[1].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint long"))


def segment_plan(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) per segment: fingerprints within ``max_bits``
    differ by at most ``radius`` bits in at least one segment."""
    segments = min(segments, max_bits + 1)
    spare = max_bits - segments + 1
    cuts = [round(64 * i / segments) for i in range(segments + 1)]
    return [(a, b - a, spare // segments + (i < spare % segments))
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def _ball(width: int, radius: int) -> list[int]:
    return [sum(1 << i for i in bits) for r in range(radius + 1)
            for bits in combinations(range(width), r)]


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that connect exactly what all links within
    ``max_bits`` connect, at most one less than there are fingerprints."""
    rest = np.arange(len(prints))
    left, right = [], []
    stack: list[int] = []
    while len(rest):
        if not stack:
            stack, rest = [int(rest[0])], rest[1:]
        at = stack.pop()
        near = np.bitwise_count(prints[rest] ^ prints[at]) <= max_bits
        found = rest[near]
        left.append(np.full(len(found), at))
        right.append(found)
        stack.extend(found.tolist())
        rest = rest[~near]
    none = [np.zeros(0, np.int64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def _verify(max_bits: int):
    """Compare the members of matched blocks over all 64 bits."""

    def run(batches):
        for batch in batches:
            sides = []
            for i in (0, 1):
                flat = batch[i].flatten()
                sides.append((np.asarray(batch[i].offsets), flat.field(0).to_numpy().view(np.uint64),
                              flat.field(1).to_numpy()))
            (oa, fa, da), (ob, fb, db) = sides
            oa, ob = oa - oa[0], ob - ob[0]
            single = (np.diff(oa) == 1) & (np.diff(ob) == 1)
            i, j = oa[:-1][single], ob[:-1][single]
            near = np.bitwise_count(fa[i] ^ fb[j]) <= max_bits
            left, right = [da[i[near]]], [db[j[near]]]
            for k in np.flatnonzero(~single):
                prints = np.concatenate([fa[oa[k]:oa[k + 1]], fb[ob[k]:ob[k + 1]]])
                ids = np.concatenate([da[oa[k]:oa[k + 1]], db[ob[k]:ob[k + 1]]])
                a, b = spanning_links(prints, max_bits)
                left.append(ids[a])
                right.append(ids[b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links ``a, b`` between ids whose fingerprints differ in at most
    ``max_bits`` bits.

    ``prints`` holds distinct ``fingerprint``s with one ``id`` each.  Within a
    crowded segment value only a spanning set of links is returned; it
    connects the same fingerprints as all links would.
    """
    plan = segment_plan(max_bits, segments)
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"),
                 F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1).alias("value"))
        for i, (shift, width, _) in enumerate(plan)]))
    table = prints.select("fingerprint", "id", keys.alias("key")).select("fingerprint", "id", "key.*")
    crowded = table.groupBy("segment", "value").count().where(F.col("count") > BLOCK)
    pieces = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    blocks = (table.join(crowded, ["segment", "value"], "left")
              .groupBy("segment", "value", F.pmod(F.xxhash64("fingerprint"), pieces).alias("piece"))
              .agg(F.collect_list(F.struct("fingerprint", "id")).alias("members")))
    blocks = land(blocks, "simhash")
    ball = F.element_at(F.array(*[F.array(*map(F.lit, _ball(w, r))).cast("array<long>") for _, w, r in plan]),
                        F.col("segment") + 1)
    probes = (blocks.withColumn("flip", F.explode(ball))
              .select("segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "flip",
                      F.col("value").alias("own"), F.col("piece").alias("own_piece"),
                      F.col("members").alias("probe"))
              .where("value > own or (value = own and (size(probe) > 1 or own_piece > 0))"))
    pairs = (probes.join(blocks, ["segment", "value"])
             .where("flip != 0 or own_piece >= piece")
             .where("flip != 0 or own_piece > piece or size(probe) > 1")
             .select("probe", F.when(F.expr("flip = 0 and own_piece = piece"), F.expr("slice(members, 1, 0)"))
                     .otherwise(F.col("members")).alias("members")))
    return pairs.mapInArrow(_verify(max_bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint (long), component_id``, one row per input
    row; ``component_id`` is the smallest id of the group.  Null and empty
    texts have fingerprint 0 and link like any other.  Rows with equal texts
    share one fingerprint, which is searched once.  An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    begin(docs.sparkSession)
    prints = land(fingerprints(docs, id_col, text_col, words), "simhash")
    distinct = land(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash")
    groups = components(near_links(distinct, max_bits))
    named = (distinct.join(groups, F.col("id") == F.col("node"), "left")
             .select("fingerprint", F.coalesce("root", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")

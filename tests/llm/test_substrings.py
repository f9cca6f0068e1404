import hashlib
import random

import pytest

from tidewater.llm import substrings


def brute(docs, length):
    """doc -> (bytes, removed, spans, sha) by looking up every string."""
    seen, out = set(), {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for s in range(len(data) - length + 1):
            piece = data[s:s + length]
            if piece in seen:
                covered[s:s + length] = b"\1" * length
            seen.add(piece)
        kept = bytes(b for b, c in zip(data, covered) if not c)
        spans = len([1 for i, c in enumerate(covered) if c and (i == 0 or not covered[i - 1])])
        out[doc] = (len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_documents():
    """Invented texts that share passages of every length around the limit."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choices("abcdeé ", k=rnd.randint(2, 9)))
    fresh = lambda n: "".join(word() for _ in range(n))[:rnd.randint(n, 6 * n)]
    shared = [fresh(40) for _ in range(12)]
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            p = rnd.choice(shared)
            a = rnd.randint(0, 60)
            parts += [fresh(rnd.randint(0, 30)), p[a:a + rnd.randint(80, 220)]]
        texts.append("".join(parts))
    return texts + texts[:6] + [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 400, "ab" * 90, shared[0]]


@pytest.mark.parametrize("length", [100, 64])
def test_equals_lookup_of_every_string(spark, length, monkeypatch):
    monkeypatch.setattr(substrings, "COMBINE", 64)
    rows = [(i * 7 % 1009, t) for i, t in enumerate(made_up_documents())]
    docs = spark.createDataFrame([(i, t, "c", 1) for i, t in rows],
                                 "doc_id long, text string, data string, start int").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
           for r in substrings.remove_repeats(docs, length=length).collect()}
    assert got == brute(rows, length)


def test_long_texts_are_scanned_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(substrings, "PIECE", 1 << 9)
    rows = list(enumerate(made_up_documents() + ["".join(t or "" for t in made_up_documents()[:40])]))
    docs = [p for i, t in rows for p in substrings.anchored_runs((t or "").encode(), i)]
    assert {(r["doc"], r["start"] + k) for part in docs for r in part for k in range(r["count"])} == {
        (i, s) for i, t in rows for s in range(len((t or "").encode()) - 99)}


def test_empty_table_and_length_limits(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeats(empty).count() == 0
    with pytest.raises(ValueError):
        substrings.remove_repeats(empty, length=20)


def test_settling_does_not_depend_on_batches():
    import numpy as np
    import pyarrow as pa

    rnd = random.Random(2)
    rows = np.array(sorted((rnd.randint(0, 40), rnd.randint(0, 2), rnd.randint(0, 9), i,
                            rnd.choice([1, 1, 1, -1, substrings.SHARED, substrings.SHARED + 1]))
                           for i in range(400)), dtype=substrings._ROW)

    def settled(size):
        batches = [substrings._batch(rows[i:i + size]) for i in range(0, len(rows), size)]
        return sorted(map(str, pa.Table.from_batches(substrings._settle(100)(batches)).to_pylist()))

    assert settled(1) == settled(3) == settled(7) == settled(400)


def test_a_sentence_in_every_document_has_no_key_of_its_own():
    """Invented documents around one sentence, which is shorter than a repeat."""
    from collections import Counter

    rnd = random.Random(5)
    other = lambda: "".join(rnd.choices("abcdefghij ", k=300))
    sentence = "this sentence stands in the middle of each and every document, but is too short to be removed "
    parts = [p for i in range(2000) for p in substrings.anchored_runs((other() + sentence + other()).encode(), i)]
    buckets = Counter(b for part in parts for b in part["bucket"].tolist())
    dealt = Counter(b for batch in substrings._combined(parts) for b in batch["bucket"].to_pylist())
    assert max(buckets.values()) > 100 and max(dealt.values()) <= 2

import random

import numpy as np

from tidewater.llm.passages import remove_passages
from tidewater.llm.sketch import frequent_cells
from tidewater.llm.words import TEXT_BYTES


def by_hand(docs, size):
    """What stays of each document, and how many words it had and lost."""
    words = {i: (t or "").split() for i, t in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][at:at + size]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - size + 1) if first[tuple(own[at:at + size])] < i for k in range(size)}
        out[i] = (" ".join(w for at, w in enumerate(own) if at not in gone), len(own), len(gone))
    return out


def result(docs, **options):
    return {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in remove_passages(docs, **options).collect()}


def test_words_left_equal_brute_force(spark):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choice("abc") for _ in range(rnd.randrange(40))) for _ in range(120)]
    docs = [*enumerate(texts), (500, texts[3]), (501, None), (502, ""), (503, "a " * 3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    for size in (1, 5, 13):
        assert result(frame, size=size) == by_hand(docs, size)


def test_a_full_sketch_changes_no_result(spark):
    rnd = random.Random(6)
    docs = [(i, " ".join(str(rnd.randrange(60)) for _ in range(3000)) + " one two three four five") for i in range(60)]
    assert result(spark.createDataFrame(docs, "doc_id int, text string"), size=5, cells=1 << 16) == by_hand(docs, 5)


def test_repeated_ids_no_id_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(2, passage, 1, "a"), (2, passage + " more", 2, "b"), (None, passage, 3, "c"),
                                  (None, passage + " end", 4, "d")], "doc_id long, text string, doc int, windows string")
    out = sorted((r.doc_id or 0, r.kept) for r in remove_passages(docs).collect())
    # Rows of one id don't repeat each other; rows without an id come last.
    assert out == [(0, ""), (0, "end"), (2, passage), (2, passage + " more")]
    assert remove_passages(docs.limit(0)).count() == 0


def test_little_text_is_hashed_at_a_time(spark):
    texts = spark.range(0, 120, 1, 1).selectExpr("CAST(repeat('word ', 20000) AS BINARY) AS data")
    sizes = frequent_cells(texts, lambda batch: np.array([batch[0].nbytes >> 20], np.uint64), 1, 1 << 16, text=0)
    megabytes = np.flatnonzero(np.unpackbits(sizes, bitorder="little"))
    assert 0 < megabytes.max() <= TEXT_BYTES >> 20

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tidewater.llm import words as module
from tidewater.llm.words import Words


def column(texts):
    return pa.array([t.encode() for t in texts], pa.binary())


def test_words_hashes_and_joined_texts_over_piece_borders(monkeypatch):
    monkeypatch.setattr(module, "_PIECE", 16)
    module._powers.cache_clear()
    rnd = random.Random(1)
    for _ in range(100):
        texts = ["".join(rnd.choice("ab  \n\té\x1c") for _ in range(rnd.randrange(40))) for _ in range(rnd.randrange(5))]
        words = Words(column(texts).slice(0, len(texts)))
        expected = [(i, w) for i, t in enumerate(texts) for w in t.encode().split()]
        assert [(d, words.data[s:e].tobytes()) for d, s, e in zip(words.doc, words.start, words.end)] == expected
        names = dict(zip((w for _, w in expected), words.hashes().tolist()))
        assert [names[w] for _, w in expected] == words.hashes().tolist()
        assert len(set(names.values())) == len(names)
        kept = np.array([rnd.random() < 0.6 for _ in expected], bool)
        assert words.joined(kept).to_pylist() == [
            " ".join(w.decode() for (d, w), k in zip(expected, kept) if k and d == i) for i in range(len(texts))]
    module._powers.cache_clear()


def test_slices_of_a_column_and_other_salts():
    words = Words(column(["one two", "three two", ""]).slice(1))
    assert [words.data[s:e].tobytes() for s, e in zip(words.start, words.end)] == [b"three", b"two"]
    assert words.first.tolist() == [0, 2, 2]
    assert not set(words.hashes(1).tolist()) & set(words.hashes(2).tolist())


def test_hashing_takes_little_memory_besides_the_text():
    module._powers.cache_clear()
    words = Words(pa.array([b"long" * (1 << 20)]))
    tracemalloc.start()
    try:
        words.hashes()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 4 * len(words.data)

import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece

from tidewater.llm import pieces
from tidewater.llm.memory import WordMemory

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Invented texts, some of them odd on purpose.
TEXTS = ["", None, "a", "  a   b ", "\n\n x", "x" * 3000, "日本語 test 🎉 é\0z", "a▁b", "\t\t  if x:\n    y=1\n",
         "=" * 70 + "a" * 66 + " the" * 30 + "internationalization" * 9, "a\n b\n\nc", "\0", "same", "same",
         "The quick brown fox, again: the quick brown fox!"]


@pytest.fixture(scope="module")
def serialized():
    with open(MODEL, "rb") as f:
        return f.read()


def test_ids_equal_the_library(spark, serialized):
    library = sentencepiece.SentencePieceProcessor(model_proto=serialized)
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, piece_ids string, n int")
    encoded = pieces.encode(docs, MODEL, restored_col="restored")
    assert encoded.columns == ["doc_id", "text", "n", "piece_ids", "restored"]
    back = pieces.decode(encoded, MODEL, text_col="again")
    for row in back.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.piece_ids == library.encode(text)
        assert row.again == library.decode(row.piece_ids)
        assert row.restored == (row.again == text)
    assert pieces.encode(docs.limit(0), MODEL).count() == 0


def test_unigram_models_take_the_best_path(serialized):
    rnd = random.Random(1)
    model = pieces.proto.ModelProto()
    model.ParseFromString(serialized)
    model.trainer_spec.model_type = pieces.proto.TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rnd.uniform(3, 15)
    own = pieces.PieceModel(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    words = ["internationalization", "a", "unbelievable", "zzzz", "recommendation", "x1y2", "épée", "thethethe"]
    for word in words:
        assert own.encode([word])[0].tolist() == library.encode(word)


def test_memory_of_words_starts_afresh(serialized, monkeypatch):
    monkeypatch.setattr(pieces, "WordMemory", lambda: WordMemory(half=3))
    model = pieces.PieceModel(serialized)
    texts = ["one two three four", "five six", "one six"]
    first = [model.encode([t])[0] for t in texts]
    assert all(np.array_equal(a, b) for a, b in zip(first, pieces.PieceModel(serialized).encode(texts)))


def test_few_texts_are_cut_into_words_at_a_time(serialized):
    model = pieces.PieceModel(serialized)
    texts = ["one two three four five six seven " * 300] * 1500
    model.encode(texts[:1])
    tracemalloc.start()
    try:
        ids = model.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(ids) == len(texts) and peak < 6 * sum(map(len, texts))

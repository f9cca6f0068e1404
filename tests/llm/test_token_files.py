import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from tidewater.llm import token_files
from tidewater.llm.token_files import LANES

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts():
    """Invented texts with every kind of white space between words."""
    rnd = random.Random(4)
    gaps = [" ", " ", " ", "  ", "\n", "\n\n", " \n", "\n ", "\t", " ", "   \n  "]
    words = ["it's", "don't", "the", "Ärger", "日本", "🎉", "x1", "--", "a,b", "<|endoftext|>", "\0"]
    texts = ["".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randint(0, 60))) for _ in range(150)]
    return texts + [None, "", " ", "  lead", "trail  ", "z" * 20_000, "same text", "same text"]


def test_files_hold_what_the_tokenizer_gives(spark, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_IDS", 700)
    texts = made_up_texts()
    rows = [(i * 31 % 1009, t, 1, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, path string").repartition(4)
    found = token_files.read_token_files(token_files.write_token_files(docs, PATH)).collect()
    library = Tokenizer.from_file(PATH)
    start = 0
    for (doc, text, *_), row in zip(sorted(rows, key=lambda r: r[0]), sorted(found, key=lambda r: r.start), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("size", [1, 2, 1023, 1024, 5000, 300_000])
def test_streams_of_any_size_come_back(tmp_path, size):
    rnd = np.random.default_rng(size)
    ids = np.minimum(rnd.geometric(.01, size), 50_000).astype("<u4")
    cut = size // 3
    data = token_files.pack(ids, [(7, cut), (8, 0), (9, size - cut)])
    (tmp_path / "a").write_bytes(data)
    store = fs.LocalFileSystem()
    with store.open_input_file(str(tmp_path / "a")) as file:
        docs = list(token_files.unpack(file))
    assert [d for d, _ in docs] == [7, 8, 9]
    assert np.array_equal(np.concatenate([i for _, i in docs]), ids)
    if size < LANES:
        return
    damaged = bytearray(data)
    damaged[1] ^= 255
    with pytest.raises(ValueError, match="damaged"):
        list(token_files.unpack(pa.BufferReader(bytes(damaged))))


def test_empty_table(spark):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert token_files.read_token_files(files).count() == 0

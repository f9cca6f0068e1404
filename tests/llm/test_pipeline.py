"""The stages of the corpus pipeline on invented documents."""

import random
import tempfile

import pytest

import corpus_pipeline

WORDS = [a + b for a in ("ba", "do", "fi", "gu", "he", "ka", "lo", "mi") for b in ("la", "ne", "ro", "su", "ti", "va", "xo", "zu")]
ITEM = "if seven boats carry nine crates each how many crates reach the harbour before the storm begins tonight"
SCHEMA = "doc_id long, text string, n_chars long, kept string, score int, drop string"


def made_up(seed, size=60):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(size))


@pytest.fixture(scope="module")
def data_dir(spark):
    """Labels, benchmark items and documents with odd rows among them."""
    root = tempfile.mkdtemp(prefix="corpus-")
    texts = {i: made_up(i) for i in range(300)}
    for i in range(0, 300, 6):
        texts[i] += " you rotten stinking fool " * 3
    for i in range(1, 49, 4):
        texts[i] += "\nshare this page with friends"
    texts[301], texts[302] = texts[1].split("\n")[0], made_up(302) + " " + ITEM
    texts |= {303: None, 304: "", 305: "one", 306: made_up(306, 20_000)}
    rows = [(i, t, None if t is None else len(t), "k", 3, "d") for i, t in texts.items()]
    spark.createDataFrame(rows + rows[7:8], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 6 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def read(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def left(docs, columns=("doc_id", "text", "n_chars", "kept", "score", "drop")):
    assert docs.columns == list(columns)
    return {r.doc_id: r.text for r in docs.collect()}


def test_stages_take_what_they_should(spark, data_dir):
    docs = read(spark, data_dir)
    before = left(docs)
    clean = left(corpus_pipeline.drop_toxic(spark, docs, data_dir))
    assert clean.keys() == {i for i in before if i > 300 or i % 6}
    lines = left(corpus_pipeline.drop_shared_lines(spark, docs, data_dir))
    assert lines == {i: t and t.replace("\nshare this page with friends", "") for i, t in before.items()}
    single = left(corpus_pipeline.drop_near_duplicates(spark, docs, data_dir))
    assert before.keys() - single.keys() >= {304} and {1, 2, 302, 303, 305, 306} <= single.keys()
    assert before.keys() - left(corpus_pipeline.drop_benchmark_items(spark, docs, data_dir)).keys() == {302}


def test_stages_take_empty_tables(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, read(spark, data_dir).limit(0), data_dir).count() == 0


def test_the_whole_pipeline(spark, data_dir):
    ids = {r.doc_id: len(r.piece_ids) for r in corpus_pipeline.run(spark, data_dir).collect()}
    assert not ids.keys() & {0, 6, 301, 302, 304} and {1, 2, 303, 305, 306} <= ids.keys()
    assert ids[303] == 0 and ids[306] > 20_000

import random

import numpy as np

from tidewater.llm import toxicity


def made_up_rows(count, seed):
    """Invented word salad; every sixth text holds an insult or an invented word for one."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(900)]
    rows = []
    for i in range(count):
        text = rnd.choices(words, k=rnd.randint(5, 80))
        toxic = i % 6 == 0
        if toxic:
            text.insert(rnd.randrange(len(text)), rnd.choice(["idiot", "scum", "zorkel" + rnd.choice(words)]))
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    rows = made_up_rows(1500, 3)
    odd = [(5000, None, None), (5001, "", 7), (5002, "IDIOT! " * 30_000, None)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows + odd], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows + odd], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, labels, labels.doc_id % 5 != 0).collect()}
    assert len(got) == len(rows) + len(odd)
    held_out = [(got[i] >= 0.5, y) for i, _, y in rows if i % 5 == 0]
    assert np.mean([p == y for p, y in held_out]) > 0.97
    assert got[5000] < 0.5 and got[5001] < 0.5 < got[5002]


def test_without_labels_the_lexicon_decides(spark):
    docs = spark.createDataFrame([(1, "you idiot"), (2, "kind words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, none).collect()}
    assert got[1] > 0.5 > got[2]
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_echoing_voters_share_a_vote():
    rnd = np.random.default_rng(0)
    truth = rnd.random(4000) < 0.2
    voters = [np.where(truth, rnd.random(4000) < 0.6, rnd.random(4000) < 0.02) for _ in range(4)]
    votes = np.column_stack([*voters, voters[0], voters[0]]).astype(float)
    posterior = toxicity.label_model(votes, 0.2)
    assert np.mean((posterior > 0.5) == truth) > 0.9

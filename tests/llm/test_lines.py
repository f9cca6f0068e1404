import random
from collections import Counter

from tidewater.llm import lines

SPACES = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line).strip(SPACES)


def made_up_texts():
    """Invented documents that share lines, in several spellings."""
    rnd = random.Random(8)
    shared = ["Subscribe now", "É une ligne", "x", "a | b"]
    texts = []
    for i in range(70):
        own = [f"line {rnd.randrange(400)}" for _ in range(rnd.randint(0, 6))]
        for s in shared:
            if rnd.random() < .2:
                own += [rnd.choice([s, s.upper() if s.isascii() else s, f"\t{s} \r", s + "\x0b"])] * rnd.randint(1, 3)
        rnd.shuffle(own)
        texts.append("\n".join(own))
    return texts + [None, "", "\n", "\n\n x \n", "É UNE LIGNE", "x\n" * 30_000] + texts[:8]


def test_equals_counting_in_python(spark, monkeypatch):
    monkeypatch.setattr(lines, "FANOUT", 2)
    texts = made_up_texts()
    split = [(t or "").split("\n") for t in texts]
    count = Counter(k for own in split for k in {key(x) for x in own} if k)
    want = {}
    for i, own in enumerate(split):
        kept = [x for x in own if count[key(x)] < 10]
        want[i] = ("\n".join(kept), len(own), len(own) - len(kept))
    docs = spark.createDataFrame([(i, t, 5, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, h1 int, kept string")
    got = {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs, batches=5).collect()}
    assert got == want
    assert lines.drop_shared_lines(docs.limit(0)).count() == 0


def test_runs_keep_counts_through_merges(spark):
    runs = lines.LineRuns(min_docs=3, fanout=2)
    for batch in ([1, 1, 2], [1, 3], [2, 3, 1], [2, 4], [3]):
        runs.add(spark.createDataFrame([(k, k) for k in batch], "h1 long, h2 int"))
    assert {r.h1 for r in runs.frequent().collect()} == {1, 2, 3}


def test_documents_keep_columns_of_any_name(spark):
    rows = [(i, f"own {i}\nshared", 9, "k") for i in range(12)] + [(20, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string")
    got = lines.drop_shared_lines_from(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(i, f"own {i}", len(f"own {i}"), "k") for i in range(12)] + [(20, None, None, None)]

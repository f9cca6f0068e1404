import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import ann


def brute(vectors, k):
    ids = np.array(sorted(vectors))
    unit = np.array([vectors[i] for i in ids], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for at in np.flatnonzero(ids % 20 == 0):
        score = np.round(unit @ unit[at], 12)
        order = [j for j in np.lexsort((ids, -score)) if j != at][:k]
        out[int(ids[at])] = [(int(ids[j]), score[j]) for j in order]
    return out


def test_recall_and_exact_scores(spark):
    rnd = np.random.default_rng(1)
    centres = rnd.standard_normal((20, 24))
    made = (centres[rnd.integers(0, 20, 4000)] + 0.7 * rnd.standard_normal((4000, 24))).astype(np.float32)
    made[100:180] = made[100]
    vectors = dict(enumerate(made.tolist()))
    odd = {9000: None, 9020: [0.0] * 24, 9040: [float("nan")] * 24, 9060: [None] * 24, 9080: [1.0], 9100: []}
    table = spark.createDataFrame([(i, v, 3, "x") for i, v in (vectors | odd).items()],
                                  "vec_id long, embedding array<float>, rank int, tree string").repartition(6)
    got = {}
    for r in ann.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    want = brute(vectors, 5)
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert got[100] == want[100] and got[120] == want[120]
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want]) >= 0.9


def test_every_length_has_neighbours(spark):
    rnd = np.random.default_rng(2)
    sizes = {0: (8, 900), 1000: (6, 300), 2000: (3, 4)}
    made = {first: dict(enumerate(rnd.standard_normal((n, size)).tolist(), first)) for first, (size, n) in sizes.items()}
    table = spark.createDataFrame([row for own in made.values() for row in own.items()], "vec_id long, embedding array<double>")
    got = {}
    for r in ann.nearest(table, F.col("vec_id") % 20 == 0, visited=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    assert got == {q: near for own in made.values() for q, near in brute(own, 5).items()}


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    found = ann.nearest(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(2, 1.0), (1, 0.707107)]
    assert ann.nearest(table.limit(0), F.lit(True)).count() == 0


def test_a_query_lists_no_more_leaves_on_a_larger_table(spark, monkeypatch):
    monkeypatch.setattr(ann, "SAMPLE", 500)
    monkeypatch.setattr(ann, "LEAF", 1)
    table = spark.range(3000).select("id", F.array([F.rand(i) - 0.5 for i in range(12)]).alias("vector"))
    listed = [forest.visits(ann.VISITED) for rows in (1500, 3000) for forest in ann._forests(table.limit(rows)).values()]
    assert len(listed) == 2 and listed[0] == listed[1]

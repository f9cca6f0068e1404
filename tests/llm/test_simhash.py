import random
import re

import xxhash
from pyspark.sql import functions as F

from tidewater.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(prints, bits):
    """Smallest reachable id by plain search over all pairs."""
    out = {}
    for start in sorted(prints):
        todo = [start] if start not in out else []
        while todo:
            i = todo.pop()
            if i not in out:
                out[i] = start
                todo += [j for j in prints if j not in out and (prints[i] ^ prints[j]).bit_count() <= bits]
    return out


def made_up_texts():
    """Invented word salad: copies, light edits, and odd rows."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "ß", " x", "日本"]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 120))) for _ in range(60)]
    for t in texts[:25]:
        words = t.split(" ")
        for _ in range(3):
            edited = list(words)
            edited[rnd.randrange(len(edited))] = "edit"
            texts.append("\n".join(edited).upper() if rnd.random() < .3 else " ".join(edited))
    return texts + [None, "", " \t\n", "one", "One", "a b c", "x " * 90_000] + texts[:5]


def test_groups_equal_a_search_over_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i * 3 + 1, t, 9, "f") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id int, fingerprint string")
    want = {i * 3 + 1: fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == groups(want, 4)


def test_crowded_segments_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rnd = random.Random(3)
    base = rnd.getrandbits(64)
    prints = {base}
    while len(prints) < 150:
        prints.add(rnd.choice(sorted(prints)) ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))))
    want = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in want.items()],
                                  "id long, fingerprint long")
    roots = {r.node: r.root for r in simhash.components(simhash.near_links(table)).collect()}
    assert {i: roots.get(i, i) for i in want} == groups(want, 4)


def test_segments_cover_every_distance():
    for bits in range(0, 9):
        for segments in range(1, 6):
            plan = simhash.segment_plan(bits, segments)
            assert sum(w for _, w, _ in plan) == 64
            assert sum(r + 1 for _, _, r in plan) == bits + 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_path(spark):
    path = spark.range(0, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = simhash.components(path).collect()
    assert len(found) == 400 and {r.root for r in found} == {0}

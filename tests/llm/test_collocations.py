import random
import re
from collections import Counter

from tidewater.llm.collocations import mine_collocations


def by_hand(docs, least, longest, top):
    counts, sizes = {}, Counter()
    for text, lang in docs:
        lang, lower = lang or "und", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= own[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark):
    rnd = random.Random(2)
    words = ["New", "york", "city", "hall", "é", "a", "a", "the", "The", "x\x1cy"]
    docs = [("".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rnd.randrange(60))),
             rnd.choice(["en", "fr", None, "und"])) for _ in range(150)]
    docs += [("grand old duke of york " * 30, "en"), ("grand old duke of york", None), (None, "en"), ("", "xx"), ("a " * 500, "aa")]
    frame = spark.createDataFrame(docs, "text string, lang string").repartition(4)
    for least, longest, top in ((20, 5, 2000), (5, 4, 7)):
        rows = mine_collocations(frame, least=least, longest=longest, top=top).collect()
        assert sorted(tuple(r) for r in rows) == by_hand(docs, least, longest, top)


def test_products_of_counts_may_pass_64_bits(spark):
    from tidewater.llm import collocations
    from pyspark.sql import functions as F

    a, n = 9_000_000_000_000_000, 8_000_000_000_000_000_123
    row = spark.range(1).select(F.lit(a).alias("a"), F.lit(n).alias("n"), F.array(F.lit(a + 5), F.lit(a)).alias("heads"),
                                F.array(F.lit(a + 7), F.lit(a)).alias("tails")).select(F.expr(collocations._WEAKEST_CUT)).first()[0]
    assert (row.score, row.l, row.r) == (1000 * a * n // ((a + 5) * (a + 7)), a + 5, a + 7)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([("to be or not to be " * 8, "en", 1, 2)], "text string, lang string, a int, key int")
    assert mine_collocations(docs, least=8).first().phrase
    assert mine_collocations(docs.limit(0)).count() == 0

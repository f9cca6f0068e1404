"""Benchmark passages in a corpus, also with other numbers, names or units.

Numbers, names and units become typed placeholders, so a question that was
only given new parameters keeps its template.  Windows of template words are
matched by hash.  The words behind the placeholders must then agree: within
one copy, each name or unit of the benchmark item stands for one of the text,
and windows where it stands for another do not count.  Two of them may become
the same.  Numbers are free, as equal ones can be different quantities.
Windows without a template, because they are short or hold placeholders only,
match with the same words only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land

WINDOW = 5
SIMILARITY = 0.8
# Benchmark windows that a broadcast holds; more are joined by shuffling them and the documents' windows.
BROADCAST_WINDOWS = 1_000_000

# Units of measure, time and money, as they follow a number.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
         "ml l liter liters litre litres gallon gallons cup cups s sec min h hr second seconds minute minutes "
         "hour hours day days week weeks month months year years mph kph kmh percent "
         "usd eur gbp cent cents dollar dollars euro euros").split()

# Punctuation that a word loses at both ends.
MARKS = ".,;:!?()[]{}\"'*#&%$|<>-_/"

# A word's template as a number, from the word and the one before it.  Capitals
# at the start of a sentence do not make a name, and units that are also common
# words need a number before them.  Comparisons spare most words the patterns.
NUMBER, NAME, UNIT = 1, 2, 3
_CODE = fr"""CASE
    WHEN word IS NULL OR word = '' THEN NULL
    WHEN word >= '0' AND word < ':' THEN {NUMBER}L
    WHEN (word < '[' OR word > '~') AND word RLIKE '^\\p{{Lu}}\\p{{Ll}}' AND NOT before RLIKE '[.!?:]\\W*$'
        THEN {NAME}L
    WHEN lower(word) IN ({", ".join(map(repr, UNITS))})
        AND (length(word) > 1 AND lower(word) != 'in' OR before RLIKE '[0-9]') THEN {UNIT}L
    ELSE xxhash64(lower(word)) END"""
# The word itself as a number.
_LITERAL = "CASE WHEN word != '' THEN xxhash64(lower(word)) END"

# Places of a copy's windows, ``held``, without those where a value stands for
# another one than in most windows.  Few copies have such values.
_CONSISTENT = """CASE WHEN size(pairs) = size(array_distinct(pairs.a)) THEN held.item_at
    ELSE transform(array(transform(pairs, p -> struct(p.a AS a, size(filter(held, h -> array_contains(h.pairs, p))) AS n,
                                                      p.b AS b))),
        counted -> filter(held, h -> NOT exists(h.pairs, p -> exists(counted, most -> most.a = p.a AND most.b != p.b
            AND NOT exists(counted, c -> c.a = p.a AND struct(c.n, c.b) > struct(most.n, most.b))))).item_at)[0] END"""


def _per_word(table: DataFrame, value: str) -> DataFrame:
    """``id`` and ``words``: ``value`` for every word of ``text`` that is more
    than punctuation."""
    return (table.select("id", F.split("text", r"\s+").alias("raw"))
            .select("id", "raw", F.transform("raw", lambda w: F.btrim(w, F.lit(MARKS))).alias("bare"))
            .select("id", F.expr(f"zip_with(bare, concat(array('.'), raw), (word, before) -> {value})").alias("words")))


def _exploded(table: DataFrame, value: str, sizes: list[int], element: str, field: str = "") -> DataFrame:
    """``id, n, size, at, element`` for every window of every size.  ``value``
    makes a word from its ``{code}``, which is a template in full windows only."""
    def words(size: int) -> DataFrame:
        own = _per_word(table, value.format(code=_CODE if size == WINDOW else _LITERAL))
        return own.select("id", F.expr(f"filter(words, w -> w{field} IS NOT NULL)").alias("words"))

    def windows(size: int) -> str:
        codes = ", ".join(f"words[i + {k}]{field}" for k in range(size))
        each = element.format(size=size, codes=codes)
        # A filter on the length would be pushed below the templates and make them twice.
        return f"""transform(if(size(words) < {size}, cast(array() AS array<int>),
                   sequence(0, size(words) - {size})), i -> {each})"""

    each = [words(size).select("id", F.size("words").alias("n"), F.lit(size).alias("size"),
                         F.posexplode(F.expr(windows(size))).alias("at", "element")) for size in sizes]
    return reduce(DataFrame.union, each)


def template_hashes(table: DataFrame, sizes: list[int]) -> DataFrame:
    """Template windows of ``id, text``: ``id, size, at, hash``."""
    found = _exploded(table, "{code}", sizes, "xxhash64({codes})")
    return found.select("id", "size", "at", F.col("element").alias("hash"))


def template_windows(table: DataFrame, sizes: list[int]) -> DataFrame:
    """As :func:`template_hashes`, with ``n``, the words of the text, and
    ``slots``, the values behind the window's placeholders."""
    found = _exploded(table, "struct({code} AS code, lower(word) AS word)", sizes,
                      "struct(xxhash64({codes}) AS hash, slice(words, i + 1, {size}) AS own)", ".code")
    return found.select("id", "n", "size", "at", "element.hash", F.transform(
        "element.own", lambda w: F.when(w["code"].isin(NUMBER, NAME, UNIT), w["word"])).alias("slots"))


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, similarity``.

    ``similarity`` is the share of the item's five-word template windows that
    the document repeats with consistent values; pairs below the given one are
    left out.  An item of fewer words is one window, and it and windows of
    placeholders only need the item's own words.  Null and empty texts and
    items match nothing, equal items are each reported, and rows that share an
    id count as one document.  Empty tables give an empty result; other
    columns are ignored.
    """
    begin(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    windows = land(template_windows(items, list(range(1, WINDOW + 1)))
                   .where(F.col("size") == F.least("n", F.lit(WINDOW)))
                   .select(F.col("id").alias("item_id"), (F.col("n") - F.col("size") + 1).alias("windows"), "size",
                           F.col("at").alias("item_at"), "hash", F.col("slots").alias("item_slots")), "decontaminate")
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect()) or [WINDOW]
    few = windows.count() <= BROADCAST_WINDOWS

    def matched(found: DataFrame, known: DataFrame) -> DataFrame:
        return found.join(F.broadcast(known) if few else known.hint("merge"), ["hash", "size"])

    # Texts that repeat enough templates of an item are few; only they are
    # read again for the values.
    likely = (matched(template_hashes(docs, sizes), windows.drop("item_slots"))
              .groupBy("id", "item_id", "windows").agg(F.size(F.collect_set("item_at")).alias("places"))
              .where(F.col("places") >= similarity * F.col("windows")).select("id").distinct())
    likely = land(likely, "decontaminate")
    again = (matched(template_windows(docs.join(likely, "id", "left_semi"), sizes), windows)
             .where("exists(item_slots, s -> s IS NULL) OR item_slots = slots"))
    pairs = F.expr("""filter(zip_with(item_slots, slots, (a, b) -> struct(a, b)),
                             p -> p.a IS NOT NULL AND NOT (p.a >= '0' AND p.a < ':'))""")
    copies = (again.groupBy("id", "item_id", "windows", (F.col("at") - F.col("item_at")).alias("shift"))
              .agg(F.collect_set(F.struct("item_at", pairs.alias("pairs"))).alias("held"))
              .withColumn("pairs", F.expr("array_distinct(flatten(held.pairs))"))
              .withColumn("places", F.expr(_CONSISTENT)))
    return (copies.groupBy("id", "item_id", "windows")
            .agg((F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("windows")).alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .select(F.col("id").alias("doc_id"), "item_id", "similarity"))

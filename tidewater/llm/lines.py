"""Removal of lines that many documents share.

Line counts are kept in levelled runs, like a log-structured merge tree.
Documents arrive in batches.  A batch counts its lines, leaves out those that
the runs already hold as frequent (a merge anti-join), and adds the rest as a
new sorted run.  When a level is full, its runs are merged into one of the
next level, so a line is rewritten only once per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import begin, land

MIN_DOCS = 10
# Pieces of the documents that lines are marked in.
PIECES = 16
BATCHES = 4
FANOUT = 4
# What a key loses at both ends.
SPACES = " \t\n\x0b\x0c\r"
_KEY = ["h1", "h2"]


class LineRuns:
    """Document counts of line keys in levelled sorted runs."""

    def __init__(self, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _frequent(self, runs: list[DataFrame]) -> list[DataFrame]:
        return [r.where(F.col("docs") >= self.min_docs).select(*_KEY) for r in runs]

    def _write(self, counts: DataFrame) -> DataFrame:
        return land(counts.sortWithinPartitions(*_KEY), "line_runs")

    def add(self, keys: DataFrame) -> None:
        """Add a batch: ``h1, h2`` once for each document that has the line."""
        counts = keys.groupBy(*_KEY).agg(F.count("*").alias("docs"))
        known = self._frequent([r for level in self.levels for r in level])
        if known:
            counts = counts.join(reduce(DataFrame.union, known), _KEY, "left_anti")
        run, depth = self._write(counts), 0
        while True:
            if depth == len(self.levels):
                self.levels.append([])
            self.levels[depth].append(run)
            if len(self.levels[depth]) < self.fanout:
                return
            run, self.levels[depth] = self._write(self._merged(self.levels[depth])), []
            depth += 1

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy(*_KEY).agg(F.sum("docs").alias("docs"))

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents over all batches."""
        return self._frequent([self._merged([r for level in self.levels for r in level])])[0]


def line_keys(docs: DataFrame) -> DataFrame:
    """One row per line of ``docs`` (``id, text``): the row's own key ``r1,
    r2``, the line's place, its hashed key, and whether it is the key's first
    line in the document.  Empty keys have null hashes."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    keys = F.transform(F.split(F.translate("text", upper, upper.lower()), "\n"),
                       lambda line, i: F.struct(F.btrim(line, F.lit(SPACES)).alias("key"), i.alias("i")))
    hashed = F.array_sort(F.transform(keys, lambda k: F.struct(
        F.when(k["key"] != "", F.xxhash64(k["key"])).alias("h1"), F.hash(k["key"]).alias("h2"), k["i"].alias("i"))))
    return (docs.select(*_row_key(), hashed.alias("lines"))
            .select("r1", "r2", "lines", F.posexplode("lines").alias("at", "line"))
            .select("r1", "r2", "line.*", (
                (F.col("at") == 0) | ~F.get("lines", F.col("at") - 1)["h1"].eqNullSafe(F.col("line.h1"))
                | (F.get("lines", F.col("at") - 1)["h2"] != F.col("line.h2"))).alias("first")))


def _row_key():
    """Rows of equal id and text share a key and lose the same lines."""
    return F.xxhash64("id", "text").alias("r1"), F.hash("text", "id").alias("r2")


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents.

    A key is the line without white space at its ends and with A-Z in lower
    case; empty keys are never dropped.  Returns ``doc_id, kept, n_lines,
    n_dropped`` for every row: the other lines joined by line breaks, the
    number of lines before, and how many went.  Null and empty texts have one
    empty line.  Rows of equal id and text count as one document, others as
    their own.  An empty table gives an empty result; other columns are
    ignored.
    """
    begin(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    lines = land(line_keys(docs), "lines")
    runs = LineRuns(min_docs)
    counted = lines.where("first and h1 is not null")
    for batch in range(batches):
        runs.add(counted.where(F.pmod("r1", F.lit(batches)) == batch))
    # A very common line has copies in every piece of the documents, so no task gets them all.
    shared = runs.frequent().withColumn("drop", F.lit(True)).withColumn(
        "piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PIECES - 1).cast("long"))))
    flags = (lines.withColumn("piece", F.pmod("r1", F.lit(PIECES))).join(shared, [*_KEY, "piece"], "left")
             .groupBy("r1", "r2").agg(F.collect_set(F.struct("i", F.col("drop").isNotNull().alias("drop"))).alias("flags"))
             .where(F.exists("flags", lambda f: f["drop"]))
             .withColumn("flags", F.array_sort("flags")))
    found = docs.select("id", "text", *_row_key()).join(flags, ["r1", "r2"], "left")
    every = F.split("text", "\n")
    # Joining an array leaves out its nulls.
    kept = F.array_join(F.zip_with(every, "flags", lambda line, flag: F.when(~flag["drop"], line)), "\n")
    return found.select(F.col("id").alias("doc_id"), F.coalesce(kept, "text").alias("kept"),
                        F.size(every).cast("long").alias("n_lines"),
                        F.coalesce(F.size(F.filter("flags", lambda f: f["drop"])), F.lit(0)).cast("long").alias("n_dropped"))


def drop_shared_lines_from(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with its columns, its ``text`` without shared lines, and
    ``n_chars`` to match.  Null texts stay null; rows that share an id are
    taken for copies.  Columns may have any names."""
    kept = drop_shared_lines(docs, **options).where("n_dropped > 0").select("doc_id", "kept").dropDuplicates(["doc_id"])
    changed = docs.alias("docs").join(kept.alias("found"), F.col("docs.doc_id") == F.col("found.doc_id"), "left")
    left, text = {c: F.col(f"docs.`{c}`") for c in docs.columns}, F.col("found.kept")
    left["text"] = F.coalesce(text, left["text"])
    if "n_chars" in left:
        left["n_chars"] = F.coalesce(F.length(text).cast("long"), left["n_chars"])
    return changed.select(*[column.alias(c) for c, column in left.items()])

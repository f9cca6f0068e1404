"""The corpus operators applied to whole tables of a data folder.

Every function takes ``(spark, data_dir)`` and reads ``documents``,
``pages``, ``embeddings``, ``benchmark`` or ``labels`` there, one Parquet file
or folder each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (ann, collocations, decontaminate, html_text, lines, passages, periodic, pieces, simhash,
                           substrings, token_files, toxicity, warc)
from tidewater.sources.tables import read_table


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its 100-byte repeats."""
    return substrings.remove_repeats(read_table(spark, data_dir, "documents")).drop("kept")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, tokenizer("piece_bpe_32k.model"), restored_col="restored")
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "restored")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files."""
    files = token_files.write_token_files(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(files, with_ids=False)


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that ten documents share."""
    kept = lines.drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontaminate.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding."""
    return ann.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as its archive record gives it back."""
    return warc.read_archives(warc.write_archives(read_table(spark, data_dir, "pages")), with_payload=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = toxicity.score(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


# The run with the most periods; the first of equals, as runs are in order of start and period.
_MOST_PERIODS = """
aggregate(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>), (best, run) ->
  IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))
"""


def collapsed_runs(docs: DataFrame) -> DataFrame:
    """What is left of every document without periodic repeats, and its run
    with the most periods."""
    found = periodic.collapse_runs(docs).withColumn("best", F.expr(_MOST_PERIODS))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.mine_collocations(read_table(spark, data_dir, "documents"))


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    kept = passages.remove_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

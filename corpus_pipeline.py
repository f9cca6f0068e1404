"""Corpus cleaning pipeline: from raw documents to token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps; the last returns them with their SentencePiece ids.  :func:`run` writes
the result of every stage as Parquet, so the next one starts from files.

Null and empty texts, repeated rows and further columns pass through all stages;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import decontaminate, lines, pieces, simhash, toxicity
from tidewater.llm.queries import tokenizer
from tidewater.llm.storage import begin, land
from tidewater.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    scores = toxicity.score(docs, read_table(spark, data_dir, "labels"))
    return docs.join(scores.where("score >= 0.5").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents share; documents keep their other lines."""
    return lines.drop_shared_lines_from(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.
    Documents without words are duplicates of each other."""
    others = simhash.near_duplicate_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontaminate.find_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document that is left."""
    return pieces.encode(docs, tokenizer("piece_bpe_32k.model")).select("doc_id", "piece_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    begin(spark)
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = land(stage(spark, docs, data_dir), "pipeline")
    return docs

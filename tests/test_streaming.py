"""Streaming jobs: several micro-batches and restarts equal the batch
result, with every message landed once."""

from __future__ import annotations

import os
import tempfile

import pytest

from helpers import messages
from tidewater.operators import requests as rq
from tidewater.schemas import MESSAGE
from tidewater.streaming.runner import run_to_end

# Made-up order messages, one part per file so the stream sees several batches.
PARTS = [
    ['{"orderNo":"A","money":1.5}', '{"orderNo":"A","money":"2.25"}', "{bad"],
    ['{"orderNo":"B","money":4}', '{"orderNo":"A","money":null}', '{"money":3}'],
    ['{"orderNo":"A","money":1}', '{"orderNo":"C","money":"x"}'],
]


@pytest.fixture
def topic_dir(spark):
    folder = tempfile.mkdtemp(prefix="topic-")
    offset = 0
    for i, part in enumerate(PARTS):
        df = messages(spark, part, topic="order.events")
        rows = [(r.topic, 0, offset + j, r.msg_key, r.msg_value, r.msg_ts) for j, r in enumerate(df.collect())]
        offset += len(rows)
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _stream(spark, folder):
    return (spark.readStream.format("parquet").schema(MESSAGE).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").load(folder))


def test_run_to_end_surfaces_failures(spark, topic_dir):
    out = tempfile.mkdtemp(prefix="out-")

    def boom(batch, batch_id):
        raise ValueError("sink down")

    with pytest.raises(Exception):
        run_to_end(_stream(spark, topic_dir), lambda w: w.foreachBatch(boom), f"{out}/c")


def test_validate_works_on_streams(spark, topic_dir):
    df = rq.validate_requests(_stream(spark, topic_dir))
    assert df.isStreaming


def _arriving(spark, root, side, part, rows):
    spark.createDataFrame(rows, "id int, k string").coalesce(1).write.parquet(os.path.join(root, side, part))

"""A polling source: re-run a query every few seconds and emit all of its
rows each round, tagged with the round number.

A ``rate-micro-batch`` stream supplies one tick per trigger; each
micro-batch re-runs the query and writes its rows to the folder of that
round (``poll_id`` = batch id + 1) with overwrite.  The checkpoint records
which rounds ran, so after a restart a replayed round rewrites the same
folder and later rounds continue the numbering; the landed rounds can be
read back and replayed at any time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import http

# Pause between polling rounds.
POLL_INTERVAL_SECONDS = 10


def run_rounds(spark: SparkSession, land: Callable[[int], None], checkpoint: str, rounds: int,
               interval_seconds: int = POLL_INTERVAL_SECONDS) -> None:
    """Call ``land`` with the round numbers 1 to ``rounds``, one per tick.  The
    checkpoint knows which rounds are done: one that was cut short runs again
    under its own number."""
    ticks = (spark.readStream.format("rate-micro-batch")
             .option("rowsPerBatch", "1").option("numPartitions", "1").load())

    def tick(_batch: DataFrame, batch_id: int) -> None:
        if batch_id < rounds:
            land(batch_id + 1)

    q = (ticks.writeStream.foreachBatch(tick).option("checkpointLocation", checkpoint)
         .trigger(processingTime=f"{interval_seconds} seconds").start())
    try:
        while True:
            progress = q.lastProgress
            if q.exception() is not None:
                raise RuntimeError(str(q.exception()))
            if progress is not None and progress.get("batchId", -1) >= rounds - 1:
                break
            time.sleep(0.2)
    finally:
        q.stop()


def poll(spark: SparkSession, query: Callable[[], DataFrame], out: str, checkpoint: str,
         rounds: int, interval_seconds: int = POLL_INTERVAL_SECONDS) -> None:
    """Run ``query`` once per round for ``rounds`` rounds, landing round
    ``k`` under ``out/poll_id=k``."""
    run_rounds(spark, lambda number: query().withColumn("poll_id", F.lit(number)).write.mode("overwrite").parquet(
        _round_folder(out, number)), checkpoint, rounds, interval_seconds)


def _round_folder(out: str, number: int) -> str:
    return f"{out.rstrip('/')}/poll_id={number}"


def poll_new_rows(spark: SparkSession, find: Callable[[int], DataFrame], id_col: str, out: str, checkpoint: str,
                  rounds: int, interval_seconds: int = POLL_INTERVAL_SECONDS) -> None:
    """Poll a table that grows, landing only the rows that no earlier round has
    found.  ``find`` gives the table as it stands in a round; new rows have
    greater values of ``id_col``.

    Each round notes the greatest id it has found beside the checkpoint.  A round
    that runs again reads the note of the one before, and replaces its own rows."""
    marks = f"{checkpoint.rstrip('/')}_marks"

    def land(number: int) -> None:
        table = find(number)
        before = spark.read.parquet(_round_folder(marks, number - 1)).first()["last"] if number > 1 else None
        new = table if before is None else table.where(F.col(id_col) > before)
        last = new.agg(F.max(id_col).cast("long").alias("last")).first()["last"]
        (spark.createDataFrame([(before if last is None else last,)], "last long")
         .write.mode("overwrite").parquet(_round_folder(marks, number)))
        # Rows that arrive meanwhile belong to the next round.
        found = new.limit(0) if last is None else new.where(F.col(id_col) <= last)
        found.withColumn("poll_id", F.lit(number)).write.mode("overwrite").parquet(_round_folder(out, number))

    run_rounds(spark, land, checkpoint, rounds, interval_seconds)


def read_rounds(spark: SparkSession, out: str) -> DataFrame:
    """All landed rounds, with their ``poll_id``."""
    return spark.read.parquet(out)


def poll_endpoints(spark: SparkSession, urls: DataFrame, out: str, checkpoint: str, rounds: int,
                   interval_seconds: int = POLL_INTERVAL_SECONDS, transport=None) -> None:
    """Poll every URL of ``urls`` (a ``url`` column) once per round and land
    the responses (``status``, ``body``, ``error``) with the round number;
    each round's calls run on the executors."""
    poll(spark, lambda: http.call_rows(urls, "url", "GET", transport=transport), out, checkpoint,
         rounds, interval_seconds)

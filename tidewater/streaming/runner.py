"""Start, stop and restart streaming queries.

Every query writes to a sink that tolerates replays (the file sink, or a
``foreachBatch`` that overwrites one folder per batch id) and keeps its
progress in a checkpoint folder, so a query stopped anywhere and started
again with the same checkpoint continues where it stopped: nothing is lost
and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Trigger interval of continuously running jobs: one micro-batch (and one
# checkpoint) per second.
CHECKPOINT_INTERVAL = "1 second"


def start(stream: DataFrame, configure: Callable[[DataStreamWriter], DataStreamWriter],
          checkpoint: str, until_caught_up: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``configure`` applied to its writer.

    ``until_caught_up`` processes everything available now and stops;
    otherwise the query runs on a one-second trigger until stopped.
    """
    writer = configure(stream.writeStream).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=CHECKPOINT_INTERVAL)
    return writer.start()


def run_to_end(stream: DataFrame, configure: Callable[[DataStreamWriter], DataStreamWriter],
               checkpoint: str, runs: int = 1, live: bool = False) -> None:
    """Run the query ``runs`` times against the same checkpoint, each run
    processing what is available and stopping; later runs resume from the
    checkpoint.  ``live`` runs it on the one-second trigger of lasting jobs."""
    for _ in range(max(1, runs)):
        query = start(stream, configure, checkpoint, until_caught_up=not live)
        if live:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def run_until_done(run: Callable[[], None], attempts: int) -> None:
    """Call ``run``, which continues from a checkpoint, again after a failure,
    up to ``attempts`` times in all."""
    for left in reversed(range(attempts)):
        try:
            return run()
        except StreamingQueryException:
            if not left:
                raise


def batch_folder(root: str, batch_id: int) -> str:
    """The folder a micro-batch writes; rewriting it on replay is harmless."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def console(writer: DataStreamWriter) -> DataStreamWriter:
    """Print each micro-batch (for a batch frame, use ``df.show()``)."""
    return writer.format("console").option("truncate", "false")

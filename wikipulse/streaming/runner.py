"""Starting micro-batch queries with a checkpoint and a trigger."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "availableNow"


def start_foreach_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        trigger: str = AVAILABLE_NOW, processing_time: str = "10 seconds",
                        output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``process(batch, batch_id)`` for every micro-batch.

    ``availableNow`` processes everything present at start (in as many
    micro-batches as the source limits allow) and then stops by itself;
    otherwise the query runs continuously at ``processing_time``.
    """
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc

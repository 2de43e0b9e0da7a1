"""Feed relay: landed SSE captures -> change-event topic.

Each micro-batch of new capture files is decoded into frames once; frames
that carry one JSON object are published to the topic, error frames and
rejected data go to their own outputs for monitoring.  Capture files are
tracked by the stream checkpoint, so each is picked up once per run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.operators import feed as ofeed
from wikipulse.sinks.batch_writers import BatchWriter
from wikipulse.sources.tables import spread_text
from wikipulse.streaming.runner import AVAILABLE_NOW, run_to_end, start_foreach_batch

log = logging.getLogger(__name__)


@dataclass
class RelayStats:
    relayed: int = 0
    errors: int = 0
    rejected: int = 0
    batches: list[int] = field(default_factory=list)


class FeedRelay:
    """Micro-batch step: publish valid events, report error frames and rejects."""

    def __init__(self, topic_writer: BatchWriter, error_writer: BatchWriter | None = None,
                 reject_writer: BatchWriter | None = None, wiki: str | None = None):
        """With ``wiki``, only events whose top-level ``wiki`` is exactly that string are published."""
        self.wiki = wiki
        self.topic_writer = topic_writer
        self.error_writer = error_writer
        self.reject_writer = reject_writer
        self.stats = RelayStats()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        frames = ofeed.classify_frames(ofeed.decode_frames(spread_text(batch, "body")), self.wiki).persist()
        try:
            counts = {r["kind"]: r["count"] for r in frames.groupBy("kind").count().collect()}
            self.topic_writer.write(frames.where(F.col("kind") == "relay").select(
                "capture_file", "frame_no", F.col("data").alias("value")), batch_id)
            if self.error_writer is not None:
                self.error_writer.write(frames.where(F.col("kind") == "error")
                                        .select("capture_file", "frame_no", "data"), batch_id)
            if self.reject_writer is not None:
                self.reject_writer.write(frames.where(F.col("kind") == "reject")
                                         .select("capture_file", "frame_no", "data"), batch_id)
        finally:
            frames.unpersist()
        n_errors, n_rejects = counts.get("error", 0), counts.get("reject", 0)
        self.stats.relayed += counts.get("relay", 0)
        self.stats.errors += n_errors
        self.stats.rejected += n_rejects
        self.stats.batches.append(batch_id)
        if n_errors:
            log.error("batch %s: feed sent %s error frames", batch_id, n_errors)
        if n_rejects:
            log.warning("batch %s: rejected %s frames whose data is not a JSON object", batch_id, n_rejects)


def relay_feed(captures: DataFrame, relay: FeedRelay, checkpoint: str, trigger: str = AVAILABLE_NOW) -> RelayStats:
    """Run the relay over a streaming DataFrame of ``(capture_file, received_at, body)``."""
    for writer in (relay.topic_writer, relay.error_writer, relay.reject_writer):
        if hasattr(writer, "bind"):
            writer.bind(checkpoint)
    query = start_foreach_batch(captures, relay, checkpoint, trigger=trigger)
    if trigger == AVAILABLE_NOW:
        run_to_end(query)
    return relay.stats

"""Publishing change events to a Kafka topic.

Values are published keyless as UTF-8 JSON, every in-sync replica
acknowledging, with three retries one second apart.  Needs the
spark-sql-kafka package on the classpath.  The Kafka sink is at-least-once:
a retried batch may publish some values twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.retry.backoff.ms": "1000",
    }


def to_kafka_records(events: DataFrame, header_cols: tuple[str, ...] = ("capture_file", "frame_no")) -> DataFrame:
    """``value`` as the event text; provenance columns travel as record headers."""
    present = [c for c in header_cols if c in events.columns]
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value"))
                        for c in present])
    return events.select(F.col("value").cast("string").alias("value"), headers.alias("headers"))


class KafkaTopicWriter:
    """Micro-batch writer that publishes each batch's ``value`` rows to a topic."""

    def __init__(self, bootstrap_servers: str, topic: str):
        self.options = kafka_sink_options(bootstrap_servers, topic)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        to_kafka_records(batch).write.format("kafka").options(**self.options).save()

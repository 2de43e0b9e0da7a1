"""A topic landed as Parquet files, for use where no broker is reachable.

Each relayed value is appended with the place it came from.  Partitions and
offsets are a broker's to assign, so the files have none; read back with
``sources.topic.read_landed_topic_stream`` those columns are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.sinks.batch_writers import ScopedFolders


class LandedTopicWriter(ScopedFolders):
    def __init__(self, root: str, topic: str, key_cols: tuple[str, ...] = ("capture_file", "frame_no")):
        self.root = root
        self.topic = topic
        self.key_cols = key_cols

    def write(self, batch: DataFrame, batch_id: int) -> None:
        records = batch.select(F.current_timestamp().alias("kafka_ts"), F.lit(self.topic).alias("topic"), "value",
                               *[c for c in self.key_cols if c in batch.columns])
        records.write.mode("overwrite").parquet(self.folder(self.root, batch_id))

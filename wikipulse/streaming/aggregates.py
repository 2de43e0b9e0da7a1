"""Stateful streaming aggregates over the change-event topic.

Running counts use Spark's streaming aggregation in *update* mode: the state
store (checkpointed with the stream position) holds one row per key, and
every micro-batch emits only the keys it changed, with their full count so
far.  A per-batch log of those updates is written idempotently; the current
result is each key's row from its latest batch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions import events as fe
from wikipulse.operators import events as oev
from wikipulse.operators.edits import rank_titles
from wikipulse.session import path_exists
from wikipulse.sinks.batch_writers import ParquetBatchWriter, batch_folder, latest_per_key
from wikipulse.streaming.runner import AVAILABLE_NOW, run_to_end, start_foreach_batch


def _doc() -> F.Column:
    return F.col("doc")


def _edits(records: DataFrame) -> DataFrame:
    return oev.edits(records)


def _event_time() -> F.Column:
    return fe.iso_instant(fe.as_string(_doc(), "$.meta.dt"))


def stream_folder(out_dir: str, checkpoint: str) -> str:
    """The updates of one stream; counts under another checkpoint start anew beside them."""
    return f"{out_dir.rstrip('/')}/{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def _run_updates(updates: DataFrame, out_dir: str, checkpoint: str, trigger: str) -> None:
    writer = ParquetBatchWriter(stream_folder(out_dir, checkpoint))
    query = start_foreach_batch(updates, writer.write, checkpoint, trigger=trigger, output_mode="update")
    if trigger == AVAILABLE_NOW:
        run_to_end(query)


def _read_latest(spark: SparkSession, out_dir: str, keys: list[str], empty_schema: str) -> DataFrame:
    """Each key's row from its latest batch; ``empty_schema`` when no batch ran."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], empty_schema)
    return latest_per_key(spark.read.parquet(out_dir), keys)


def edits_per_wiki_counts(records: DataFrame) -> DataFrame:
    """Streaming running count of edit records per wiki (null is a group)."""
    return (_edits(records).select(fe.as_string(_doc(), "$.wiki").alias("wiki"))
            .groupBy("wiki").agg(F.count(F.lit(1)).alias("edits")))


def run_edits_per_wiki(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                       trigger: str = AVAILABLE_NOW) -> DataFrame:
    counts = edits_per_wiki_counts(records)
    _run_updates(counts, out_dir, checkpoint, trigger)
    return _read_latest(spark, stream_folder(out_dir, checkpoint), ["wiki"], "wiki string, edits bigint")


def hourly_edit_windows(records: DataFrame) -> DataFrame:
    """Streaming edits per wiki per one-hour event-time window, however late."""
    e = _edits(records).select(fe.as_string(_doc(), "$.wiki").alias("wiki"), _event_time().alias("event_time")) \
        .where(F.col("event_time").isNotNull())
    return (e.groupBy("wiki", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("edits"))
            .select("wiki", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "edits"))


def run_hourly_edit_windows(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                            trigger: str = AVAILABLE_NOW) -> DataFrame:
    _run_updates(hourly_edit_windows(records), out_dir, checkpoint, trigger)
    return _read_latest(spark, stream_folder(out_dir, checkpoint), ["wiki", "window_start"],
                        "wiki string, window_start timestamp, window_end timestamp, edits bigint")


def final_edit_windows(records: DataFrame, watermark_delay: str = "1 hour") -> DataFrame:
    """Hourly edits per wiki, each window emitted once when the watermark passes it.

    Events later than the watermark (maximum event time seen minus
    ``watermark_delay``) are dropped, which bounds the state.  Spark compares
    a micro-batch's rows with the watermark of the batch before it, so a late
    event is dropped from the batch after the one that moved the watermark.
    """
    e = (_edits(records).select(fe.as_string(_doc(), "$.wiki").alias("wiki"), _event_time().alias("event_time"))
         .where(F.col("event_time").isNotNull()).withWatermark("event_time", watermark_delay))
    return (e.groupBy("wiki", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("edits"))
            .select("wiki", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "edits"))


def run_final_edit_windows(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                           watermark_delay: str = "1 hour", trigger: str = AVAILABLE_NOW) -> DataFrame:
    windows = final_edit_windows(records, watermark_delay)
    writer = windows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime="1 minute")
    query = writer.start(out_dir)
    if trigger == AVAILABLE_NOW:
        run_to_end(query)
    return spark.read.parquet(out_dir)


def first_arrivals(records: DataFrame) -> DataFrame:
    """Streaming first arrival per event id of edit records.

    Arrival order is ``(kafka_ts, kafka_partition, kafka_offset)``.  Edits
    without ``meta.id`` are keyed by their own position, so all are kept.
    """
    e = _edits(records).select("kafka_ts", "kafka_partition", "kafka_offset", "value",
                               fe.as_string(_doc(), "$.meta.id").alias("event_id"))
    key = F.coalesce(F.concat(F.lit("id:"), F.col("event_id")),
                     F.concat_ws(":", F.lit("pos"), F.col("kafka_partition"), F.col("kafka_offset")))
    first = F.min(F.struct("kafka_ts", "kafka_partition", "kafka_offset", "event_id", "value"))
    return e.groupBy(key.alias("dedup_key")).agg(first.alias("f")).select(
        "dedup_key", F.col("f.kafka_partition").alias("kafka_partition"),
        F.col("f.kafka_offset").alias("kafka_offset"), F.col("f.event_id").alias("event_id"),
        F.col("f.value").alias("line"))


def run_edit_dedup(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                   trigger: str = AVAILABLE_NOW) -> DataFrame:
    _run_updates(first_arrivals(records), out_dir, checkpoint, trigger)
    schema = "dedup_key string, kafka_partition int, kafka_offset bigint, event_id string, line string"
    return _read_latest(spark, stream_folder(out_dir, checkpoint), ["dedup_key"], schema).drop("dedup_key")


@dataclass
class RankingState:
    """Where the running ranking of a stream keeps its per-batch output."""
    updates_dir: str
    ranking_dir: str
    n: int = 10


class RankingStep:
    """Micro-batch step keeping the top ``n`` titles up to date.

    Counts only grow, so a title that is neither in the previous top ``n``
    nor updated in this batch cannot enter it: the new ranking is the top
    ``n`` of the previous ranking merged with this batch's updated counts.
    Each batch's work is bounded by ``n`` plus the titles it touched.
    """

    def __init__(self, state: RankingState):
        self.state = state
        self.last_ranked: int | None = None

    def _latest_before(self, spark: SparkSession, batch_id: int) -> int | None:
        if not path_exists(spark, self.state.ranking_dir):
            return None
        done = spark.read.parquet(self.state.ranking_dir)
        return done.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Ranking of the latest earlier batch (looked up once after a restart)."""
        if self.last_ranked is None or self.last_ranked >= batch_id:
            self.last_ranked = self._latest_before(spark, batch_id)
        if self.last_ranked is None:
            return None
        return spark.read.parquet(batch_folder(self.state.ranking_dir, self.last_ranked))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ParquetBatchWriter(self.state.updates_dir).write(batch, batch_id)
        updated = spark.read.parquet(batch_folder(self.state.updates_dir, batch_id))
        prev = self._previous(spark, batch_id)
        pool = updated
        if prev is not None:
            pool = updated.unionByName(prev.select("title", "edits").join(updated.select("title"), "title", "left_anti"))
        ranking = rank_titles(pool, self.state.n)
        ranking.write.mode("overwrite").parquet(batch_folder(self.state.ranking_dir, batch_id))
        self.last_ranked = batch_id


def title_counts(records: DataFrame) -> DataFrame:
    """Streaming running count of edits per non-null string title."""
    return (_edits(records).select(fe.string_value(_doc(), "$.title").alias("title"))
            .where(F.col("title").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("edits")))


def run_most_edited_pages(spark: SparkSession, records: DataFrame, state: RankingState, checkpoint: str,
                          trigger: str = AVAILABLE_NOW) -> DataFrame:
    state = RankingState(stream_folder(state.updates_dir, checkpoint), stream_folder(state.ranking_dir, checkpoint), state.n)
    step = RankingStep(state)
    query = start_foreach_batch(title_counts(records), step, checkpoint, trigger=trigger, output_mode="update")
    if trigger == AVAILABLE_NOW:
        run_to_end(query)
    return current_ranking(spark, state)


def current_ranking(spark: SparkSession, state: RankingState) -> DataFrame:
    """The ranking written by the latest micro-batch."""
    if not path_exists(spark, state.ranking_dir):
        return spark.createDataFrame([], "rank int, title string, edits bigint")
    rankings = spark.read.parquet(state.ranking_dir)
    last = rankings.agg(F.max("batch_id")).first()[0]
    return rankings.where(F.col("batch_id") == last).select("rank", "title", "edits")


# DuckDB statements of the final results over a ``change_events`` view: the
# same as batch aggregates, whatever the micro-batch boundaries.
_EDITS_SQL_CTE = """
valid AS MATERIALIZED (
  SELECT * FROM change_events WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), edit_events AS MATERIALIZED (
  SELECT *, json_extract_string(value, '$.wiki') AS wiki, json_extract_string(value, '$.meta.id') AS event_id,
         TRY_CAST(json_extract_string(value, '$.meta.dt') AS TIMESTAMPTZ) AS event_time
  FROM valid WHERE json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'edit'
)"""

EDITS_PER_WIKI_SQL = f"""
WITH {_EDITS_SQL_CTE}
SELECT wiki, count(*) AS edits FROM edit_events GROUP BY wiki
"""

EDIT_HOURLY_WINDOWS_SQL = f"""
WITH {_EDITS_SQL_CTE}
SELECT wiki, date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS edits
FROM edit_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

EDIT_DEDUP_SQL = f"""
WITH {_EDITS_SQL_CTE}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS n
  FROM edit_events
)
SELECT kafka_partition, kafka_offset, event_id, value AS line
FROM ranked WHERE event_id IS NULL OR n = 1
"""

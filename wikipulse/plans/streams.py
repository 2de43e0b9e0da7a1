"""Streaming jobs run over the stored topic and capture tables.

The change-event table is read as a stream of topic records (its file is the
topic's landed records), the feed-capture table as a stream of captures.
Each job keeps its checkpoint and outputs in a fresh folder under the
cluster's checkpoint root, runs with ``availableNow`` and returns its stored
result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.operators import edits as oe
from wikipulse.session import is_folder, path_exists, scratch_dir
from wikipulse.sinks.batch_writers import CsvWriter, KeyedTableWriter, NdjsonWriter, ParquetBatchWriter, read_csv_extract
from wikipulse.sinks.landed_topic import LandedTopicWriter
from wikipulse.sources.captures import read_capture_table_stream
from wikipulse.sources.edit_log import read_edit_log
from wikipulse.sources.tables import CHANGE_EVENTS, FEED_CAPTURES, table_path
from wikipulse.sources.topic import read_landed_topic_stream
from wikipulse.streaming import aggregates as agg
from wikipulse.streaming.capture import CaptureStats, EditCapture, capture_edits
from wikipulse.streaming.relay import FeedRelay, relay_feed
from wikipulse.operators.events import with_parsed_json

log = logging.getLogger(__name__)

TOPIC = "wiki_changes"


#: Files of a stored table that one micro-batch takes at most.
FILES_PER_BATCH = 200


def _table_files(spark: SparkSession, tables_dir: str, name: str) -> dict[str, str | None]:
    """Where a stream finds a table: its folder of part files, or the single file.

    Spark does not stream a single file by its own path, so that one is picked
    by name from the folder around it.
    """
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return {"path": path, "file_glob": None}
    return {"path": tables_dir, "file_glob": f"{name}.parquet"}


def topic_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The change-event table read as a stream of topic records."""
    return read_landed_topic_stream(spark, **_table_files(spark, tables_dir, CHANGE_EVENTS),
                                    max_files_per_trigger=files_per_batch)


def capture_stream(spark: SparkSession, tables_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The feed-capture table read as a stream of captures."""
    return read_capture_table_stream(spark, **_table_files(spark, tables_dir, FEED_CAPTURES),
                                     max_files_per_trigger=files_per_batch)


def run_edit_capture(spark: SparkSession, records: DataFrame, work: str, wiki: str | None = None) -> CaptureStats:
    """Capture edits of ``records`` into ``<work>/edit_log`` with quarantine and checkpoint."""
    capture = EditCapture(NdjsonWriter(f"{work}/edit_log"), ParquetBatchWriter(f"{work}/quarantine"), wiki=wiki)
    return capture_edits(records, capture, f"{work}/checkpoint")


def edit_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NDJSON edit log stored by a capture over the whole topic."""
    work = scratch_dir(spark, "edit-capture")
    stats = run_edit_capture(spark, topic_stream(spark, tables_dir), work)
    log.info("stored %s edits, quarantined %s records", stats.edits_stored, stats.rejected)
    return read_edit_log(spark, f"{work}/edit_log")


def edit_capture_drain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain everything on the topic, stop, and show that a rerun adds nothing."""
    work = scratch_dir(spark, "edit-drain")
    first = run_edit_capture(spark, topic_stream(spark, tables_dir), work)
    again = run_edit_capture(spark, topic_stream(spark, tables_dir), work)
    log.info("drain stored %s edits; rerun stored %s", first.edits_stored, again.edits_stored)
    if again.edits_stored:
        raise RuntimeError("a rerun over the same checkpoint stored edits again")
    return read_edit_log(spark, f"{work}/edit_log")


def processed_edit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits stored and records quarantined by one capture run."""
    work = scratch_dir(spark, "edit-count")
    stats = run_edit_capture(spark, topic_stream(spark, tables_dir), work)
    return spark.createDataFrame([(stats.edits_stored, stats.rejected)], "edits_stored bigint, rejected bigint")


def edit_capture_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits written per micro-batch into a keyed table, each record exactly once."""
    work = scratch_dir(spark, "edit-table")
    writer = KeyedTableWriter(f"{work}/edits")
    capture = EditCapture(writer, ParquetBatchWriter(f"{work}/quarantine"),
                          columns=("kafka_partition", "kafka_offset", "wiki", "title", "line"))
    capture_edits(topic_stream(spark, tables_dir), capture, f"{work}/checkpoint")
    log.info("rows written per batch: %s", writer.rows_per_batch)
    return writer.read(spark)


#: Fields of the CSV extract, unless the caller chooses others.
EXTRACT_FIELDS = ("wiki", "title", "user", "timestamp", "bot", "comment")


def edit_csv_extract(spark: SparkSession, tables_dir: str, header: tuple[str, ...] = EXTRACT_FIELDS) -> DataFrame:
    """The edits of the topic, stored as CSV with the chosen fields and read back."""
    work = scratch_dir(spark, "edit-extract")
    capture_edits(topic_stream(spark, tables_dir), EditCapture(CsvWriter(f"{work}/csv", list(header))), f"{work}/checkpoint")
    return read_csv_extract(spark, f"{work}/csv", list(header))


def edit_dedup_by_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits with redelivered copies removed, the first arrival of each event kept."""
    work = scratch_dir(spark, "edit-dedup")
    return agg.run_edit_dedup(spark, topic_stream(spark, tables_dir), f"{work}/updates", f"{work}/checkpoint") \
        .select("kafka_partition", "kafka_offset", "event_id", "line")


def edits_per_wiki_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running edits per wiki kept by a streaming aggregation."""
    work = scratch_dir(spark, "wiki-counts")
    return agg.run_edits_per_wiki(spark, topic_stream(spark, tables_dir), f"{work}/updates", f"{work}/checkpoint")


def edit_hourly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming edits per wiki per event-time hour, late events included."""
    work = scratch_dir(spark, "hourly-windows")
    return agg.run_hourly_edit_windows(spark, topic_stream(spark, tables_dir), f"{work}/updates",
                                       f"{work}/checkpoint")


def edit_windows_with_watermark(spark: SparkSession, tables_dir: str, watermark_delay: str = "1 hour") -> DataFrame:
    """Hourly edits per wiki emitted once final; events past the watermark are dropped."""
    work = scratch_dir(spark, "final-windows")
    return agg.run_final_edit_windows(spark, topic_stream(spark, tables_dir), f"{work}/windows",
                                      f"{work}/checkpoint", watermark_delay)


def most_edited_pages_stream(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The top-``n`` titles kept up to date by a stream over the topic."""
    work = scratch_dir(spark, "ranking")
    state = agg.RankingState(f"{work}/updates", f"{work}/ranking", n)
    return agg.run_most_edited_pages(spark, topic_stream(spark, tables_dir), state, f"{work}/checkpoint")


def edit_trend_report(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Capture the edit log, read it back and build the top-``n`` report lines."""
    work = scratch_dir(spark, "trend-report")
    run_edit_capture(spark, topic_stream(spark, tables_dir), work)
    return trend_report(spark, f"{work}/edit_log", n)


def trend_report(spark: SparkSession, log_dir: str, n: int = 10) -> DataFrame:
    """Report rows ``(rank, title, edits, report_line)`` from an NDJSON edit log.

    Lines that are not JSON objects are skipped and counted; a missing log
    gives no rows and an error message instead of a failure.
    """
    docs = with_parsed_json(read_edit_log(spark, log_dir, missing_ok=True), "line")
    totals = docs.agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_valid").alias("events")).first()
    if totals["lines"] == 0:
        log.error("edit log %s is missing or empty; run the edit capture first", log_dir)
    skipped = totals["lines"] - totals["events"]
    if skipped:
        log.warning("skipped %s malformed lines", skipped)
    log.info("processed %s events", totals["events"])
    ranked = oe.rank_titles(oe.count_titles(docs.where("is_valid")), n)
    return ranked.withColumn("report_line", oe.report_line(F.col("rank"), F.col("title"), F.col("edits")))


def run_feed_relay(spark: SparkSession, captures: DataFrame, work: str, wiki: str | None = None) -> None:
    """Relay captures into ``<work>/topic`` with error and reject outputs and a checkpoint."""
    relay = FeedRelay(LandedTopicWriter(f"{work}/topic", TOPIC), ParquetBatchWriter(f"{work}/errors"),
                      ParquetBatchWriter(f"{work}/rejects"), wiki)
    stats = relay_feed(captures, relay, f"{work}/checkpoint")
    log.info("relayed %s events, %s error frames, %s rejects", stats.relayed, stats.errors, stats.rejected)


def read_relayed(spark: SparkSession, work: str) -> DataFrame:
    """Relayed rows ``(capture_file, frame_no, value)`` of a relay's landed topic."""
    if not path_exists(spark, f"{work}/topic"):
        return spark.createDataFrame([], "capture_file string, frame_no int, value string")
    return spark.read.parquet(f"{work}/topic").select("capture_file", "frame_no", "value")


def feed_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every valid change event of the landed captures to the topic."""
    work = scratch_dir(spark, "feed-relay")
    run_feed_relay(spark, capture_stream(spark, tables_dir), work)
    return read_relayed(spark, work)


def feed_edit_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the captures to the topic, then capture the topic's edits into the log."""
    work = scratch_dir(spark, "feed-capture")
    run_feed_relay(spark, capture_stream(spark, tables_dir), work)
    topic = read_landed_topic_stream(spark, f"{work}/topic", recursive=True)
    run_edit_capture(spark, topic, f"{work}/capture")
    return read_edit_log(spark, f"{work}/capture/edit_log")



def one_wiki_trend_report(spark: SparkSession, tables_dir: str, wiki: str | None = "enwiki", n: int = 10,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Publish only one wiki's events of the feed, store its edits and rank its most edited pages.

    ``files_per_batch`` bounds the batches of the relay and of the capture; the
    report is the same for any value.
    """
    work = scratch_dir(spark, "one-wiki-report")
    run_feed_relay(spark, capture_stream(spark, tables_dir, files_per_batch), work, wiki)
    topic = read_landed_topic_stream(spark, f"{work}/topic", max_files_per_trigger=files_per_batch, recursive=True)
    capture = EditCapture(NdjsonWriter(f"{work}/edit_events.jsonl"), ParquetBatchWriter(f"{work}/quarantine"))
    capture_edits(topic, capture, f"{work}/capture-checkpoint")
    return trend_report(spark, f"{work}/edit_events.jsonl", n)


# The edits of a ``change_events`` view with the default fields, as the CSV extract returns them.
EDIT_CSV_EXTRACT_SQL = """
WITH valid AS MATERIALIZED (
  SELECT value FROM change_events WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
)
SELECT nullif(value ->> 'wiki', '') AS wiki, nullif(value ->> 'title', '') AS title, nullif(value ->> 'user', '') AS "user",
       value ->> 'timestamp' AS "timestamp", value ->> 'bot' AS bot, nullif(value ->> 'comment', '') AS comment
FROM valid WHERE json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'edit'
"""

# DuckDB statement of the report over a ``change_events`` view: the top ten
# titles of the stored edits, with the formatted line.
EDIT_TREND_REPORT_SQL = """
WITH valid AS MATERIALIZED (
  SELECT value FROM change_events WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), edit_events AS (
  SELECT CASE WHEN json_type(value, '$.title') = 'VARCHAR' THEN json_extract_string(value, '$.title') END AS title
  FROM valid WHERE json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'edit'
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, title) AS INTEGER) AS rank, title, count(*) AS edits
  FROM edit_events WHERE title IS NOT NULL GROUP BY title ORDER BY edits DESC, title LIMIT 10
)
SELECT rank, title, edits,
       lpad(CAST(rank AS VARCHAR), 2, ' ') || '. ' || rpad(title, CAST(greatest(length(title), 60) AS INTEGER), ' ')
         || ' | Edits: ' || CAST(edits AS VARCHAR) AS report_line
FROM ranked
"""

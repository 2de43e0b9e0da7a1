"""Batch jobs over landed feed captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators import feed as ofeed
from wikipulse.sources.tables import FEED_CAPTURES, read_parsed_table, read_table


def sse_frame_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per frame of every capture: event name, id and joined data."""
    frames = ofeed.decode_frames(read_parsed_table(spark, tables_dir, FEED_CAPTURES))
    return frames.select("capture_file", "frame_no", "event", "event_id", "data")


def feed_error_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error frames the feed sent, for monitoring."""
    return ofeed.error_frames(ofeed.decode_frames(read_parsed_table(spark, tables_dir, FEED_CAPTURES)))


def feed_capture_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capture file: frame counts by kind and whether it was cut off."""
    return ofeed.capture_health(read_parsed_table(spark, tables_dir, FEED_CAPTURES))


def feed_capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the previous capture in the same folder, to spot capture outages."""
    return ofeed.capture_gaps(read_table(spark, tables_dir, FEED_CAPTURES).select("capture_file", "received_at"))

"""Input tables stored as ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_LINES = "dump_lines"
LANDED_FILES = "landed_files"
PAGEVIEW_FACTS = "pageview_facts"
CHANGE_EVENTS = "change_events"
FEED_CAPTURES = "feed_captures"
WIKI_SITES = "wiki_sites"

#: Text that a partition holds on average at most, where rows are dealt by the size of their text.
PARTITION_TEXT_BYTES = 32 * 1024 * 1024


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; columns keep their stored names and types."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it yields fewer partitions.

    A table stored as one large row group is read by a single task, so the
    CPU-heavy parsing that follows would run on one core.  Scans that already
    give at least one partition per core are returned unchanged, so large
    inputs never pay for the extra round-robin shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def partitions_for(text_bytes: int | None) -> int:
    """Partitions that so much text fills, at least one."""
    return max(1, math.ceil((text_bytes or 0) / PARTITION_TEXT_BYTES))


def text_partitions(df: DataFrame, column: str) -> int:
    """Partitions that the text in ``column`` fills, measured by one pass over it."""
    return partitions_for(df.agg(F.sum(F.octet_length(column))).first()[0])


def spread_text(df: DataFrame, column: str) -> DataFrame:
    """Deal rows evenly over the cores, in partitions that stay small however large ``df`` is.

    For rows that are parsed and then kept.  The number of partitions of a scan
    does not tell their size: all rows of a row group are in one of them, and
    the other splits of the file are empty.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, text_partitions(df, column)))


def read_parsed_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``read_table`` for inputs whose rows are parsed (dump lines, JSON, captures)."""
    return spread(read_table(spark, tables_dir, name))

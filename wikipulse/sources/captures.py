"""Readers for landed captures of the server-sent change feed.

A capture is one file holding about forty SSE frames.  Captures can be read
from capture files (one row per file via ``wholetext``) or from a table of
``(capture_file, received_at, body)`` rows; both give the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

CAPTURE_SCHEMA = StructType([
    StructField("capture_file", StringType()),
    StructField("received_at", TimestampType()),
    StructField("body", StringType()),
])


def read_capture_table_stream(spark: SparkSession, path: str, file_glob: str | None = None,
                              max_files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Streaming capture rows from Parquet files of ``(capture_file, received_at, body)``."""
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select("capture_file", "received_at", "body")


def read_capture_files_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming capture rows from all files under ``root``, one row per file.

    ``capture_file`` is the file's path below ``root``; ``received_at`` its
    modification time.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(root)
    root_path = root.rstrip("/").split(":", 1)[-1] if root.startswith("file:") else root.rstrip("/")
    path = F.col("_metadata.file_path")
    rel = F.substring(path, F.instr(path, root_path) + F.lit(len(root_path)), F.lit(1 << 30))
    return df.select(rel.alias("capture_file"), F.col("_metadata.file_modification_time").alias("received_at"),
                     F.col("value").alias("body"))

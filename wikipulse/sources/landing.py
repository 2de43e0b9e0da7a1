"""Listing of files already landed in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType
from pyspark.errors import AnalysisException

LISTING_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("file_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("landed_at", TimestampType()),
])


def list_landed_files(spark: SparkSession, landing_root: str, file_glob: str = "*.gz") -> DataFrame:
    """``(path, file_name, size_bytes, landed_at)`` of non-empty files under ``landing_root``.

    Uses the binary-file source with only metadata columns selected, so file
    contents are never read and the listing itself is distributed.  Spark's
    file scans skip zero-byte files, so they are not listed; the fetch checks
    each target path before downloading, so an empty landed file still counts
    as landed there.
    """
    try:
        df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", file_glob).load(landing_root))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    path = F.regexp_replace(F.col("path"), r"\Afile:", "")
    return df.select(path.alias("path"), F.substring_index(path, "/", -1).alias("file_name"),
                     F.col("length").alias("size_bytes"), F.col("modificationTime").alias("landed_at"))

"""Reader for the NDJSON edit log written by the edit capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wikipulse.session import path_exists

LOG_SCHEMA = StructType([StructField("line", StringType())])


def read_edit_log(spark: SparkSession, log_dir: str, missing_ok: bool = False) -> DataFrame:
    """``line`` per stored event; lines are split on ``\\n`` only.

    The log is a folder of per-batch subfolders of text files, or any folder or file of NDJSON.  With
    ``missing_ok`` an absent log reads as empty instead of raising.
    """
    if missing_ok and not path_exists(spark, log_dir):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true") \
        .text(log_dir).withColumnRenamed("value", "line")

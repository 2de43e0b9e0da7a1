"""Reader for the date-partitioned pageview fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from wikipulse.session import path_exists

# Column order as the table reads back: the partition column comes last.
FACT_SCHEMA = StructType([
    StructField("project", StringType()),
    StructField("page_title", StringType()),
    StructField("view_counts", LongType()),
    StructField("view_date", DateType()),
])


def read_fact_table(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """All fact rows, or one date's.

    On a ``view_date``-partitioned table the date filter prunes to that one
    partition directory.  A missing table reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], FACT_SCHEMA)
    df = spark.read.schema(FACT_SCHEMA).parquet(path)
    if day is not None:
        df = df.where(F.col("view_date") == F.lit(day))
    return df

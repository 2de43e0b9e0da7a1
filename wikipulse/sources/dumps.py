"""Reader for landed hourly pageview dump files.

Landing layout: ``<root>/YYYY/MM/DD/pageviews-YYYYMMDD-HH0000.gz``; the date
and hour exist only in the path.  Files are read as text lines (gzip is
decoded by the Hadoop codec and never split; small files are packed several
to a task) and the day directories are selected by path, so only the wanted
days are listed and read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from wikipulse.functions.dumps import DUMP_FILE_NAME_FORMAT

RAW_LINES_SCHEMA = StructType([StructField("path", StringType()), StructField("line", StringType())])


def day_dir(day: date) -> str:
    return f"{day:%Y}/{day:%m}/{day:%d}"


def day_dirs_glob(landing_roots: str, days: list[date]) -> str:
    """Glob of the day directories of ``days`` under every matching landing root.

    ``landing_roots`` is a path glob matching the landing roots (for example
    ``/landing/*/*``).  Globbing directories rather than files keeps listing
    to one entry per root and day.
    """
    if not days:
        raise ValueError("no days to read")
    dirs = [day_dir(d) for d in sorted(set(days))]
    dir_part = dirs[0] if len(dirs) == 1 else "{" + ",".join(dirs) + "}"
    return f"{landing_roots.rstrip('/')}/{dir_part}"


def dump_name_filter(days: list[date], hour: int | None = None) -> str:
    """File-name filter: every gzip file, or only the given hour's file of each day."""
    if hour is None:
        return "*.gz"
    names = sorted({DUMP_FILE_NAME_FORMAT.format(ymd=f"{d:%Y%m%d}", hour=hour) for d in days})
    return names[0] if len(names) == 1 else "{" + ",".join(names) + "}"


def read_dump_lines(spark: SparkSession, landing_roots: str, days: list[date],
                    hour: int | None = None) -> DataFrame:
    """``(path, line)`` for every line of the selected dump files.

    Lines are split on ``\\n`` only.  A selection that matches no directory
    gives an empty frame instead of an error, so a missing day is a no-op for
    callers.
    """
    reader = spark.read.option("lineSep", "\n").option("pathGlobFilter", dump_name_filter(days, hour))
    try:
        df = reader.text(day_dirs_glob(landing_roots, days))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], RAW_LINES_SCHEMA)
        raise
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))

"""Landing-zone bookkeeping: expected dump files, gaps and empty files.

Expected files are generated on the executors with ``sequence`` and
``explode``, one row per shard, day and hour, so the manifest scales with the
number of shards and days instead of being built on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import dumps as fd
from wikipulse.operators.dumps import dump_file_dates

# Public origin of the hourly pageview dumps; a file's URL is
# <base>/YYYY/YYYY-MM/pageviews-YYYYMMDD-HH0000.gz
DEFAULT_BASE_URL = "https://dumps.wikimedia.org/other/pageviews"


def expected_files(roots: DataFrame, first_day: date, last_day: date, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Manifest of the hourly files each landing root should hold.

    ``roots`` has a column ``root`` (plus any key columns to carry along);
    the result adds ``view_date, hour, filename, url, path``.
    """
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY")))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23)))
    d = F.col("view_date")
    ymd = F.date_format(d, "yyyyMMdd")
    filename = F.concat(F.lit("pageviews-"), ymd, F.lit("-"), F.format_string("%02d", F.col("hour")), F.lit("0000.gz"))
    url = F.concat(F.lit(base_url.rstrip("/") + "/"), F.date_format(d, "yyyy"), F.lit("/"),
                   F.date_format(d, "yyyy-MM"), F.lit("/"), F.col("filename"))
    path = F.concat(F.col("root"), F.lit("/"), F.date_format(d, "yyyy/MM/dd"), F.lit("/"), F.col("filename"))
    return (roots.withColumn("view_date", days).withColumn("hour", hours)
            .withColumn("filename", filename).withColumn("url", url).withColumn("path", path))


def landing_shards(landed: DataFrame) -> DataFrame:
    """Distinct shards named in landed paths."""
    return landed.select(fd.shard_of_path(F.col("path")).alias("shard")).where(F.col("shard").isNotNull()).distinct()


def shard_manifest(landed: DataFrame, first_day: date, last_day: date, base_url: str = DEFAULT_BASE_URL,
                   pageviews_root: str = "/landing/pageviews") -> DataFrame:
    """Expected files of every shard named in the landing listing, under ``<pageviews_root>/<shard>``."""
    shards = landing_shards(landed).withColumn("root", F.concat(F.lit(pageviews_root.rstrip("/") + "/"), "shard"))
    return expected_files(shards, first_day, last_day, base_url).select(
        "shard", "view_date", "hour", "filename", "url", "path")


def pending_dump_files(landed: DataFrame, first_day: date, last_day: date, base_url: str = DEFAULT_BASE_URL,
                       pageviews_root: str = "/landing/pageviews") -> DataFrame:
    """Expected files of every known shard that are not landed yet (any size counts as landed)."""
    expected = shard_manifest(landed, first_day, last_day, base_url, pageviews_root)
    have = (landed.select(fd.shard_of_path(F.col("path")).alias("shard"), fd.base_name(F.col("path")).alias("filename"))
            .where(F.col("shard").isNotNull()).distinct())
    return (expected.join(have, ["shard", "filename"], "left_anti")
            .select("shard", "view_date", "hour", "filename", "url", "path"))


def empty_landed_files(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed files with no data line, with their latest listing's size and time."""
    latest = F.max(F.struct("landed_at", "size_bytes"))
    listed = landed.groupBy("path").agg(latest.alias("l")).select(
        "path", F.col("l.size_bytes").alias("size_bytes"), F.col("l.landed_at").alias("landed_at"))
    with_data = lines.select("path").distinct()
    return listed.join(with_data, "path", "left_anti")


def hours_without_data(landed: DataFrame, lines: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """``(shard, view_date, hour)`` of known shards for which no dump line arrived."""
    shards = landing_shards(landed).withColumn("root", F.lit(""))
    expected = expected_files(shards, first_day, last_day).select("shard", "view_date", "hour")
    # Paths are decoded after the distinct, once per file.  The join keys are
    # compared null-safely so that Spark infers no not-null filter on them:
    # such a filter would be pushed below the distinct and decode every line.
    # Expected keys are never null, so the result is the same.
    arrived = (dump_file_dates(lines.select("path"))
               .select(fd.shard_of_path(F.col("path")).alias("a_shard"), F.col("view_date").alias("a_date"),
                       F.col("hour").alias("a_hour"))
               .distinct())
    same = ((F.col("shard").eqNullSafe(F.col("a_shard"))) & (F.col("view_date").eqNullSafe(F.col("a_date")))
            & (F.col("hour").eqNullSafe(F.col("a_hour"))))
    return expected.join(arrived, same, "left_anti")


# DuckDB statements over ``landed_files`` and ``dump_lines`` views.
EMPTY_LANDED_FILES_SQL = """
WITH latest AS (
  SELECT path, max({'t': landed_at, 's': size_bytes}) AS l FROM landed_files GROUP BY path
)
SELECT path, l.s AS size_bytes, l.t AS landed_at FROM latest
WHERE path NOT IN (SELECT DISTINCT path FROM dump_lines)
"""

_EXPECTED_SQL_CTE = """
shards AS (
  SELECT DISTINCT regexp_extract(path, 'shard-[0-9]{4}') AS shard FROM landed_files
  WHERE regexp_matches(path, 'shard-[0-9]{4}')
), days AS (
  SELECT CAST(d AS DATE) AS view_date FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) t(d)
), hours AS (
  SELECT CAST(h AS INTEGER) AS hour FROM range(0, 24) t(h)
), expected AS (
  SELECT shard, view_date, hour,
         'pageviews-' || strftime(view_date, '%Y%m%d') || '-' || lpad(CAST(hour AS VARCHAR), 2, '0') || '0000.gz' AS filename
  FROM shards, days, hours
)"""

LANDING_MANIFEST_SQL = f"""
WITH {_EXPECTED_SQL_CTE.replace('{first}', '2024-03-01').replace('{last}', '2024-03-16')}
SELECT e.shard, e.view_date, e.hour, e.filename,
       '{DEFAULT_BASE_URL}/' || strftime(e.view_date, '%Y') || '/' || strftime(e.view_date, '%Y-%m') || '/' || e.filename AS url,
       '/landing/pageviews/' || e.shard || '/' || strftime(e.view_date, '%Y/%m/%d') || '/' || e.filename AS path
FROM expected e
"""

PENDING_DUMP_FILES_SQL = f"""
WITH {_EXPECTED_SQL_CTE.replace('{first}', '2024-03-01').replace('{last}', '2024-03-16')}, have AS (
  SELECT DISTINCT regexp_extract(path, 'shard-[0-9]{{4}}') AS shard, regexp_extract(path, '[^/]*$') AS filename
  FROM landed_files
)
SELECT e.shard, e.view_date, e.hour, e.filename,
       '{DEFAULT_BASE_URL}/' || strftime(e.view_date, '%Y') || '/' || strftime(e.view_date, '%Y-%m') || '/' || e.filename AS url,
       '/landing/pageviews/' || e.shard || '/' || strftime(e.view_date, '%Y/%m/%d') || '/' || e.filename AS path
FROM expected e ANTI JOIN have h ON e.shard = h.shard AND e.filename = h.filename
"""

DUMP_HOURS_WITHOUT_DATA_SQL = f"""
WITH {_EXPECTED_SQL_CTE.replace('{first}', '2024-03-01').replace('{last}', '2024-03-14')}, files AS (
  SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS file_name FROM dump_lines
), arrived AS (
  SELECT DISTINCT regexp_extract(path, 'shard-[0-9]{{4}}') AS shard,
         TRY_CAST(try_strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS view_date,
         TRY_CAST(regexp_extract(regexp_extract(file_name, '(?s)[0-9]{{8}}(.*)', 1), '^[^-]*-([0-9]{{2}})', 1) AS INTEGER) AS hour
  FROM files
)
SELECT e.shard, e.view_date, e.hour FROM expected e
ANTI JOIN arrived a ON e.shard = a.shard AND e.view_date = a.view_date AND e.hour = a.hour
"""

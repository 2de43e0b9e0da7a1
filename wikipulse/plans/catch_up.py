"""Nightly catch-up: fetch what is missing, load the days that changed, audit the table.

Every step can be repeated.  Files that landed stay as they are, a loaded day is
replaced by the same rows, and a run that failed half-way is simply run again.
"""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikipulse.functions import dumps as fd
from wikipulse.operators.landing import empty_landed_files, pending_dump_files
from wikipulse.plans.fetch import fetch_files
from wikipulse.plans.pageview_load import days_between, load_dump_days
from wikipulse.session import scratch_dir
from wikipulse.sources.facts import read_fact_table

log = logging.getLogger(__name__)


def wanted_files(landed: DataFrame, lines: DataFrame, first_day: date, last_day: date, base_url: str) -> DataFrame:
    """``(path, url, view_date, replace)``: files not landed yet, and landed ones without a line.

    Each shard has its own folder under ``base_url``.  Empty files are replaced at their own paths.
    """
    name = fd.base_name(F.col("path"))
    empty = empty_landed_files(landed, lines).select("path", fd.date_from_file_name(name).alias("view_date"), F.lit(True).alias("replace"))
    missing = pending_dump_files(landed, first_day, last_day).select("path", "view_date", F.lit(False).alias("replace"))
    url = F.concat_ws("/", F.lit(base_url.rstrip("/")), fd.shard_of_path(F.col("path")), F.date_format("view_date", "yyyy"),
                      F.date_format("view_date", "yyyy-MM"), name)
    wanted = missing.unionByName(empty.where(F.col("view_date").between(F.lit(first_day), F.lit(last_day))))
    return wanted.select("path", url.alias("url"), "view_date", "replace")


def day_spans(days: list[date]) -> list[tuple[date, date]]:
    """First and last day of each stretch of neighbouring days."""
    spans: list[tuple[date, date]] = []
    for day in sorted(days):
        if spans and day - spans[-1][1] == timedelta(days=1):
            spans[-1] = spans[-1][0], day
        else:
            spans.append((day, day))
    return spans


def catch_up(spark: SparkSession, wanted: DataFrame, landing_zone: str, landing_roots: str, table: str,
             first_day: date, last_day: date, parallelism: int = 8) -> DataFrame:
    """Fetch the ``wanted`` files, load every day that needs it and describe each day of the range.

    ``landing_zone`` is put before the wanted paths, and ``landing_roots`` is a
    glob of the landing roots in it.  A day is loaded when a file arrived for it
    or when the table has no row of it.  Other dates keep their rows.
    """
    report = scratch_dir(spark, "catch-up") + "/fetched"
    fetched = fetch_files(wanted, parallelism, root=landing_zone)
    fetched.write.parquet(report)
    fetched = spark.read.parquet(report).join(wanted.select("path", "view_date"), "path")
    for failed in fetched.where("status = 'failed'").select("url", "error").toLocalIterator():
        log.error("failed %s: %s", failed["url"], failed["error"])
    per_day = fetched.groupBy("view_date").agg(F.count_if(F.col("status") == "landed").alias("fetched_files"),
                                               F.count_if(F.col("status") == "failed").alias("failed_files")).collect()
    days, asked = days_between(first_day, last_day), F.col("view_date").between(F.lit(first_day), F.lit(last_day))
    present = {r["view_date"] for r in read_fact_table(spark, table).where(asked).select("view_date").distinct().collect()}
    arrived = {r["view_date"] for r in per_day if r["fetched_files"]}
    for first, last in day_spans([day for day in days if day in arrived or day not in present]):
        load_dump_days(spark, landing_roots, table, first, last)
    rows = read_fact_table(spark, table).where(asked).groupBy("view_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("view_counts").alias("total_views"),
        F.count_if(F.col("project").isNull()).alias("null_projects"), F.count_if(F.col("page_title").isNull()).alias("null_titles"))
    counts = {r["view_date"]: (r["fetched_files"], r["failed_files"]) for r in per_day}
    every = spark.createDataFrame([(day, *counts.get(day, (0, 0))) for day in days],
                                  "view_date date, fetched_files bigint, failed_files bigint")
    return every.join(rows, "view_date", "left").na.fill(0)

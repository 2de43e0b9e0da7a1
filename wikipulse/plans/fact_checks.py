"""Quality checks and roll-ups over the pageview fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators import facts as of
from wikipulse.operators import rollups as orl
from wikipulse.operators import sites as osites
from wikipulse.operators import sketches as osk
from wikipulse.operators.reconcile import reconcile_facts
from wikipulse.sources.facts import read_fact_table
from wikipulse.sources.tables import DUMP_LINES, PAGEVIEW_FACTS, WIKI_SITES, read_parsed_table, read_table, table_path

log = logging.getLogger(__name__)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_fact_table(spark, table_path(tables_dir, PAGEVIEW_FACTS))


@dataclass
class QualityReport:
    """Side outputs of the quality check; ``top_projects`` is the main result."""
    schema: DataFrame
    sample: DataFrame
    top_projects: DataFrame
    nulls: DataFrame


def run_quality_check(spark: SparkSession, fact_path: str, day: date | None = None, n: int = 10) -> QualityReport:
    """Schema, sample, top projects and null audit over one date or all dates.

    The schema is the stored one, so columns that should not be there show up.
    With ``day`` the scan is pruned to that date's partition.  A missing or
    empty table yields empty results and zero null counts.
    """
    facts = read_fact_table(spark, fact_path, day)
    if facts.isEmpty():
        log.warning("no fact rows for %s", day or "any date")
        stored = facts
    else:
        stored = spark.read.parquet(fact_path)
    return QualityReport(of.fact_schema(spark, stored), of.fact_sample(facts), of.top_projects(facts, n),
                         of.null_audit(facts))


def fact_quality_check(spark: SparkSession, tables_dir: str, day: date | None = None) -> DataFrame:
    """Quality checks over one date or all dates; returns the top projects and logs
    the schema, a ten-row sample and the null audit."""
    report = run_quality_check(spark, table_path(tables_dir, PAGEVIEW_FACTS), day)
    log.info("schema: %s", ", ".join(f"{r['column_name']} {r['data_type']}" for r in report.schema.collect()))
    for row in report.sample.collect():
        log.info("sample: %s", row.asDict())
    nulls = report.nulls.first()
    log.info("null project rows: %s, null title rows: %s", nulls["null_project_count"], nulls["null_title_count"])
    return report.top_projects


def fact_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the fact table in stored order with their SQL type names."""
    return of.fact_schema(spark, read_table(spark, tables_dir, PAGEVIEW_FACTS))


def fact_sample(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A few fact rows for a person to inspect; neither ordered nor random."""
    return of.fact_sample(_facts(spark, tables_dir), n)


def fact_sample_per_project(spark: SparkSession, tables_dir: str, n: int = 10, seed: int = 0) -> DataFrame:
    """A random sample of the same size from every project, to inspect small wikis as well as large ones."""
    return of.fact_sample_per_project(_facts(spark, tables_dir), n, seed)


def rows_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows (not views) per project; null is its own group."""
    return of.rows_per_project(_facts(spark, tables_dir))


def top_projects(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Projects with the most fact rows, ties by name with null last."""
    return of.top_projects(_facts(spark, tables_dir), n)


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a project and rows without a title, counted in one pass."""
    return of.null_audit(_facts(spark, tables_dir))


def null_project_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rows that have no project, for inspection."""
    return of.null_project_rows(_facts(spark, tables_dir))


def fact_project_filter(spark: SparkSession, tables_dir: str, project: str | None = "en") -> DataFrame:
    """Rows of one project (exact match); ``None`` keeps every row."""
    return of.project_filter(_facts(spark, tables_dir), project)


def rows_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily load audit: rows, views and rows without views per date."""
    return of.rows_per_date(_facts(spark, tables_dir))


def daily_project_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and summed views per project per day."""
    return orl.daily_project_views(_facts(spark, tables_dir))


def daily_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly-grain rows rolled up to one row per page per project per day."""
    return orl.daily_page_views(_facts(spark, tables_dir))


def top_pages_per_project_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages of every project on every day."""
    return orl.top_pages_per_project_day(_facts(spark, tables_dir), n)


def project_views_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's daily views next to the previous calendar day's."""
    return orl.project_views_day_over_day(_facts(spark, tables_dir))


def page_views_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-day views of every page on each day it was viewed."""
    return orl.page_views_rolling_7d(_facts(spark, tables_dir))


def distinct_pages_per_project_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct pages viewed per project per day."""
    return orl.distinct_pages_per_project_day(_facts(spark, tables_dir))


def approx_distinct_pages_per_project_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct pages per project per day."""
    return osk.approx_distinct_pages_per_project_day(_facts(spark, tables_dir))


def approx_view_percentiles_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-row views per project."""
    return osk.approx_view_percentiles_per_project(_facts(spark, tables_dir))


def views_by_family_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily views per wiki family and platform through the site table."""
    return osites.views_by_family_platform(_facts(spark, tables_dir), read_table(spark, tables_dir, WIKI_SITES))


def trending_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Pages whose trailing-week views grew most against the week before."""
    return orl.trending_pages(_facts(spark, tables_dir), n)


def fact_dump_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, stored fact rows against the rows that the landed dumps call for."""
    return reconcile_facts(_facts(spark, tables_dir), read_parsed_table(spark, tables_dir, DUMP_LINES))

"""Batch reports over the change-event topic's records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikipulse.operators import edits as oe
from wikipulse.operators import events as oev
from wikipulse.operators import pages as opg
from wikipulse.operators import sites as osites
from wikipulse.plans.fact_checks import _facts
from wikipulse.sources.tables import CHANGE_EVENTS, DUMP_LINES, WIKI_SITES, read_parsed_table, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parsed_table(spark, tables_dir, CHANGE_EVENTS)


def event_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose value is not one JSON object, with their position."""
    return oev.rejected(_records(spark, tables_dir))


def event_validity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health summary: records, valid events, rejects, edits, titled edits."""
    return oev.validity_counts(_records(spark, tables_dir))


def event_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events decoded into typed columns; the id defaults to ``N/A``."""
    return oev.event_fields(_records(spark, tables_dir))


def edits_with_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit records whose title key holds a non-null value."""
    return oev.edits_with_title(_records(spark, tables_dir))


def wiki_edit_filter(spark: SparkSession, tables_dir: str, wiki: str | None = "enwiki") -> DataFrame:
    """Edit log lines of one wiki; ``None`` keeps every edit."""
    return oev.wiki_edit_filter(_records(spark, tables_dir), wiki)


def late_event_report(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Events that reached the topic more than ``max_lag_seconds`` after they happened."""
    return oev.late_events(_records(spark, tables_dir), max_lag_seconds)


def edits_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit records per page title across wikis and time."""
    return oe.edits_per_page(_records(spark, tables_dir))


def most_edited_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` titles with the most edit records, ties by title."""
    return oe.most_edited_pages(_records(spark, tables_dir), n)


def most_edited_pages_first_seen(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most edited titles, ties by the arrival of their first edit."""
    return oe.most_edited_pages_first_seen(_records(spark, tables_dir), n)


def edits_per_wiki_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, bot edits and distinct titles per wiki per event day."""
    return oe.edits_per_wiki_day(_records(spark, tables_dir))


def top_edited_pages_per_wiki(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most edited titles of every wiki."""
    return oe.top_edited_pages_per_wiki(_records(spark, tables_dir), n)


def top_editors_per_wiki(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most active editors of every wiki, with a bot flag."""
    return oe.top_editors_per_wiki(_records(spark, tables_dir), n)


def bot_edit_share_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each wiki's edits made by bots."""
    return oe.bot_edit_share_per_wiki(_records(spark, tables_dir))


def edit_size_delta_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bytes added to each page by its edits, per wiki."""
    return oe.edit_size_delta_per_page(_records(spark, tables_dir))


def approx_distinct_editors_per_wiki(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct editors per wiki per event day."""
    return oe.approx_distinct_editors_per_wiki(_records(spark, tables_dir))


def approx_top_edited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavily edited titles from bounded-memory summaries, with over-estimates."""
    return oe.approx_top_edited_pages(_records(spark, tables_dir))


def viewed_and_edited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily page views next to same-day edits of the same page and wiki."""
    return osites.viewed_and_edited_pages(_facts(spark, tables_dir), _records(spark, tables_dir),
                                          read_table(spark, tables_dir, WIKI_SITES))


def edit_activity_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per wiki per UTC hour of day, with the hour's share."""
    return oe.edit_activity_by_hour_of_day(_records(spark, tables_dir))


def edit_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which two or more people edited one page, at most an hour apart."""
    return opg.edit_bursts(_records(spark, tables_dir))


def new_page_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, other editors and views of every new page in its first seven days."""
    return opg.new_page_uptake(_records(spark, tables_dir), read_parsed_table(spark, tables_dir, DUMP_LINES),
                               read_table(spark, tables_dir, WIKI_SITES))

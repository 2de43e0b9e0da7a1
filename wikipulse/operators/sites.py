"""Joins of traffic and edits with the wiki site table.

The site table is a small dimension (one row per wiki).  It is broadcast only
after its row count is checked against ``MAX_BROADCAST_ROWS``; above that the
join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions import events as fe
from wikipulse.operators import events as ops
from wikipulse.operators.dumps import PARSED_LINES_SQL_CTE

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def site_codes(sites: DataFrame) -> DataFrame:
    """``(code, platform, db_name, family)``: desktop and mobile codes of every wiki."""
    desktop = sites.select(F.col("dump_code").alias("code"), F.lit("desktop").alias("platform"), "db_name", "family")
    mobile = sites.select(F.col("mobile_code").alias("code"), F.lit("mobile").alias("platform"), "db_name", "family")
    return desktop.unionByName(mobile).where(F.col("code").isNotNull())


def views_by_family_platform(facts: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily views per wiki family and platform for projects that match a site code."""
    codes = broadcast_if_small(site_codes(sites))
    matched = (facts.where(F.col("project").isNotNull() & F.col("view_date").isNotNull())
               .join(codes, F.col("project") == F.col("code"), "inner"))
    return matched.groupBy("view_date", "family", "platform").agg(
        F.coalesce(F.sum("view_counts"), F.lit(0)).cast("bigint").alias("total_views"),
        F.count_distinct("db_name").alias("wikis"))


def unknown_project_codes(parsed_lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Project codes of parsed dump lines that no wiki owns, with lines, views and files."""
    codes = broadcast_if_small(site_codes(sites).select("code").distinct())
    unknown = (parsed_lines.where(F.col("project").isNotNull())
               .join(codes, F.col("project") == F.col("code"), "left_anti"))
    return unknown.groupBy("project").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("view_counts"), F.lit(0)).cast("bigint").alias("total_views"),
        F.count_distinct("path").alias("files"))


def viewed_and_edited_pages(facts: DataFrame, records: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily page views next to same-day edits of the same page on the same wiki.

    Both sides are aggregated to ``(wiki, view_date, page_title)`` first; the
    join then needs no further shuffle because both aggregates are already
    hash-partitioned on the join key.
    """
    codes = broadcast_if_small(site_codes(sites).select("code", "db_name"))
    views = (facts.where(F.col("project").isNotNull() & F.col("view_date").isNotNull()
                         & F.col("page_title").isNotNull())
             .join(codes, F.col("project") == F.col("code"), "inner")
             .groupBy(F.col("db_name").alias("wiki"), "view_date", "page_title")
             .agg(F.coalesce(F.sum("view_counts"), F.lit(0)).cast("bigint").alias("views")))
    doc = F.col("doc")
    edits = (ops.edits(records)
             .select(fe.as_string(doc, "$.wiki").alias("wiki"),
                     fe.utc_date(fe.iso_instant(fe.as_string(doc, "$.meta.dt"))).alias("view_date"),
                     F.replace(fe.as_string(doc, "$.title"), F.lit(" "), F.lit("_")).alias("page_title"))
             .where(F.col("wiki").isNotNull() & F.col("view_date").isNotNull() & F.col("page_title").isNotNull())
             .groupBy("wiki", "view_date", "page_title").agg(F.count(F.lit(1)).alias("edits")))
    return views.join(edits, ["wiki", "view_date", "page_title"], "inner") \
        .select("wiki", "view_date", "page_title", "views", "edits")


# DuckDB statements over ``pageview_facts``, ``dump_lines``, ``change_events``
# and ``wiki_sites`` views.
_CODES_SQL_CTE = """
codes AS (
  SELECT dump_code AS code, 'desktop' AS platform, db_name, family FROM wiki_sites WHERE dump_code IS NOT NULL
  UNION ALL
  SELECT mobile_code AS code, 'mobile' AS platform, db_name, family FROM wiki_sites WHERE mobile_code IS NOT NULL
)"""

VIEWS_BY_FAMILY_PLATFORM_SQL = f"""
WITH {_CODES_SQL_CTE}
SELECT f.view_date, c.family, c.platform, coalesce(sum(f.view_counts), 0)::BIGINT AS total_views,
       count(DISTINCT c.db_name) AS wikis
FROM pageview_facts f JOIN codes c ON f.project = c.code
WHERE f.view_date IS NOT NULL
GROUP BY f.view_date, c.family, c.platform
"""

UNKNOWN_PROJECT_CODES_SQL = f"""
WITH {PARSED_LINES_SQL_CTE}, {_CODES_SQL_CTE}
SELECT project, count(*) AS lines, coalesce(sum(view_counts), 0)::BIGINT AS total_views,
       count(DISTINCT path) AS files
FROM typed WHERE project IS NOT NULL AND project NOT IN (SELECT code FROM codes)
GROUP BY project
"""

VIEWED_AND_EDITED_PAGES_SQL = f"""
WITH {_CODES_SQL_CTE}, views AS (
  SELECT c.db_name AS wiki, f.view_date, f.page_title, coalesce(sum(f.view_counts), 0)::BIGINT AS views
  FROM pageview_facts f JOIN codes c ON f.project = c.code
  WHERE f.view_date IS NOT NULL AND f.page_title IS NOT NULL
  GROUP BY ALL
), valid AS MATERIALIZED (
  SELECT value FROM change_events WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
), edit_events AS (
  SELECT json_extract_string(value, '$.wiki') AS wiki,
         CAST(TRY_CAST(json_extract_string(value, '$.meta.dt') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS view_date,
         replace(json_extract_string(value, '$.title'), ' ', '_') AS page_title
  FROM valid
  WHERE json_type(value, '$.type') = 'VARCHAR' AND json_extract_string(value, '$.type') = 'edit'
), edits AS (
  SELECT wiki, view_date, page_title, count(*) AS edits FROM edit_events
  WHERE wiki IS NOT NULL AND view_date IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
)
SELECT wiki, view_date, page_title, views, edits FROM views JOIN edits USING (wiki, view_date, page_title)
"""

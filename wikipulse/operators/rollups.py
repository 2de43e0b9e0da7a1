"""Traffic roll-ups over the hourly-grain fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.operators.topn import top_n_per_group


def _views_sum() -> F.Column:
    return F.coalesce(F.sum("view_counts"), F.lit(0)).cast("bigint")


def daily_project_views(facts: DataFrame) -> DataFrame:
    """Rows and views per ``(view_date, project)``; null date or project is a group."""
    return facts.groupBy("view_date", "project").agg(
        F.count(F.lit(1)).alias("rows"), _views_sum().alias("total_views"))


def daily_page_views(facts: DataFrame) -> DataFrame:
    """One row per ``(view_date, project, page_title)`` with summed views and merged rows."""
    return facts.groupBy("view_date", "project", "page_title").agg(
        _views_sum().alias("total_views"), F.count(F.lit(1)).alias("fact_rows"))


def top_pages_per_project_day(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed pages of every project on every day."""
    complete = facts.where(F.col("view_date").isNotNull() & F.col("project").isNotNull()
                           & F.col("page_title").isNotNull() & F.col("view_counts").isNotNull())
    totals = complete.groupBy("view_date", "project", "page_title").agg(F.sum("view_counts").alias("total_views"))
    ranked = top_n_per_group(totals, ["view_date", "project"], [F.desc("total_views"), F.asc("page_title")], n)
    return ranked.select("view_date", "project", "rank", "page_title", "total_views")


def project_views_day_over_day(facts: DataFrame) -> DataFrame:
    """Each project's daily views next to the previous calendar day's.

    The window runs over daily totals, so a project's partition holds one row
    per day it was viewed.
    """
    daily = (facts.where(F.col("project").isNotNull() & F.col("view_date").isNotNull())
             .groupBy("project", "view_date").agg(_views_sum().alias("total_views")))
    w = Window.partitionBy("project").orderBy("view_date")
    prev_date = F.lag("view_date").over(w)
    prev = F.when(F.date_diff(F.col("view_date"), prev_date) == 1, F.lag("total_views").over(w))
    return (daily.withColumn("prev_views", prev)
            .withColumn("change", F.col("total_views") - F.col("prev_views"))
            .select("project", "view_date", "total_views", "prev_views", "change"))


def page_views_rolling_7d(facts: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day view totals per page on each day it was viewed."""
    daily = (facts.where(F.col("project").isNotNull() & F.col("page_title").isNotNull()
                         & F.col("view_date").isNotNull())
             .groupBy("project", "page_title", "view_date").agg(_views_sum().alias("total_views")))
    day_no = F.unix_date(F.col("view_date"))
    w = Window.partitionBy("project", "page_title").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "project", "page_title", "view_date", "total_views",
        F.sum("total_views").over(w).cast("bigint").alias("views_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_present"))


def distinct_pages_per_project_day(facts: DataFrame) -> DataFrame:
    """Exact distinct non-null titles per ``(view_date, project)``."""
    return (facts.where(F.col("project").isNotNull() & F.col("view_date").isNotNull())
            .groupBy("view_date", "project").agg(F.count_distinct("page_title").alias("pages")))


# DuckDB statements of the roll-ups over a ``pageview_facts`` view.
DAILY_PROJECT_VIEWS_SQL = """
SELECT view_date, project, count(*) AS rows, coalesce(sum(view_counts), 0)::BIGINT AS total_views
FROM pageview_facts GROUP BY view_date, project
"""

DAILY_PAGE_VIEWS_SQL = """
SELECT view_date, project, page_title, coalesce(sum(view_counts), 0)::BIGINT AS total_views, count(*) AS fact_rows
FROM pageview_facts GROUP BY view_date, project, page_title
"""

TOP_PAGES_PER_PROJECT_DAY_SQL = """
WITH totals AS (
  SELECT view_date, project, page_title, sum(view_counts)::BIGINT AS total_views
  FROM pageview_facts
  WHERE view_date IS NOT NULL AND project IS NOT NULL AND page_title IS NOT NULL AND view_counts IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY view_date, project ORDER BY total_views DESC, page_title) AS rank
  FROM totals
)
SELECT view_date, project, CAST(rank AS INTEGER) AS rank, page_title, total_views FROM ranked WHERE rank <= 10
"""

PROJECT_VIEWS_DAY_OVER_DAY_SQL = """
WITH daily AS (
  SELECT project, view_date, coalesce(sum(view_counts), 0)::BIGINT AS total_views
  FROM pageview_facts WHERE project IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL
)
SELECT d.project, d.view_date, d.total_views, p.total_views AS prev_views, d.total_views - p.total_views AS change
FROM daily d LEFT JOIN daily p ON p.project = d.project AND p.view_date = d.view_date - INTERVAL 1 DAY
"""

PAGE_VIEWS_ROLLING_7D_SQL = """
WITH daily AS (
  SELECT project, page_title, view_date, coalesce(sum(view_counts), 0)::BIGINT AS total_views
  FROM pageview_facts
  WHERE project IS NOT NULL AND page_title IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL
)
SELECT d.project, d.page_title, d.view_date, d.total_views, sum(w.total_views)::BIGINT AS views_7d,
       CAST(count(*) AS INTEGER) AS days_present
FROM daily d JOIN daily w
  ON w.project = d.project AND w.page_title = d.page_title
 AND w.view_date BETWEEN d.view_date - INTERVAL 6 DAY AND d.view_date
GROUP BY d.project, d.page_title, d.view_date, d.total_views
"""

DISTINCT_PAGES_PER_PROJECT_DAY_SQL = """
SELECT view_date, project, count(DISTINCT page_title) AS pages
FROM pageview_facts WHERE project IS NOT NULL AND view_date IS NOT NULL GROUP BY view_date, project
"""


def trending_pages(facts: DataFrame, n: int = 10) -> DataFrame:
    """Pages whose views over the trailing seven days grew most against the
    seven days before, per project and day the page was viewed.

    Windows run over one page's daily totals (at most one row per calendar
    day), and the per-group top-N is limited before its shuffle.
    """
    daily = (facts.where(F.col("project").isNotNull() & F.col("page_title").isNotNull()
                         & F.col("view_date").isNotNull())
             .groupBy("project", "page_title", "view_date").agg(_views_sum().alias("total_views")))
    day_no = F.unix_date(F.col("view_date"))
    page = Window.partitionBy("project", "page_title").orderBy(day_no)
    scored = daily.select(
        "project", "page_title", "view_date",
        F.sum("total_views").over(page.rangeBetween(-6, 0)).cast("bigint").alias("views_7d"),
        F.coalesce(F.sum("total_views").over(page.rangeBetween(-13, -7)), F.lit(0)).cast("bigint")
        .alias("prev_views_7d"))
    scored = scored.withColumn("growth", F.col("views_7d") - F.col("prev_views_7d"))
    ranked = top_n_per_group(scored, ["project", "view_date"], [F.desc("growth"), F.asc("page_title")], n)
    return ranked.select("project", "view_date", F.col("rank").cast("int"), "page_title", "views_7d",
                         "prev_views_7d", "growth")


TRENDING_PAGES_SQL = """
WITH daily AS (
  SELECT project, page_title, view_date, coalesce(sum(view_counts), 0)::BIGINT AS total_views
  FROM pageview_facts
  WHERE project IS NOT NULL AND page_title IS NOT NULL AND view_date IS NOT NULL GROUP BY ALL
), scored AS (
  SELECT d.project, d.page_title, d.view_date,
         coalesce(sum(w.total_views) FILTER (WHERE w.view_date >= d.view_date - INTERVAL 6 DAY), 0)::BIGINT AS views_7d,
         coalesce(sum(w.total_views) FILTER (WHERE w.view_date < d.view_date - INTERVAL 6 DAY), 0)::BIGINT AS prev_views_7d
  FROM daily d JOIN daily w
    ON w.project = d.project AND w.page_title = d.page_title
   AND w.view_date BETWEEN d.view_date - INTERVAL 13 DAY AND d.view_date
  GROUP BY d.project, d.page_title, d.view_date
), ranked AS (
  SELECT *, views_7d - prev_views_7d AS growth,
         row_number() OVER (PARTITION BY project, view_date ORDER BY views_7d - prev_views_7d DESC, page_title) AS rank
  FROM scored
)
SELECT project, view_date, CAST(rank AS INTEGER) AS rank, page_title, views_7d, prev_views_7d, growth
FROM ranked WHERE rank <= 10
"""

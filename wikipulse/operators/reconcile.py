"""Comparison of the stored fact table with the landed dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.operators.dumps import PARSED_LINES_SQL_CTE, to_fact_rows

FACT_COLUMNS = ["view_date", "project", "page_title", "view_counts"]


def reconcile_facts(facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per date, how many rows the dumps call for, how many are stored, and how many of them match.

    Both sides are compared as bags: a row that occurs ``a`` times in the dumps
    and ``b`` times in the table matches ``min(a, b)`` times, and null equals
    null.  A date is in order when ``missing_rows`` and ``surplus_rows`` are 0.
    Equal rows are counted by each task before the one shuffle that brings the
    two sides together, so no row is ever paired with another.
    """
    expected = to_fact_rows(lines).select(*FACT_COLUMNS, F.lit(1).alias("expected"), F.lit(0).alias("stored"))
    stored = facts.select(*FACT_COLUMNS, F.lit(0).alias("expected"), F.lit(1).alias("stored"))
    counted = expected.unionAll(stored).groupBy(*FACT_COLUMNS).agg(
        F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    per_date = counted.groupBy("view_date").agg(
        F.sum("expected").alias("expected_rows"), F.sum("stored").alias("stored_rows"),
        F.sum(F.least("expected", "stored")).alias("matched_rows"))
    return per_date.select("*", (F.col("expected_rows") - F.col("matched_rows")).alias("missing_rows"),
                           (F.col("stored_rows") - F.col("matched_rows")).alias("surplus_rows"))


DATED_LINES_SQL_CTE = f"""
{PARSED_LINES_SQL_CTE}, dated_lines AS (
  SELECT project, page_title, view_counts,
         CAST(try_strptime(nullif(regexp_extract(regexp_extract(path, '[^/]*$'), '([0-9]{{8}})', 1), ''), '%Y%m%d') AS DATE)
           AS view_date
  FROM typed
)"""

# Copies are numbered, so that the n-th copy on one side meets the n-th copy on the other.
FACT_DUMP_RECONCILE_SQL = f"""
WITH {DATED_LINES_SQL_CTE}, expected AS (
  SELECT *, row_number() OVER (PARTITION BY project, page_title, view_counts, view_date) AS copy FROM dated_lines
), stored AS (
  SELECT *, row_number() OVER (PARTITION BY project, page_title, view_counts, view_date) AS copy FROM pageview_facts
), sides AS (
  SELECT coalesce(e.view_date, s.view_date) AS view_date, e.copy AS e, s.copy AS s
  FROM expected e FULL JOIN stored s
    ON e.project IS NOT DISTINCT FROM s.project AND e.page_title IS NOT DISTINCT FROM s.page_title
   AND e.view_counts IS NOT DISTINCT FROM s.view_counts AND e.view_date IS NOT DISTINCT FROM s.view_date AND e.copy = s.copy
)
SELECT view_date, count(e) AS expected_rows, count(s) AS stored_rows, count(*) FILTER (WHERE e = s) AS matched_rows,
       count(*) FILTER (WHERE s IS NULL) AS missing_rows, count(*) FILTER (WHERE e IS NULL) AS surplus_rows
FROM sides GROUP BY view_date
"""

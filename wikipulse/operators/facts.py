"""Quality checks over the pageview fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


SCHEMA_ROWS = StructType([
    StructField("ordinal", IntegerType()),
    StructField("column_name", StringType()),
    StructField("data_type", StringType()),
])


def fact_schema(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """One row per column in stored order: ordinal, exact name, SQL type name."""
    rows = [(i, f.name, f.dataType.simpleString().lower()) for i, f in enumerate(facts.schema.fields, start=1)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def fact_sample(facts: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows for a person to look at; neither ordered nor random."""
    return facts.limit(n)


def fact_sample_per_project(facts: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` random rows of every project, or all where it has fewer, with the project's row count.

    Every stored row gets a random waiting time, and the ``n`` shortest of a
    project are drawn.  The times come from a hash of the row and the seed, so the
    sample does not depend on how rows are ordered or stored.  Equal rows are
    counted first.  The shortest of ``c`` waiting times follow one another after
    pauses with means ``1/c, 1/(c-1), ...``, so no more than ``n`` are made however
    often a row repeats.
    """
    if n < 1:
        raise ValueError("the sample needs at least one row per project")
    fields = ["page_title", "view_counts", "view_date"]
    rows = facts.groupBy("project", *fields).agg(F.count(F.lit(1)).alias("copies"))

    def pause(k):
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), k, "project", *fields), 11)
        return -F.log(1 - bits / F.lit(float(2 ** 53))) / (F.col("copies") - k + 1)

    pauses = F.transform(F.sequence(F.lit(1).cast("bigint"), F.least("copies", F.lit(n))), pause)
    times = F.transform("pauses", lambda _, k: F.aggregate(F.slice("pauses", 1, k + 1), F.lit(0.0), lambda a, x: a + x))
    drawn = rows.withColumn("pauses", pauses).select("project", *fields, F.explode(times).alias("time"))
    order = Window.partitionBy("project").orderBy("time", *fields)
    sample = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
    counts = rows_per_project(facts).select(F.col("project").alias("counted"), F.col("row_count").alias("project_rows"))
    return (sample.join(counts, F.col("project").eqNullSafe(F.col("counted")))
            .select("project", *fields, "project_rows"))


def rows_per_project(facts: DataFrame) -> DataFrame:
    """Fact rows (not views) per project; null is its own group."""
    return facts.groupBy("project").agg(F.count(F.lit(1)).alias("row_count"))


def top_projects(facts: DataFrame, n: int = 10) -> DataFrame:
    """Projects by row count, then project name with null last; first ``n``."""
    counts = rows_per_project(facts)
    return counts.orderBy(F.desc("row_count"), F.asc_nulls_last("project")).limit(n)


def null_audit(facts: DataFrame) -> DataFrame:
    """Rows with no project and rows with no title, counted in one pass."""
    return facts.agg(
        F.count_if(F.col("project").isNull()).alias("null_project_count"),
        F.count_if(F.col("page_title").isNull()).alias("null_title_count"),
    )


def null_project_rows(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("project").isNull())


def project_filter(facts: DataFrame, project: str | None) -> DataFrame:
    """Rows of one project (exact match); ``None`` switches the filter off."""
    if project is None:
        return facts
    return facts.where(F.col("project") == F.lit(project))


def rows_per_date(facts: DataFrame) -> DataFrame:
    """Rows, views and rows without views per date, to spot missing or thin days."""
    return facts.groupBy("view_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("view_counts").alias("total_views"),
        F.count_if(F.col("view_counts").isNull()).alias("null_views"),
    )



# DuckDB statements of the checks over a ``pageview_facts`` view.
ROWS_PER_PROJECT_SQL = """
SELECT project, count(*) AS row_count FROM pageview_facts GROUP BY project
"""

TOP_PROJECTS_SQL = """
SELECT project, count(*) AS row_count FROM pageview_facts GROUP BY project
ORDER BY row_count DESC, project ASC NULLS LAST LIMIT 10
"""

NULL_AUDIT_SQL = """
SELECT count(*) FILTER (WHERE project IS NULL) AS null_project_count,
       count(*) FILTER (WHERE page_title IS NULL) AS null_title_count
FROM pageview_facts
"""

NULL_PROJECT_ROWS_SQL = """
SELECT project, page_title, view_counts, view_date FROM pageview_facts WHERE project IS NULL
"""

FACT_DATE_SLICE_SQL = """
SELECT project, page_title, view_counts, view_date FROM pageview_facts WHERE view_date = DATE '2024-03-01'
"""

FACT_PROJECT_FILTER_SQL = """
SELECT project, page_title, view_counts, view_date FROM pageview_facts WHERE project = 'en'
"""

ROWS_PER_DATE_SQL = """
SELECT view_date, count(*) AS row_count, sum(view_counts)::BIGINT AS total_views,
       count(*) FILTER (WHERE view_counts IS NULL) AS null_views
FROM pageview_facts GROUP BY view_date
"""

# Column types as Spark names them, from DuckDB's description of the table.
FACT_SCHEMA_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS ordinal, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date'
                        WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
FROM (DESCRIBE SELECT * FROM pageview_facts)
"""

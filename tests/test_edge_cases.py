"""Edge cases: empty inputs, ties and one-date versus all-date checks."""

import datetime as dt

from pyspark.sql import functions as F
from wikipulse.operators import facts as of
from wikipulse.plans.fact_checks import run_quality_check
from wikipulse.sinks.facts import write_fact_rows
from wikipulse.sources.facts import FACT_SCHEMA


def test_quality_check_lists_the_stored_columns(spark, tmp_path):
    facts = spark.createDataFrame([("en", "x", 1, dt.date(2024, 3, 1))], FACT_SCHEMA)
    path = f"{tmp_path}/facts"
    facts.withColumn("extra", F.lit(1)).write.partitionBy("view_date").parquet(path)
    listed = [r.column_name for r in run_quality_check(spark, path).schema.collect()]
    assert listed == ["project", "page_title", "view_counts", "extra", "view_date"]


def test_top_projects_puts_null_last_on_ties(spark):
    facts = spark.createDataFrame([(None, "x", 1, None), ("b", "x", 1, None), ("a", "x", 1, None)],
                                  "project string, page_title string, view_counts bigint, view_date date")
    assert [r.project for r in of.top_projects(facts, 3).collect()] == ["a", "b", None]


def test_quality_check_for_one_date_and_all_dates(spark, workdir):
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    rows = [("en", "A", 1, d1), ("en", None, 2, d1), (None, "B", 3, d2), ("de", "C", None, d2), ("de", "C", 1, d2)]
    table = f"{workdir}/facts"
    write_fact_rows(spark.createDataFrame(rows, FACT_SCHEMA), table)
    all_dates = run_quality_check(spark, table)
    assert {(r.project, r.row_count) for r in all_dates.top_projects.collect()} == {("en", 2), ("de", 2), (None, 1)}
    assert tuple(all_dates.nulls.first()) == (1, 1)
    assert [(r.column_name, r.data_type) for r in all_dates.schema.collect()] == [
        ("project", "string"), ("page_title", "string"), ("view_counts", "bigint"), ("view_date", "date")]
    one = run_quality_check(spark, table, d2)
    assert {(r.project, r.row_count) for r in one.top_projects.collect()} == {("de", 2), (None, 1)}
    assert one.sample.count() == 3
    missing = run_quality_check(spark, f"{workdir}/none")
    assert missing.top_projects.count() == 0 and tuple(missing.nulls.first()) == (0, 0)
    assert one.top_projects.where(F.col("project") == "en").count() == 0

"""Random samples per project, and looking up single titles in the fact table."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from wikipulse.operators.facts import fact_sample_per_project
from wikipulse.operators.pages import page_view_history
from wikipulse.sinks.facts import STATIC, write_fact_rows
from wikipulse.sources.facts import FACT_SCHEMA, read_fact_table


def test_sample_takes_stored_rows_whatever_their_order(spark):
    day = date(2024, 3, 1)
    rows = ([("big", f"t{i % 50}", i % 3, day) for i in range(400)] + [("same", "t", 1, day)] * 25
            + [(None, None, None, None)] * 2 + [("small", "t", 1, None), ("", "t", 1, day)])
    table = spark.createDataFrame(rows, FACT_SCHEMA)
    sample = [tuple(r) for r in fact_sample_per_project(table, 10, 1).collect()]
    sizes = Counter(r[0] for r in rows)
    assert Counter(r[0] for r in sample) == {p: min(10, n) for p, n in sizes.items()}
    assert all(r[4] == sizes[r[0]] for r in sample)
    assert not Counter(r[:4] for r in sample) - Counter(rows)
    moved = fact_sample_per_project(table.repartition(7).orderBy("page_title"), 10, 1).collect()
    assert Counter(map(tuple, moved)) == Counter(sample)
    assert Counter(map(tuple, fact_sample_per_project(table, 10, 2).collect())) != Counter(sample)
    assert fact_sample_per_project(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        fact_sample_per_project(table, 0)


def test_every_row_has_the_same_chance(spark):
    # In each of 2,000 projects one row is stored ten times and ten rows once.
    row = F.col("id") % 20
    table = spark.range(40_000).select(
        F.floor(F.col("id") / 20).cast("string").alias("project"), F.when(row < 10, "same").otherwise(row.cast("string")).alias("page_title"),
        F.lit(1).cast("bigint").alias("view_counts"), F.lit(date(2024, 3, 1)).alias("view_date"))
    drawn = Counter(r.page_title for r in fact_sample_per_project(table, 4).collect())
    assert sum(drawn.values()) == 8_000
    assert abs(drawn.pop("same") - 4_000) < 200  # over five standard deviations
    assert all(abs(n - 400) < 100 for n in drawn.values())


def test_title_lookup_skips_most_rows(spark, workdir):
    # Every project has titles from a to z, so only the Bloom filters tell where a title is.
    rows = spark.range(40_000).select(
        F.format_string("p%03d", F.floor(F.col("id") / 100)).alias("project"),
        F.when(F.col("id") == 20_050, "m_wanted").otherwise(F.concat(F.chr(97 + F.col("id") % 26), F.col("id").cast("string"))).alias("page_title"),
        F.col("id").alias("view_counts"), F.lit(date(2024, 3, 1)).alias("view_date"))
    write_fact_rows(rows.coalesce(1), workdir + "/facts", STATIC, max_records_per_file=2_000, title_lookup=True)
    found = read_fact_table(spark, workdir + "/facts").where(F.col("page_title").isin(["m_wanted"]))
    assert [r.view_counts for r in found.collect()] == [20_050]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4_000


def test_history_of_no_pages_and_of_an_empty_table(spark):
    sites = spark.createDataFrame([("enwiki", "en", "en.m")], "db_name string, dump_code string, mobile_code string")
    facts = spark.createDataFrame([("en", "A_b", 3, date(2024, 3, 1)), ("en.m", "A_b", None, date(2024, 3, 2))], FACT_SCHEMA)
    assert page_view_history(facts, sites, []).count() == 0
    assert page_view_history(facts.limit(0), sites, [("enwiki", "A b")]).count() == 0
    got = page_view_history(facts, sites, [("enwiki", "A b"), ("nowiki", "A b")]).collect()
    assert sorted((r.wiki, r.view_date.day, r.desktop_views, r.mobile_views) for r in got) == [
        ("enwiki", 1, 3, 0), ("enwiki", 2, 0, 0), ("nowiki", 1, 0, 0), ("nowiki", 2, 0, 0)]

"""Physical plans: pruning, pushdown, bounded top-N and checked broadcasts."""

import os

from wikipulse.operators import rollups, sites
from wikipulse.sources.facts import read_fact_table
from wikipulse.sources import tables
from wikipulse.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pages_limits_each_group_before_the_shuffle(spark, sf001):
    facts = read_fact_table(spark, os.path.join(sf001, "pageview_facts.parquet"))
    df = rollups.top_pages_per_project_day(facts, 10)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_projection_and_filter_reach_the_scan(spark, sf001):
    facts = read_fact_table(spark, os.path.join(sf001, "pageview_facts.parquet"))
    df = rollups.distinct_pages_per_project_day(facts)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(project), IsNotNull(view_date)]" in plan
    assert "ReadSchema: struct<project:string,page_title:string,view_date:date>" in plan


def test_site_table_is_broadcast_after_a_size_check(spark, sf001):
    facts = read_fact_table(spark, os.path.join(sf001, "pageview_facts.parquet"))
    df = sites.views_by_family_platform(facts, read_table(spark, sf001, "wiki_sites"))
    assert "BroadcastHashJoin" in plan_of(df)


def test_spread_only_when_a_scan_is_narrower_than_the_cluster(spark):
    from wikipulse.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 100, numPartitions=1)
    wide = spark.range(0, 100, numPartitions=cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide


def test_broadcast_falls_back_above_the_bound(spark):
    from wikipulse.operators.sites import broadcast_if_small
    rows = spark.range(0, 10)
    hinted = broadcast_if_small(rows, 100)._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" in hinted
    assert broadcast_if_small(rows, 5) is rows


def test_partitions_grow_with_their_text(spark, monkeypatch):
    monkeypatch.setattr(tables, "PARTITION_TEXT_BYTES", 100)
    cores = spark.sparkContext.defaultParallelism
    texts = spark.range(40 * cores).selectExpr("repeat('é', 5) AS value")
    assert tables.spread_text(texts, "value").rdd.getNumPartitions() == 4 * cores
    assert tables.spread_text(texts.limit(0), "value").rdd.getNumPartitions() == cores
